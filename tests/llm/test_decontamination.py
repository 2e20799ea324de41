import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    positions,
    generate_text,
)
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_ITEM = generate_text("item", 30)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def find_contamination_brute_force(rows, items):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    for doc_id, text in rows:
        doc_words, hit_positions, item_ids = tokenize(text), set(), set()
        for item_id, item_words in (
            (key, tokenize(text)) for key, text in items if tokenize(text)
        ):
            n = min(len(item_words), 10)
            ngrams = {
                tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
            }
            for i in (
                i
                for i in range(len(doc_words))
                if tuple(doc_words[i : i + n]) in ngrams
            ):
                hit_positions.update(range(i, i + n))
                item_ids.add("" if item_id is None else str(item_id))
        yield doc_id, len(doc_words), sorted(hit_positions), len(hit_positions), sorted(
            item_ids
        )


def assert_matches_brute_force(spark, rows, items, **options):
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), **options
    )
    actual = [
        (r.doc_id, r.n_words, positions(r.spans), r.n_hit, r.item_ids)
        for r in result_df.collect()
    ]
    assert_same_rows(actual, list(find_contamination_brute_force(rows, items)))


@pytest.mark.parametrize("gram", [1, 6, 12])
def test_repetitive_texts_and_varied_item_lengths_match_brute_force(spark, gram):
    rng = random.Random(gram)

    def generate_repetitive_text(n):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_"]) for _ in range(n)
        )

    items = [(n, generate_repetitive_text(n)) for n in [*range(4, 14), 25, 40]] + [
        (99, "b " * 30)
    ]
    rows = [(i, generate_repetitive_text(rng.randrange(50))) for i in range(80)] + [
        (80, "B " * 300)
    ]
    assert_matches_brute_force(spark, rows, items, gram=gram)


def test_contamination_requires_ten_consecutive_matching_words(spark):
    words = BENCHMARK_ITEM.split()
    rows = [(n, f"so {' '.join(words[3 : 3 + n]).upper()}!") for n in (9, 10, 14)]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(9, BENCHMARK_ITEM), (10, BENCHMARK_ITEM)]),
    )
    assert sorted(rows_of(result_df)) == [
        (9, 10, [], 0, []),
        (10, 11, [(1, 11)], 10, ["10", "9"]),
        (14, 15, [(1, 15)], 14, ["10", "9"]),
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_text = f"{generate_text('long', 200_000)} {BENCHMARK_ITEM}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, BENCHMARK_ITEM),
        (21, BENCHMARK_ITEM),
        (21, "no"),
        (None, BENCHMARK_ITEM),
    ]
    assert_matches_brute_force(
        spark,
        rows,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, BENCHMARK_ITEM),
            (30, BENCHMARK_ITEM),
            (30, BENCHMARK_ITEM),
        ],
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, BENCHMARK_ITEM)])
    assert_matches_brute_force(spark, [(1, BENCHMARK_ITEM), (2, None)], [])


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [(1, generate_text("clean", 50)), (None, None), (3, ""), (3, "")]
    docs = create_documents_df(
        spark, [*clean_rows, (1, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]
    )
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(rows_of(clean_df), rows_of(create_documents_df(spark, clean_rows)))
