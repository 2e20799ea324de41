import math
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    positions,
    generate_text,
    split_words,
)
from tests.support.comparison import assert_same_rows, rows_of
from tillwise.llm import substring_dedup
from tillwise.llm.substring_dedup import PhraseAutomaton, remove_duplicate_spans

PASSAGE = generate_text("passage", 150)


def remove_repeats_brute_force(rows, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in sorted(ranked_docs, key=lambda row: row[0]):
        for i in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window]), rank)
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            i
            for i in range(len(words))
            if min_rank_by_ngram.get(tuple(words[i : i + window]), rank) < rank
        ]
        removed_positions = {i + j for i in duplicate_starts for j in range(window)}
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), sorted(removed_positions), len(
            removed_positions
        ), remaining_words


def assert_matches_brute_force(spark, rows, window=13):
    deduped_rows = remove_duplicate_spans(
        create_documents_df(spark, rows), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, positions(r.spans), r.n_removed, split_words(r.text))
        for r in deduped_rows
    ]
    assert_same_rows(actual, list(remove_repeats_brute_force(rows, window)))


@pytest.mark.parametrize("window", [4, 13])
def test_repetitive_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    words = (
        ["a ", "A\n"] if window > 4 else ["a ", "A\n", "é\t ", "b, ", "c ", "d ", "e "]
    )
    rows = [(i, "".join(rng.choices(words, k=rng.randrange(200)))) for i in range(70)]
    assert_matches_brute_force(spark, rng.sample(rows, len(rows)), window)


def test_deduplicates_frequent_passage_with_replicated_automata(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_TASK", 8)
    assert_matches_brute_force(
        spark,
        [
            (i, f"{generate_text(i, i % 9)} {replace_words(PASSAGE, i)}")
            for i in range(200)
        ],
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text('long', 100_000)} {PASSAGE}"
    other_text = generate_text("other", 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, PASSAGE),
        (20, long_text),
        (21, PASSAGE),
        (21, PASSAGE),
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (21, other_text),
            (21, f"{other_text} {other_text}"),
            (22, "la " * 500),
        ],
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\n\na b\tc  y\nz a b")]
    deduped_df = remove_duplicate_spans(
        create_documents_df(spark, rows), window=3
    ).select("doc_id", "spans", "text")
    assert sorted(rows_of(deduped_df)) == [
        (1, [], "a b c"),
        (2, [(1, 4)], " x\n\ny\nz a b"),
    ]


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_automaton_matches_confirmed_windows_on_word_boundaries_in_later_documents():
    automaton = PhraseAutomaton(window=2)
    automaton.add(b"a b c d", confirmed=0b011, seniority=5)
    assert automaton.repeats(b"aa b c d a b", seniority=6) == [[1, 3], [4, 6]]
    assert automaton.repeats(b"a b c d", seniority=5) == []
