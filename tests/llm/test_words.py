import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, split_words
from tillwise.llm import sieve
from tillwise.llm.batches import map_chunks
from tillwise.llm.expressions import merge_spans
from tillwise.llm.words import TokenizedTexts, winnow


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\0é🙂", max_size=80), max_size=6))
def test_words_match_python_split_and_are_hashed_by_content(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    actual = tokenized.take(np.arange(len(expected)), np.zeros(len(expected), bool))
    assert [word.encode() for word in actual.to_pylist()] == expected
    word_hash_pairs = set(zip(expected, tokenized.hashes.tolist(), strict=True))
    assert (
        len(word_hash_pairs)
        == len(set(expected))
        == len(set(tokenized.hashes.tolist()))
    )


def test_every_byte_of_long_word_affects_hash():
    variants = [
        "a" * i + "b" + "a" * (n - i - 1) for n in range(1, 45) for i in range(n)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes.tolist())) == len(variants)


def test_winnowing_subsamples_ngrams_and_preserves_each_window_fingerprint():
    words = generate_text("text", 2000).split()
    fingerprints = winnow(
        TokenizedTexts(pa.array([" ".join(words)])), window=10, gram=6
    )
    assert len(fingerprints.hashes) < 0.4 * len(words)
    windows = [" ".join(words[i : i + 10]) for i in range(len(words) - 9)]
    window_fingerprints = winnow(TokenizedTexts(pa.array(windows)), window=10, gram=6)
    assert (
        np.repeat(fingerprints.hashes, fingerprints.n_windows).tolist()
        == window_fingerprints.hashes.tolist()
    )


def test_map_chunks_limits_chunk_size_without_splitting_rows(spark):
    texts_df = spark.createDataFrame(
        [("x" * 3000,)] * 50 + [(None,)], "text string"
    ).coalesce(1)
    chunk_sizes = [
        row.n
        for row in map_chunks(
            texts_df, lambda chunk: [[len(chunk)]], "n int", 10_000
        ).collect()
    ]
    assert sum(chunk_sizes) == 51 and max(chunk_sizes) <= 4


def test_bloom_filter_has_no_false_negatives_at_max_size(spark, monkeypatch):
    hashes_df = spark.range(4000).select(F.xxhash64("id").alias("hash"))
    members = hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    bloom_filter = sieve.BloomFilter(hashes_df, "hash")
    assert (
        bloom_filter.may_hold(members).all()
        and bloom_filter.may_hold(~members).mean() < 0.01
    )
    monkeypatch.setattr(sieve, "MAX_CELLS", 16)
    assert sieve.BloomFilter(hashes_df, "hash").may_hold(members).all()


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    rows = [([(20, 22), (0, 10), (2, 3), (10, 12), (13, 15), (14, 16)],), ([],)]
    spans_df = spark.createDataFrame(rows, "spans array<struct<start: int, end: int>>")
    merged = [row[0] for row in spans_df.select(merge_spans(F.col("spans"))).collect()]
    assert merged == [[(0, 12), (13, 16), (20, 22)], []]
