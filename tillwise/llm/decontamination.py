"""Benchmark contamination detection in training documents, using winnowing.

Both inputs are reduced to fingerprints with their surrounding words. They are joined on the
fingerprint, and each match is extended for as long as those words are equal. Winnowing guarantees
a match in every shared window, and the extension compares actual words, so the result is exact.

A Bloom filter built from the benchmark drops nearly all corpus fingerprints before the join, so
full texts are never shuffled. There is no limit on the size of the benchmark.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import to_list_array, map_chunks
from tillwise.llm.documents import (
    KEY_TYPE,
    replace_key_with_doc_id,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from tillwise.llm.expressions import merge_spans, empty_if_null, span, total_length
from tillwise.llm.sieve import BloomFilter
from tillwise.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, winnow
from tillwise.sources.scratch import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 6

# "context" holds every word that can share a window with the n-gram. It starts at word offset
# "position" and is padded with nulls where it extends past either end of the text.
_SEEDS_TYPE = "array<struct<fingerprint: bigint, window: int, position: bigint, context: array<string>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Find spans where a document shares ``window`` consecutive words with a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. Items shorter than ``window`` must match in full,
    and items with no words never match. The n-gram size ``gram`` only affects performance.

    Returns one row per input row with ``doc_id``, ``n_words``, the matched word ``spans``, their
    total length ``n_hit``, and the sorted, distinct ``item_ids`` as strings. A null item id becomes
    an empty string. Null and empty texts have no words and no matches; see ``documents`` for how
    other dirty data is handled.
    """
    word_counts, matches = _scan_for_contamination(docs, benchmark, window, gram)
    return replace_key_with_doc_id(
        word_counts.join(matches, "document", "left").select(
            "document",
            "n_words",
            empty_if_null("spans").alias("spans"),
            total_length(empty_if_null("spans")).alias("n_hit"),
            empty_if_null("item_ids").alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, leaving the other rows unchanged."""
    _, matches = _scan_for_contamination(docs, benchmark, window, gram)
    return exclude_documents(docs, materialize(matches.select("document")))


def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(document, n_words)`` for all rows and ``(document, spans, item_ids)`` for hits."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least one word")
    item_seeds = materialize(_build_benchmark_seeds(benchmark, window, gram))
    bloom_filter = BloomFilter(item_seeds, "fingerprint")
    windows = sorted(
        {window, *(n for (n,) in item_seeds.select("window").distinct().collect())}
    )

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"], LETTERS_AND_DIGITS, fold_case=True)
        return [
            chunk["document"],
            words.counts,
            _compute_seeds(words, windows, gram, bloom_filter),
        ]

    schema = f"document {KEY_TYPE}, n_words bigint, seeds {_SEEDS_TYPE}"
    scanned = materialize(
        map_chunks(select_keyed_texts(docs), fingerprint_chunk, schema)
    )
    hits = scanned.select("document", F.inline("seeds")).join(
        item_seeds, ["fingerprint", "window"]
    )
    matches_by_doc = (
        _extend_seed_matches(hits)
        .groupBy("document")
        .agg(
            F.collect_set("span").alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumns(
            {"spans": merge_spans(F.col("spans")), "item_ids": F.sort_array("item_ids")}
        )
    )
    return scanned.drop("seeds"), matches_by_doc


def _build_benchmark_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprint benchmark items, dropping positions to deduplicate repeats within an item."""

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"], LETTERS_AND_DIGITS, fold_case=True)
        windows = np.unique(words.counts.clip(1, window)).tolist()
        return [chunk["item_id"], _compute_seeds(words, windows, gram, sieve=None)]

    items = benchmark.select(text_or_empty("item_id"), text_or_empty()).toDF(
        "item_id", "text"
    )
    return (
        map_chunks(items, fingerprint_chunk, f"item_id string, seeds {_SEEDS_TYPE}")
        .select("item_id", F.inline("seeds"))
        .select(
            "item_id", "fingerprint", "window", F.col("context").alias("item_context")
        )
        .distinct()
    )


def _compute_seeds(
    words: TokenizedTexts, windows: Sequence[int], gram: int, sieve: BloomFilter | None
) -> pa.ListArray:
    """Compute each text's fingerprints and their surrounding context.

    Documents are winnowed at every window size and prefiltered with the Bloom filter ``sieve``.
    Benchmark items use ``sieve=None`` and keep only the largest window size that fits the item.
    """
    seeds, seed_rows = [], []
    for window in windows:
        fingerprints = winnow(words, window, min(gram, window))
        if sieve:
            keep_mask = sieve.may_hold(fingerprints.hashes)
        else:
            keep_mask = (
                np.minimum(words.counts[fingerprints.rows], max(windows)) == window
            )
        rows = fingerprints.rows[keep_mask]
        margin = max(window - gram, 0)
        indices = fingerprints.positions[keep_mask, None] + np.arange(-margin, window)
        is_pad = (indices < words.offsets[rows, None]) | (
            indices >= words.offsets[rows + 1, None]
        )
        context = words.take(indices.ravel(), is_pad.ravel())
        fields = {
            "fingerprint": fingerprints.hashes[keep_mask].view(np.int64),
            "window": np.full(len(rows), window, np.int32),
            "position": indices[:, 0] - words.offsets[rows],
            "context": to_list_array(context, np.full(len(rows), margin + window)),
        }
        seeds.append(pa.record_batch(fields).to_struct_array())
        seed_rows.append(rows)
    rows = np.concatenate(seed_rows)
    sorted_seeds = pa.concat_arrays(seeds).take(np.argsort(rows, kind="stable"))
    return to_list_array(sorted_seeds, np.bincount(rows, minlength=len(words.counts)))


def _extend_seed_matches(hits: DataFrame) -> DataFrame:
    """Keep hits whose contexts match for at least a full window and return the matching ``span``.

    A context is shorter than two windows, so it contains at most one such run.
    """
    flags = F.zip_with(
        "context", "item_context", lambda a, b: F.when(a == b, "=").otherwise("x")
    )
    match_mask = F.col("agreement")
    run_start = F.col("run_start")
    start = F.col("position") + run_start - 1
    run_length = F.length(F.substring_index(F.substr(match_mask, run_start), "x", 1))
    return (
        hits.withColumn("agreement", F.array_join(flags, ""))
        .withColumn(
            "run_start", F.position(F.repeat(F.lit("="), F.col("window")), match_mask)
        )
        .filter(run_start > 0)
        .select("document", "item_id", span(start, start + run_length).alias("span"))
    )
