"""Deduplicate substrings across documents with sharded Aho-Corasick automata.

1. Winnowing selects candidate text segments from all documents, with no false negatives.
2. The windows of those segments are grouped by hash, which confirms the duplicates and finds the
   first document containing each.
3. The confirmed passages are compiled into many small automata.
4. Every segment is streamed through the automata that can match it, which locate its exact
   duplicate spans.

Each automaton has a bounded size, and one that many documents need is replicated across tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.batches import map_chunks, counts_to_run_ids, concat_ranges, find_runs
from tillwise.llm.documents import (
    KEY_TYPE,
    replace_key_with_doc_id,
    select_keyed_texts,
    document_sort_key,
)
from tillwise.llm.expressions import merge_spans, empty_if_null, span, total_length
from tillwise.llm.words import TokenizedTexts, hash_ngrams, winnow
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize, release

WINDOW_WORDS = 13
# A segment has at most 64 windows, so a bitmask of them fits in one int64. A window id ("place") is
# its segment id ("stretch") followed by a six-bit offset. An automaton holds 32 consecutive
# segments.
_SEGMENT_BITS = 6
_SHARD_BITS = 5
_WINDOWS_PER_SEGMENT = 1 << _SEGMENT_BITS
# Scanning this many segments costs about as much as compiling another replica of their automaton.
STRETCHES_PER_TASK = 256

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared exactly. Windows are matched against the
    original input. Duplicates within a document, or between rows with the same id, are kept. A
    null id sorts last.

    Returns, for every row, ``doc_id``, ``n_words``, the ``spans`` of removed word positions, the
    remaining ``text`` with its original whitespace, and ``n_removed``. Null and empty texts give no
    words and an empty text. See the ``documents`` module for how other dirty rows are handled.
    """
    texts = select_keyed_texts(docs).join(
        find_duplicate_spans(docs, window), "document", "left"
    )
    schema = f"document {KEY_TYPE}, n_words bigint, spans {_SPANS_TYPE}, text string"
    deduped = map_chunks(
        texts.withColumn("spans", empty_if_null("spans")), _remove_spans, schema
    )
    return replace_key_with_doc_id(
        deduped.withColumn("n_removed", total_length(F.col("spans")))
    )


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(document, spans)`` for the documents that ``remove_duplicate_spans`` modifies."""
    if not 1 <= window <= 1000:
        raise ValueError("a window must have between 1 and 1000 words")
    segments = materialize(_find_candidate_segments(select_keyed_texts(docs), window))
    windows = _hash_windows(segments, window)
    first_occurrences = materialize(
        windows.groupBy("hash")
        .agg(
            F.min_by("place", "seniority").alias("first_place"),
            (F.min("seniority") < F.max("seniority")).alias("recurs"),
        )
        .filter("recurs")
    )
    routes = materialize(
        windows.join(first_occurrences, "hash")
        .select(
            F.shiftright("place", _SEGMENT_BITS).alias("stretch"),
            F.shiftright("first_place", _SEGMENT_BITS).alias("source"),
        )
        .filter(F.col("stretch") != F.col("source"))
        .select("stretch", F.shiftright("source", _SHARD_BITS).alias("shard"))
        .distinct()
    )
    matches = _build_automaton_inputs(segments, first_occurrences, routes).mapInArrow(
        partial(_find_matches, window=window),
        f"document {KEY_TYPE}, start int, end int",
    )
    duplicate_spans = materialize(_merge_spans_by_key(matches, "document"))
    release(segments, first_occurrences, routes)
    return duplicate_spans


class PhraseAutomaton:
    """An Aho-Corasick matcher for word windows. Each distinct word is encoded as one character."""

    _UNKNOWN_WORD = chr(1)

    def __init__(self, window: int):
        self._window = window
        self._letters: dict[bytes, str] = {}
        self._trie = ahocorasick.Automaton()

    def add(self, passage: bytes, confirmed: int, seniority: int) -> None:
        """Index the windows of a passage whose bits are set in the ``confirmed`` bitmask."""
        codes = self._letters
        encoded = "".join(
            [codes.setdefault(w, chr(len(codes) + 2)) for w in passage.split()]
        )
        for start in range(len(encoded) - self._window + 1):
            if confirmed >> start & 1:
                self._trie.add_word(encoded[start : start + self._window], seniority)

    def repeats(self, text: bytes, seniority: int) -> list[list[int]]:
        """Return the word spans covered by windows of earlier documents (lower ``seniority``)."""
        if self._trie.kind != ahocorasick.AHOCORASICK:
            self._trie.make_automaton()
        encoded = "".join(
            [self._letters.get(word, self._UNKNOWN_WORD) for word in text.split()]
        )
        spans: list[list[int]] = []
        for last_word, source_sort_key in self._trie.iter(encoded):
            if source_sort_key < seniority:
                end = last_word + 1
                if spans and end - self._window <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - self._window, end])
        return spans


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return ``(document, start, text, stretch)`` covering all windows that share a fingerprint."""

    def compute_fingerprints(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"])
        fingerprints = winnow(words, window, gram=(window + 1) // 2)
        order = np.argsort(fingerprints.hashes)
        hashes = fingerprints.hashes[order].view(np.int64)
        rows = fingerprints.rows[order]
        starts = fingerprints.first_windows[order] - words.offsets[rows]
        # Fingerprints repeated within the chunk are known duplicates. One occurrence keeps its key
        # to match other chunks and the rest are salted, so a common phrase doesn't cause skew.
        _, counts = find_runs(hashes)
        keys = hashes + concat_ranges(np.zeros_like(counts), counts)
        is_local_duplicate = np.repeat(counts > 1, counts)
        ends = starts + fingerprints.n_windows[order]
        return [keys, is_local_duplicate, chunk["seniority"].take(rows), starts, ends]

    def extract_segments(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"])
        rows, starts, segments = [], [], []
        for row, spans in enumerate(chunk["spans"].to_pylist()):
            for candidate in spans:
                end = min(candidate["end"], words.counts[row] - window + 1)
                for start in range(candidate["start"], end, _WINDOWS_PER_SEGMENT):
                    first = words.offsets[row] + start
                    last = first + min(end - start, _WINDOWS_PER_SEGMENT) + window - 2
                    rows.append(row)
                    starts.append(start)
                    segments.append(words.data[words.starts[first] : words.ends[last]])
        return [chunk["document"].take(np.array(rows, int)), starts, segments]

    texts = texts.withColumn("seniority", document_sort_key())
    schema = "key bigint, is_settled boolean, seniority bigint, start int, end int"
    duplicates = (
        map_chunks(texts.select("seniority", "text"), compute_fingerprints, schema)
        .withColumn("n_holders", F.count("*").over(Window.partitionBy("key")))
        .filter(F.col("is_settled") | (F.col("n_holders") > 1))
    )
    # Materialize the spans to free the fingerprint shuffle before the text shuffle starts.
    candidates = texts.join(
        materialize(_merge_spans_by_key(duplicates, "seniority")), "seniority"
    )
    segments = map_chunks(
        candidates, extract_segments, f"document {KEY_TYPE}, start int, text string"
    )
    return segments.withColumn("stretch", F.monotonically_increasing_id())


def _hash_windows(segments: DataFrame, window: int) -> DataFrame:
    def hash_windows(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"])
        counts = words.counts - window + 1
        hashes = hash_ngrams(words.hashes, window)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        window_ids = concat_ranges(chunk["stretch"].to_numpy() << _SEGMENT_BITS, counts)
        return [
            hashes.view(np.int64),
            window_ids,
            chunk["seniority"].take(counts_to_run_ids(counts)),
        ]

    keyed = segments.select("stretch", document_sort_key().alias("seniority"), "text")
    return map_chunks(
        keyed, hash_windows, "hash bigint, place bigint, seniority bigint"
    )


def _build_automaton_inputs(
    segments: DataFrame, first_occurrences: DataFrame, routes: DataFrame
) -> DataFrame:
    """Partition by ``(shard, copy)``, sorting the passages to index before the segments to scan."""
    replicas = routes.groupBy("shard").agg(
        F.ceil(F.count("*") / STRETCHES_PER_TASK).alias("copies")
    )
    replicas = materialize(replicas)
    window_offset = (F.col("first_place") % _WINDOWS_PER_SEGMENT).cast("int")
    window_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), window_offset)
    passages = (
        first_occurrences.groupBy(
            F.shiftright("first_place", _SEGMENT_BITS).alias("stretch")
        )
        .agg(F.bit_or(window_bit).alias("confirmed"))
        .withColumn("shard", F.shiftright("stretch", _SHARD_BITS))
        .join(replicas, "shard")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    )
    probes = routes.join(replicas, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("stretch"), F.col("copies"))
    )
    return (
        passages.unionByName(probes, allowMissingColumns=True)
        .join(segments, "stretch")
        .withColumn("seniority", document_sort_key())
        .repartition(get_shuffle_partitions(segments.sparkSession), "shard", "copy")
        .sortWithinPartitions("shard", "copy", F.isnull("confirmed"))
    )


def _find_matches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    current_key = automaton = None
    for batch in batches:
        matches = []
        inputs = batch.select(
            ["shard", "copy", "confirmed", "seniority", "start", "text"]
        )
        for row, values in enumerate(zip(*inputs.to_pydict().values(), strict=True)):
            shard, replica, confirmed, sort_key, offset, text = values
            if (shard, replica) != current_key:
                current_key = (shard, replica)
                automaton = PhraseAutomaton(window)
            if confirmed is None:
                spans = automaton.repeats(text.encode(), sort_key)
                matches += [(row, offset + start, offset + end) for start, end in spans]
            else:
                automaton.add(text.encode(), confirmed, sort_key)
        rows, starts, ends = np.array(matches, np.int32).reshape(-1, 3).T
        documents = batch["document"].take(rows)
        yield pa.record_batch({"document": documents, "start": starts, "end": ends})


def _merge_spans_by_key(spans: DataFrame, key: str) -> DataFrame:
    distinct_spans = F.collect_set(span(F.col("start"), F.col("end")))
    return spans.groupBy(key).agg(merge_spans(distinct_spans).alias("spans"))


def _remove_spans(chunk: pa.RecordBatch) -> list:
    """Remove each span and its trailing whitespace from the text."""
    words = TokenizedTexts(chunk["text"])
    texts = []
    for row, spans in enumerate(chunk["spans"].to_pylist()):
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        cursor = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        fragments = []
        for removed in spans:
            fragments.append(words.data[cursor : word_starts[removed["start"]]])
            cursor = (
                word_starts[removed["end"]]
                if removed["end"] < len(word_starts)
                else text_end
            )
        texts.append(b"".join([*fragments, words.data[cursor:text_end]]))
    return [chunk["document"], words.counts, chunk["spans"], texts]
