"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillwise.llm.batches import (
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
)
from tillwise.llm.expressions import WHITE_SPACE

# Lookup tables marking the bytes that belong to a word, including all non-ASCII bytes.
NOT_WHITE_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# 2^64 divided by the golden ratio.
ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class TokenizedTexts:
    """A text column split into words, indexed consecutively across all texts."""

    def __init__(
        self,
        texts: pa.Array,
        alphabet: bytes = NOT_WHITE_SPACE,
        fold_case: bool = False,
    ):
        rows = [row or b"" for row in texts.cast(pa.large_binary()).to_pylist()]
        joined = b" ".join([b"", *rows, b" " * 8])
        self.data = joined.lower() if fold_case else joined
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = counts_to_offsets([len(row) + 1 for row in rows]) + 1
        self.offsets = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        lengths = self.lengths
        hashes = mix64(
            self.read(self.starts, lengths) + lengths.view(np.uint64) * ODD_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            blocks = self.read(self.starts[pending] + offset, lengths[pending] - offset)
            hashes[pending] = mix64(hashes[pending] + blocks)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def read(self, positions: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[positions] & _LOW_BYTES[np.minimum(n_bytes, 8)]

    def take(self, indices: np.ndarray, is_null: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        return words_and_separators.take(pa.array(2 * indices, mask=is_null)).cast(
            pa.string()
        )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each position, ignoring text boundaries."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:n_ngrams].copy()
    for shift in range(1, length):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += hashes[shift : shift + n_ngrams]
    return mix64(ngram_hashes)


class Fingerprints(NamedTuple):
    """N-grams selected by winnowing, each with the range of windows that selected it."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray


def winnow(words: TokenizedTexts, window: int, gram: int) -> Fingerprints:
    """Select the minimum-hash n-gram of ``gram`` words in each sliding window of ``window`` words.

    Selection depends only on the window, so texts that share a window share its fingerprint
    (Schleimer, Wilkerson and Aiken, 2003). Positions are word indices into ``words``.
    """
    ngram_hashes = hash_ngrams(words.hashes, gram)
    ngrams_per_window = window - gram + 1
    n_starts = max(len(ngram_hashes) - ngrams_per_window + 1, 0)
    # Pack each n-gram's window offset into the low bits, so the minimum also gives the argmin.
    offset_mask = np.uint64((1 << ngrams_per_window.bit_length()) - 1)
    sort_keys = ngram_hashes & ~offset_mask
    min_keys = sort_keys[:n_starts].copy()
    for offset in range(1, ngrams_per_window):
        np.minimum(
            min_keys, sort_keys[offset : offset + n_starts] | offset, out=min_keys
        )

    n_windows = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    min_positions = window_starts + (min_keys[window_starts] & offset_mask).view(
        np.int64
    )
    run_starts, run_lengths = find_runs(min_positions)
    positions = min_positions[run_starts]
    rows = counts_to_run_ids(n_windows)[run_starts]
    return Fingerprints(
        ngram_hashes[positions], rows, positions, window_starts[run_starts], run_lengths
    )
