"""A Bloom filter of bounded size, built with Spark and probed with NumPy inside tasks."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 16 MB. With more hashes than 64-bit words the false positive rate rises, but
# there are never false negatives.
MAX_CELLS = 1 << 21
# Three six-bit fields of a hash select the bits to set, and the higher bits select the word.
_BIT_INDEX_SHIFTS = (0, 6, 12)
_WORD_INDEX_SHIFT = 18


class BloomFilter:
    """An approximate membership test for a column of 64-bit hashes."""

    def __init__(self, df: DataFrame, column: str):
        n_words = min(1 << (4 * df.count()).bit_length(), MAX_CELLS)
        word_index = F.shiftright(column, _WORD_INDEX_SHIFT).bitwiseAND(n_words - 1)
        bit_indices = [
            F.shiftright(column, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_INDEX_SHIFTS
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), i)
            for i in bit_indices
        ]
        nonzero = (
            df.groupBy(word_index.alias("cell"))
            .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), masks)).alias("bits"))
            .toArrow()
        )
        self._cells = np.zeros(n_words, np.uint64)
        self._cells[nonzero["cell"].to_numpy()] = (
            nonzero["bits"].to_numpy().view(np.uint64)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or,
            [1 << ((hashes >> shift) & 63) for shift in _BIT_INDEX_SHIFTS],
        )
        return (
            self._cells[(hashes >> _WORD_INDEX_SHIFT) & (len(self._cells) - 1)] & masks
            == masks
        )
