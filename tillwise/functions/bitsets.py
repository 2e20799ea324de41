"""Bitsets of ids stored as 64-bit words, used mainly for exact distinct counts.

Group by the key and ``word_index(id)``, aggregate with ``count_distinct_in_word(id)``, then sum
per key. A regular distinct count shuffles one row per key and id. This shuffles one row per key
and word, usually one per key, because an order's lines and a shop's categories have adjacent ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(id_col: Column) -> Column:
    return F.shiftright(id_col, 6)


def bit_mask(id_col: Column) -> Column:
    bit_position = id_col.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def count_distinct_in_word(id_col: Column) -> Column:
    """Count the distinct non-null ids in a group of rows with the same ``word_index``."""
    return F.coalesce(F.bit_count(F.bit_or(bit_mask(id_col))), F.lit(0))


def members(words: Column | str) -> Column:
    """Decode an array of bitset words into an array of ids."""

    def decode_word(word: Column, index: Column) -> Column:
        ids = F.sequence(64 * index, 64 * index + 63)
        member_ids = F.filter(
            ids, lambda id_col: word.bitwiseAND(bit_mask(id_col)) != 0
        )
        return F.when(word == 0, F.array()).otherwise(member_ids)

    return F.flatten(F.transform(words, decode_word))


def clear_bits_above(words: Column | str, max_id: Column) -> Column:
    """Clear the bits for ids greater than ``max_id`` in an array of bitset words."""

    def mask_word(word: Column, index: Column) -> Column:
        n_to_clear = F.greatest(64 * index + 63 - max_id, F.lit(0))
        mask = F.call_function(
            "shiftrightunsigned", F.lit(-1).cast("bigint"), n_to_clear
        )
        return F.when(n_to_clear < 64, word.bitwiseAND(mask)).otherwise(0)

    return F.transform(words, mask_word)
