"""An array-backed SentencePiece BPE vocabulary with vectorised merging over batches of texts."""

import heapq
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.batches import (
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from tillwise.llm.words import ODD_MULTIPLIER

SPACE_MARK = "▁"
# A pair of ids and their merged id are packed into one int64.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
# Rescanning a run for each best merge is quadratic, so longer runs use a heap.
_LONGEST_SCAN = 64


class Vocabulary:
    """The vocabulary of a BPE model with byte fallback and no input normalisation."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self.size = model.get_piece_size()
        self.prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        sample = "  Aﬁａ\t\n "
        is_lossless = (
            model.normalize(sample).replace(SPACE_MARK, " ") == self.prefix + sample
        )
        if not (
            is_lossless
            and model.is_byte(int(self._byte_ids[0]))
            and self.size < _ID_MASK
        ):
            raise ValueError(
                "lossless encoding needs byte fallback and no normalisation"
            )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece).replace(SPACE_MARK, " "): piece
            for piece in range(self.size)
            if not any(is_special(piece) for is_special in special_checks)
        }
        # The id one past the last is a sentinel for "no piece" and has the worst rank.
        self.none = self.size
        scores = [*map(model.get_score, range(self.size)), -np.inf]
        self.ranks = np.unique(np.negative(scores), return_inverse=True)[1].astype(
            np.int32
        )

        char_ids = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self._character_ids = np.full(max(char_ids) + 2, self.none, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)]
        )
        self._pair_table = self._hash_table(self._pairs(ids))

    def characters(self, code_points: np.ndarray) -> np.ndarray:
        return self._character_ids.take(code_points, mode="clip")

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's merged id, ``none`` if it only occurs inside pieces, or else -1."""
        slots = self._slots(pairs, len(self._pair_table))
        entries = self._pair_table[slots]
        collisions = np.flatnonzero((entries >> _ID_BITS != pairs) & (entries >= 0))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self._pair_table.take(
                slots[collisions], mode="wrap"
            )
            collisions = collisions[
                (probed >> _ID_BITS != pairs[collisions]) & (probed >= 0)
            ]
        return entries & _ID_MASK | entries >> 63

    @cached_property
    def merges(self) -> dict[int, int]:
        """A mapping from packed pair to merged piece id, for scalar lookups."""
        entries = self._pair_table[self._pair_table & _ID_MASK < self.none]
        return dict(
            zip(
                (entries >> _ID_BITS).tolist(),
                (entries & _ID_MASK).tolist(),
                strict=True,
            )
        )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as piece ids, with BPE-dropout seeded by the text's 64-bit key."""
        prefixed = [self.prefix + text if text else "" for text in texts]
        lengths = np.array([len(text) + 1 for text in prefixed])
        code_points = np.frombuffer(
            "\0".join(["", *prefixed, ""]).encode("utf-32-le"), np.uint32
        )
        boundaries = counts_to_offsets(lengths)
        symbols = self.characters(code_points)
        symbols[boundaries] = self.none
        salts = (
            concat_ranges(np.append(keys, 0), np.append(lengths, 1)).view(np.uint64)
            * ODD_MULTIPLIER
        )
        _MergeQueue(self, symbols, salts, dropout).run()

        symbols[boundaries] = -1
        remaining = np.flatnonzero(symbols >= 0)
        ids, offsets = self._with_byte_fallback(
            symbols[remaining], code_points[remaining]
        )
        return to_list_array(
            ids, np.diff(offsets[np.searchsorted(remaining, boundaries)])
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list, skipping special and null ids. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten()
        if not np.all(
            (0 <= (non_null := ids.drop_null().to_numpy())) & (non_null < self.size)
        ):
            raise ValueError(f"token ids must lie between 0 and {self.size - 1}")
        _, offsets, data = self._spellings.take(ids).buffers()
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        boundaries = np.frombuffer(offsets, np.int32)[counts_to_offsets(counts)]
        return [
            str(data[start:end], errors="replace").removeprefix(self.prefix)
            for start, end in pairwise(boundaries)
        ]

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode out-of-vocabulary characters as bytes. Return the ids and per-symbol offsets."""
        unknown = np.flatnonzero(symbols == self.none)
        n_ids = np.ones(len(symbols), np.int64)
        n_ids[unknown] += np.searchsorted([0x7F, 0x7FF, 0xFFFF], code_points[unknown])
        utf8 = code_points[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, n_ids)
        ids[ids == self.none] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        return ids, counts_to_offsets(n_ids)

    def _pairs(self, ids: dict[str, int]) -> dict[int, int]:
        bigrams = {pair: self.none for text in ids for pair in pairwise(text)}
        splits = {
            (text[:i], text[i:]): ids[text] for text in ids for i in range(1, len(text))
        }
        return {
            ids[left] << _ID_BITS | ids[right]: piece
            for (left, right), piece in (bigrams | splits).items()
            if left in ids and right in ids
        }

    @classmethod
    def _hash_table(cls, pairs: dict[int, int]) -> np.ndarray:
        table = [-1] * (1 << (4 * len(pairs)).bit_length())
        slots = cls._slots(np.array(list(pairs), np.int64), len(table)).tolist()
        for slot, (pair, piece) in zip(slots, pairs.items(), strict=True):
            while table[slot] >= 0:
                slot = (slot + 1) % len(table)
            table[slot] = pair << _ID_BITS | piece
        return np.array(table)

    @staticmethod
    def _slots(pairs: np.ndarray, n_slots: int) -> np.ndarray:
        return (
            pairs.view(np.uint64) * ODD_MULTIPLIER >> 65 - n_slots.bit_length()
        ).view(np.int64)


class _MergeQueue:
    """Merges ``symbols`` in place, best score first and leftmost on ties; consumed ones become -1.

    No merge can span two characters that are never adjacent in a piece. The runs between these
    boundaries are independent, so each iteration applies the best candidate of every run. A
    candidate dropped by the keyed hash is never retried, but its symbols can still merge with
    other neighbours.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._salts = salts
        self._skip_below = int(dropout * 2**64)
        self._no_rank = vocabulary.ranks[-1]
        self._following = np.arange(1, len(symbols) + 1)
        self._preceding = np.arange(-1, len(symbols) - 1)

        pairs = symbols[:-1].astype(np.int64) << _ID_BITS | symbols[1:]
        self._pieces = vocabulary.look_up(pairs)
        self._ranks = self._rank(pairs, self._pieces, salts[:-1])

    def run(self) -> None:
        starts = np.flatnonzero(self._pieces < 0) + 1
        starts, lengths = starts[:-1], np.diff(starts)
        is_long = lengths > _LONGEST_SCAN
        for start, length in zip(starts[is_long], lengths[is_long], strict=True):
            self._merge_with_heap(start, start + length)

        short_runs = np.flatnonzero((lengths > 1) & ~is_long)
        short_runs = short_runs[
            np.argsort(lengths[short_runs].astype(np.uint8), kind="stable")
        ]
        starts, lengths = starts[short_runs], lengths[short_runs]
        views = {
            n: sliding_window_view(self._ranks, n - 1)
            for n in lengths[find_runs(lengths)[0]]
        }
        while len(starts):
            best = starts.copy()
            for first, count in zip(*find_runs(lengths), strict=True):
                same_length = slice(first, first + count)
                best[same_length] += views[lengths[first]][starts[same_length]].argmin(
                    axis=1
                )
            active_runs = np.flatnonzero(self._ranks[best] < self._no_rank)
            starts, lengths = starts[active_runs], lengths[active_runs]
            self._merge(best[active_runs])

    def _merge(self, left: np.ndarray) -> None:
        right = self._following[left]
        after = self._following[right]
        self._symbols[left] = merged = self._pieces[left]
        self._symbols[right], self._ranks[right] = -1, self._no_rank
        self._following[left], self._preceding[after] = after, left
        self._propose(left, merged << _ID_BITS | self._symbols[after])
        before = self._preceding[left]
        self._propose(
            before, self._symbols[before].astype(np.int64) << _ID_BITS | merged
        )

    def _propose(self, left: np.ndarray, pairs: np.ndarray) -> None:
        self._pieces[left] = pieces = self._vocabulary.look_up(pairs)
        self._ranks[left] = self._rank(pairs, pieces, self._salts[left])

    def _rank(
        self, pairs: np.ndarray, pieces: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        is_dropped = mix64(salts + pairs.view(np.uint64)) < self._skip_below
        return np.maximum(self._vocabulary.ranks[pieces], is_dropped * self._no_rank)

    def _merge_with_heap(self, start: int, end: int) -> None:
        merges = self._vocabulary.merges
        ranks = self._vocabulary.ranks
        symbols = self._symbols
        following = self._following
        preceding = self._preceding
        heap: list[tuple[int, int, int]] = []

        def get_pair(left: int) -> int:
            return symbols.item(left) << _ID_BITS | symbols.item(following.item(left))

        def push_candidate(left: int) -> None:
            if (pair := get_pair(left)) in merges:
                heapq.heappush(heap, (ranks.item(merges[pair]), left, pair))

        for left in range(start, end - 1):
            push_candidate(left)
        with np.errstate(over="ignore"):
            while heap:
                _, left, pair = heapq.heappop(heap)
                if (
                    get_pair(left) == pair
                    and mix64(self._salts[left] + pair) >= self._skip_below
                ):
                    right = following[left]
                    symbols[left], symbols[right] = merges[pair], -1
                    following[left], preceding[following[right]] = (
                        following[right],
                        left,
                    )
                    push_candidate(preceding.item(left))
                    push_candidate(left)
