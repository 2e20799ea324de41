"""Vectorized BagMinHash signatures (Ertl, 2018) for the shingle multisets of a batch of texts.

Each unit of an element's weight has a rate-1 Poisson process, seeded by the element, whose points
are assigned to random signature slots. Each slot stores its minimum arrival time. Two bags share
the same processes wherever their weights overlap, so the probability that they match in a slot is
exactly their weighted Jaccard similarity.

Weight units are never enumerated. One process represents a range of units and is split in half
only while its next point arrives early enough to affect the signature.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import (
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
)
from tillwise.llm.words import ODD_MULTIPLIER, TokenizedTexts, hash_ngrams

# Each key packs a row index above a 48-bit shingle hash, so a single sort groups all the bags.
_SHINGLE_BITS = 48


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their per-text frequencies for up to 65,536 texts."""

    keys: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build one bag per text. Short or empty texts are padded to a single shingle."""
        tokens = TokenizedTexts(texts, fold_case=True)
        lengths = np.maximum(tokens.counts, shingle_size)
        offsets = counts_to_offsets(lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], tokens.counts)] = tokens.hashes
        sizes = lengths - shingle_size + 1
        shingles = hash_ngrams(padded, shingle_size)[concat_ranges(offsets[:-1], sizes)]
        keys = (
            counts_to_run_ids(sizes).view(np.uint64) << _SHINGLE_BITS
            | shingles >> 64 - _SHINGLE_BITS
        )
        keys.sort()
        run_starts, weights = find_runs(keys)
        return cls(keys[run_starts], weights, sizes)

    @cached_property
    def rows(self) -> np.ndarray:
        return (self.keys >> _SHINGLE_BITS).view(np.int64)

    @cached_property
    def shingles(self) -> np.ndarray:
        return self.keys & (1 << _SHINGLE_BITS) - 1

    def parities(self, n_words: int) -> np.ndarray:
        """Return a parity sketch of 64-bit words per bag; each shingle occurrence flips one bit.

        The Hamming distance between two sketches is a lower bound on the number of occurrences
        in which their bags differ.
        """
        sketches = np.zeros((len(self.sizes), n_words), np.uint64)
        masks = (self.weights & 1).view(np.uint64) << (self.shingles & 63)
        np.bitwise_xor.at(sketches, (self.rows, (self.shingles >> 6) % n_words), masks)
        return sketches.view(np.int64)

    def similarities(self, other: "Bags") -> np.ndarray:
        """Compute the row-wise weighted Jaccard similarity with ``other``."""
        indices = np.searchsorted(other.keys, self.keys).clip(max=len(other.keys) - 1)
        min_weights = np.minimum(self.weights, other.weights[indices])
        intersections = np.bincount(
            self.rows, min_weights * (other.keys[indices] == self.keys)
        )
        return intersections / (self.sizes + other.sizes - intersections)


class _Processes(NamedTuple):
    """Poisson processes, each covering the range ``(low, low + width]`` of an element's weight."""

    element: np.ndarray
    low: np.ndarray
    width: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))

    def halves(self) -> "_Processes":
        """Split each process in half.

        One half inherits the pending point. Poisson processes are memoryless, so the other half
        draws a new waiting time.
        """
        half_width = self.width // 2
        point_side = self.seed & 1
        children = []
        for side in (0, 1):
            seed = mix64(self.seed + side + 1)
            time = self.time + (point_side != side) * _to_exponential(seed) / half_width
            children.append(
                (self.element, self.low + side * half_width, half_width, seed, time)
            )
        return _Processes(*map(np.concatenate, zip(*children, strict=True)))


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return one signature of ``n_slots`` minimum arrival times per bag."""
    signatures = np.full((len(bags.sizes), n_slots), np.inf)
    # 95% of bags fill every slot within this time limit. The rest retry with the limit doubled.
    time_limits = n_slots * (np.log(n_slots) + 3) / bags.sizes
    elements = np.arange(len(bags.keys))
    while len(elements):
        element_limits = time_limits[bags.rows]
        processes = _create_root_processes(bags, elements)
        while len(processes.element):
            is_active = processes.time <= element_limits[processes.element]
            is_active &= processes.low < bags.weights[processes.element]
            is_unit = processes.width == 1
            _record_points(
                processes.where(is_active & is_unit), bags.rows, time_limits, signatures
            )
            processes = processes.where(is_active & ~is_unit).halves()
        elements = np.flatnonzero((signatures.max(axis=1) > time_limits)[bags.rows])
        time_limits = 2 * time_limits
    return signatures


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per bag and LSH band of consecutive signature slots."""
    slots = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    hashes = mix64(np.arange(n_bands, dtype=np.uint64))
    for slot in range(slots.shape[2]):
        hashes = mix64(hashes + slots[:, :, slot])
    return hashes.view(np.int64)


def _create_root_processes(bags: Bags, elements: np.ndarray) -> _Processes:
    """Create processes for units 1, 2, 3-4, 5-8, etc., so the common weight of 1 needs no split."""
    roots, low = [], 0
    while len(elements):
        width = max(low, 1)
        seed = mix64(bags.shingles[elements] + (low + 1) * ODD_MULTIPLIER % 2**64)
        bounds = [np.full(len(elements), bound) for bound in (low, width)]
        roots.append((elements, *bounds, seed, _to_exponential(seed) / width))
        low += width
        elements = elements[bags.weights[elements] > low]
    return _Processes(*map(np.concatenate, zip(*roots, strict=True)))


def _record_points(
    processes: _Processes,
    element_rows: np.ndarray,
    time_limits: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Advance rate-1 processes to their time limits, updating ``signatures`` in place.

    The number of points drawn doubles on each iteration.
    """
    n_slots = signatures.shape[1]
    rows = element_rows[processes.element]
    seeds = processes.seed
    times = processes.time
    n_points = 1
    while len(rows):
        steps = np.arange(n_points, 2 * n_points, dtype=np.uint64) * ODD_MULTIPLIER
        random_bits = mix64(seeds + steps[:, None])
        waiting_times = _to_exponential(random_bits)
        next_times = times + waiting_times.cumsum(axis=0)
        slots = ((random_bits & 0xFFFFF) * n_slots >> 20).view(np.int64)
        slots += rows * n_slots
        np.minimum.at(
            signatures.ravel(), slots.ravel(), (next_times - waiting_times).ravel()
        )
        active = np.flatnonzero(next_times[-1] <= time_limits[rows])
        rows = rows[active]
        seeds = seeds[active]
        times = next_times[-1][active]
        n_points *= 2


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to Exp(1) samples, reserving the low 20 bits for other random choices."""
    return -np.log(((random_bits >> 20).view(np.int64) + 0.5) * 2.0**-44)
