"""Helpers for running NumPy kernels over Arrow batches in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Kernels use tens of bytes of memory per byte of text, plus per-row overhead even for empty rows.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to chunks of about ``chunk_bytes`` of text, without splitting rows.

    The kernel must return one array or list for each column of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_arrays(
                    list(kernel(chunk)), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, spark_schema)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements equal in all ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _iter_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    starts, _ = find_runs(counts_to_offsets(row_sizes)[:-1] // chunk_bytes)
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
