"""Helpers for shuffling packed numeric arrays instead of individual rows.

A corpus has about as many n-grams as words, and with one row per n-gram the row overhead would far
exceed the payload. Each task instead emits one row per target partition, containing the raw bytes
of its arrays.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bucketize_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of `num_buckets` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack_by_partition(
    name: str, partition_ids: np.ndarray, **columns: np.ndarray | int
) -> pa.RecordBatch:
    """Build one row per run of `partition_ids`, slicing array columns and repeating scalars."""
    bounds = find_run_boundaries(partition_ids)

    def pack_column(values: np.ndarray | int) -> pa.Array | np.ndarray:
        if isinstance(values, np.ndarray):
            return pack_binary(values, bounds)
        return np.full(len(bounds) - 1, values, np.int64)

    packed_columns = {column: pack_column(values) for column, values in columns.items()}
    return pa.record_batch({name: partition_ids[bounds[:-1]]} | packed_columns)


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row of the ragged array `values` into one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the packed arrays of all rows into one array of `dtype`."""
    rows = pa.ListArray.from_arrays(
        [0, len(column)], column.combine_chunks().cast(pa.binary())
    )
    return np.frombuffer(pc.binary_join(rows, b"")[0].as_buffer(), dtype)


def sizes(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the number of values packed in each row."""
    return pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    order = np.argsort(keys)
    starts = find_run_boundaries(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def lookup_indices(unique_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `unique_keys`, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(unique_keys)).fill_null(-1).to_numpy()
