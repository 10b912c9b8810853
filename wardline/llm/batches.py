"""Task-side helpers shared by the operators: Arrow/NumPy conversion and binary packing of rows for shuffles."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of this size to bound task memory regardless of the batch size.
CHUNK_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 32


def chunk_bounds(
    values: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) bounds of consecutive slices, each holding at most `max_bytes` plus one value."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
    return (
        pairwise([0, *split_points.tolist(), len(values)]) if len(values) else iter(())
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each hold about `max_bytes` of the given string column."""
    for batch in batches:
        for start, stop in chunk_bounds(batch[column], max_bytes):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Release freed memory to the OS. Arrow's allocator and glibc's (used by NumPy) otherwise retain it for reuse."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def find(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search `sorted_values` for `values`, returning a membership mask and the indices of the matches."""
    if not len(sorted_values):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    found = sorted_values[indices] == values
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    values = values.view(np.uint64)
    values = values ^ (shifted := values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= np.right_shift(values, 27, out=shifted)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= np.right_shift(values, 31, out=shifted)
    return values


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one binary value, so the JVM copies it in bulk rather than per element."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `pack_binary`, returning the flat values and segment offsets. Strings are unpacked as bytes."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    if not len(packed):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def argsort_by_bucket(buckets: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the indices that stably sort by bucket. Keys are downcast so that NumPy can use a radix sort."""
    return np.argsort(buckets.astype(np.min_scalar_type(num_buckets)), kind="stable")


def pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack columns into one row per bucket. The input must already be grouped by bucket."""
    starts = run_starts(buckets)
    offsets = np.append(starts, len(buckets))
    packed = {name: pack_binary(values, offsets) for name, values in columns.items()}
    return {"bucket": pa.array(buckets[starts].astype(np.int64)), **packed}


def groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batch slices for each group. The batches must be sorted by the integer key `column`."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, stop in pairwise([*run_starts(keys), len(keys)]):
                yield keys[start], batch.slice(start, stop - start)

    return (
        (batch_slice for _, batch_slice in group)
        for _, group in groupby(iter_keyed_slices(), key=itemgetter(0))
    )


def split_build_and_stream(
    batches: Iterator[pa.RecordBatch], stream_flag_column: str
) -> tuple[pa.Table | None, Iterator[pa.RecordBatch]]:
    """Split a group sorted by a boolean column into a build-side table (false rows) and a stream (true rows)."""
    build_batches = []
    for batch in batches:
        split_index = len(batch) - batch[stream_flag_column].true_count
        build_batches.append(batch.slice(0, split_index))
        if split_index < len(batch):
            build_table = pa.Table.from_batches(build_batches).combine_chunks()
            return (
                (build_table, chain([batch.slice(split_index)], batches))
                if len(build_table)
                else (None, iter(()))
            )
    return None, iter(())
