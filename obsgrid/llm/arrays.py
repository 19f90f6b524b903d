"""Conversions between Arrow batches and flat NumPy arrays inside tasks.

A string or list column is represented as one flat array of values plus `offsets`: row i is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that a batch of empty texts is also bounded.
ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row's values. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows])
    return sums


def find(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `sorted_keys`, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every `window_size` consecutive values, modulo 2**64."""
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    span = 1
    for bit in f"{window_size:b}"[1:]:
        doubled_hashes = hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 1 << 64))
        doubled_hashes += hashes[span:]
        hashes, span = doubled_hashes, 2 * span
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + values[span:]
            span += 1
    return hashes


def hash_to_bits(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash each key to a uniformly distributed integer of `num_bits` bits."""
    hashes = keys.astype(np.uint64, copy=False) * np.uint64(_HASH_BASE)
    hashes >>= np.uint64(64 - num_bits)
    return hashes.view(np.int64)


def flatten_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    _, offsets, data = (large_array := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. Inverse of `flatten_binary`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build a list column, inverting `flatten_lists`. Without offsets, all values go in a single row."""
    list_offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode rows of non-negative integers as varints, seven bits per byte, so small values take one byte."""
    byte_lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << shift
    byte_offsets = sizes_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        remaining = np.flatnonzero(values > 127)
        data[positions] = values | 128
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
    data[byte_offsets[1:] - 1] &= 127
    return binary_column(data, byte_offsets[[0, -1] if offsets is None else offsets])


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into values and offsets. Inverse of `pack`."""
    data, offsets = flatten_binary(column)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    multibyte_indices = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[multibyte_indices] - 1
    while len(multibyte_indices):
        values[multibyte_indices] = (
            values[multibyte_indices] << 7 | data[positions] & 127
        )
        remaining = np.flatnonzero(data[positions - 1] > 127)
        multibyte_indices = multibyte_indices[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(end_positions, offsets)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of a column that each hold at most `max_bytes` of text, or a single longer text."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES, max_bytes
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS. Reused Spark workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `max_bytes`, measured by the `text` column."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_texts(batch["text"], max_bytes // 16):
            buffer.append(chunk := batch[row_slice])
            buffered_bytes += chunk["text"].nbytes + ROW_BYTES * len(chunk)
            if buffered_bytes >= max_bytes:
                full_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield full_batch
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` without splitting a group, yielding each batch and its group offsets."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        offsets = runs(*(batch[key].to_numpy() for key in keys))
        for group_slice in slice_by_size(np.diff(offsets), max_rows):
            boundaries = offsets[group_slice.start : group_slice.stop + 1]
            buffer = [batch[boundaries[0] : boundaries[-1]]]
            buffer_offsets = boundaries - boundaries[0]
            if boundaries[-1] < len(batch):
                yield buffer[0], buffer_offsets
    if buffer:
        yield buffer[0], buffer_offsets


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row as its own batch, for rows that each hold an entire block of data."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1)
