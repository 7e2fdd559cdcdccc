"""NumPy and Arrow helpers for processing a single batch within a task."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Bytes of text per batch. Intermediate arrays use about twenty times as much memory.
BATCH_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Header of a compressed array: the number of values and the bytes per value.
_SHAPE_HEADER_FORMAT = "<IH"


def reuse_freed_memory() -> None:
    """Raise the allocator's trim threshold so each batch reuses memory freed by the previous one.

    glibc returns free memory to the OS once it reaches twice the size of the largest freed block
    under 32 MB, causing page faults on reuse. The block allocated here is never accessed.
    """
    np.empty(31 << 20, np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a length-`size` mask of positions in any span. Starts and ends must be ascending."""
    ends = np.minimum(ends, np.append(starts[1:], size)[: len(ends)])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices of 64-bit hashes, along with the sorted hashes.

    Sorting values is several times faster than argsort, so each index is packed into its hash's
    low bits. A second sort over the nearly sorted data corrects the few pairs left out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint32)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        return order[correction], sorted_hashes[correction]
    return order, sorted_hashes


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit hashes and the index of each input hash among them."""
    order, sorted_hashes = sort_hashes(hashes)
    starts = run_starts(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    is_new = np.zeros(len(hashes), np.int32)
    is_new[starts[1:]] = 1
    inverse[order] = np.cumsum(is_new, dtype=np.int32)
    return sorted_hashes[starts], inverse


def lookup_hashes(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each 64-bit hash in the ascending `sorted_keys`, or -1 if not found.

    A table indexed by leading bits resolves most lookups. Collisions fall back to binary search.
    """
    prefix_bits = len(sorted_keys).bit_length() + 4
    slots = (sorted_keys >> np.uint64(64 - prefix_bits)).view(np.int64)
    table = np.zeros(1 << prefix_bits, np.int32)
    table[slots] = np.arange(len(sorted_keys))
    table[slots[1:][slots[1:] == slots[:-1]]] = -1
    indices = table[(hashes >> np.uint64(64 - prefix_bits)).view(np.int64)]
    collisions = np.flatnonzero(indices < 0)
    indices[collisions] = np.minimum(
        np.searchsorted(sorted_keys, hashes[collisions]), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == hashes, indices, -1)


def chain_hash(state: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash in `state` with one more item."""
    mixed = state + item
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to `limit`. A heavier element gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compress(values: np.ndarray) -> bytes:
    """Compress integers, or rows of three or more float32 values, with zstd.

    Integers are byte-shuffled first, because small or sorted values share their high bytes.
    """
    width = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    byte_matrix = (
        np.ascontiguousarray(values).view(np.uint8).reshape(len(values), width)
    )
    data = (byte_matrix if values.ndim > 1 else byte_matrix.T).ravel()
    return struct.pack(_SHAPE_HEADER_FORMAT, len(values), width) + pa.compress(
        data, "zstd", asbytes=True
    )


def decompress(compressed: bytes) -> np.ndarray:
    """Restore the values passed to `compress`. Integers are returned signed, at the same width."""
    size, width = struct.unpack_from(_SHAPE_HEADER_FORMAT, compressed)
    payload = compressed[struct.calcsize(_SHAPE_HEADER_FORMAT) :]
    data = np.frombuffer(pa.decompress(payload, size * width, "zstd"), np.uint8)
    if width > 8:
        return data.reshape(size, width).view(np.float32)
    unshuffled = np.empty(size * width, np.uint8)
    for position in range(width):
        unshuffled[position::width] = data[position * size : (position + 1) * size]
    return unshuffled.view(f"i{width}")


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of `values` between consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold up to `limit` bytes of text each. A longer text gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_weight(np.diff(raw_bytes(batch[column])[1]), limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of whole groups with group offsets. Input must be sorted by integer `keys`."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = run_starts(*(batch[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        pending = [batch[start:] for start in starts[-1:]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])
