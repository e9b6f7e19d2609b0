"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# The odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _HASH_MULTIPLIERS[1]
    return mixed


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned 64-bit hashes, and the sorted hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A second sort corrects the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


def group_by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return indices that stably group equal 64-bit integers, and each group's start and length."""
    order, sorted_hashes = sort_hashes(hash_uint64(values.view(np.uint64)))
    return order, *find_runs(sorted_hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    n_rows = len(columns[0])
    is_run_start = np.zeros(n_rows, bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], n_rows)[: len(starts)] - starts


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``, or one oversized item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_blocks(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split batches of non-null string or binary values into size-bounded blocks."""
    for batch in batches:
        for block_slice in slice_by_weight(
            pc.binary_length(batch).to_numpy(), max_bytes
        ):
            yield batch[block_slice]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists into one list per range in ``offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def compress_array(values: np.ndarray) -> bytes:
    """Compress a vector or matrix, byte-shuffling each row so unused high bytes compress well."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(*values.shape, values.itemsize)
    )
    return _COMPRESSOR.compress(byte_planes.swapaxes(-1, -2).ravel())


def decompress_array(compressed: bytes, dtype: type, n_rows: int = 1) -> np.ndarray:
    """Decompress :func:`compress_array` output into a matrix; a vector becomes a single row."""
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(_DECOMPRESSOR.decompress(compressed), np.uint8).reshape(
        n_rows, itemsize, -1
    )
    value_bytes = np.empty((n_rows, byte_planes.shape[2], itemsize), np.uint8)
    for byte_index in range(itemsize):
        value_bytes[:, :, byte_index] = byte_planes[:, byte_index]
    return value_bytes.view(dtype)[:, :, 0]
