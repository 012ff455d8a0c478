"""NumPy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a column into slices that exceed ``target_bytes`` by at most the size of their last value."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_block_slices(size: int, block_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + block_size, size))
        for start in range(0, size, block_size)
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def get_run_lengths(starts: np.ndarray, size: int) -> np.ndarray:
    return np.diff(starts, append=size)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within its run, given consecutive run lengths."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(lengths)[run_indices],
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of small non-negative integers.

    Each value is bit-packed with its index so that the much faster plain sort can be used.
    """
    index_bits = len(values).bit_length()
    packed = values.astype(np.int64) << index_bits | np.arange(len(values))
    packed.sort()
    return packed & ((1 << index_bits) - 1)
