"""Arrays and a priority queue that spill to disk within a single task.

Spill files are anonymous temporary files in Spark's local directories and are deleted when the task
ends. No other task reads them, so losing an executor only costs a retry.
"""

import os
import tempfile
from collections import deque
from typing import BinaryIO

import numpy as np

ARRAY_BYTES = 8 * 2**20
QUEUE_BYTES = 16 * 2**20


def create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def close_and_memmap(file: BinaryIO, dtype) -> np.ndarray:
    """Flush and close the file, and return its contents as a memory-mapped array."""
    with file:
        file.flush()
        return np.asarray(np.memmap(file, dtype))


def memmap_zeros(size: int, dtype) -> np.ndarray:
    if (n_bytes := size * np.dtype(dtype).itemsize) <= ARRAY_BYTES:
        return np.zeros(size, dtype)
    file = create_spill_file()
    file.truncate(n_bytes)
    return close_and_memmap(file, dtype)


class SpillQueue:
    """A monotone priority queue of (priority, payload) pairs, FIFO among equal priorities.

    ``boundaries`` partition the priority range into pages, each of which must either fit in memory or
    cover a single priority. Data beyond ``QUEUE_BYTES`` spills to disk.
    """

    def __init__(self, boundaries: np.ndarray, block: int):
        self._edges, self._block = boundaries, block
        self._pages: list[deque] = [deque() for _ in boundaries[1:]]
        self._current = 0
        self._resident = 0
        self._file = create_spill_file()

    def close(self) -> None:
        self._file.close()

    def push(self, priorities: np.ndarray, payloads: np.ndarray) -> None:
        """Enqueue pairs, which must be sorted by ascending priority and must not precede the current page."""
        pairs = np.column_stack([priorities, payloads])
        page_offsets = np.searchsorted(priorities, self._edges)
        if should_spill := self._resident + pairs.nbytes > QUEUE_BYTES:
            file_offset = self._file.seek(0, os.SEEK_END)
            self._file.write(pairs.tobytes())
        else:
            self._resident += pairs.nbytes
        nonempty = np.flatnonzero(page_offsets[1:] > page_offsets[:-1])
        for page, start, end in zip(
            nonempty.tolist(),
            page_offsets[nonempty].tolist(),
            page_offsets[nonempty + 1].tolist(),
        ):
            run = (
                (file_offset + 16 * start, 16 * (end - start))
                if should_spill
                else pairs[start:end].tobytes()
            )
            self._pages[page].append(run)

    def pop(self) -> tuple[np.ndarray, np.ndarray, int] | None:
        """Dequeue the next page, or one block of a single-priority page, in insertion order.

        Returns the priorities, the payloads and a lower bound on the priorities still queued, or None
        if the queue is empty.
        """
        while not self._pages[self._current]:
            self._current += 1
            if self._current == len(self._pages):
                return None
        page, (low, high) = (
            self._pages[self._current],
            self._edges[self._current : self._current + 2],
        )
        buffer = bytearray()
        while page and (high > low + 1 or len(buffer) < 16 * self._block):
            if isinstance(run := page.popleft(), bytes):
                self._resident -= len(run)
            else:
                self._file.seek(run[0])
                run = self._file.read(run[1])
            buffer += run
        priorities, payloads = np.frombuffer(buffer, np.int64).reshape(-1, 2).T
        return priorities, payloads, high if high > low + 1 else low
