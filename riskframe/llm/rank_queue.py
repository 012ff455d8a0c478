"""A priority queue for small integer ranks."""

import numpy as np

from riskframe.llm.batches import find_run_starts, stable_argsort


class RankQueue:
    """A bucket queue of positions by rank, with a hierarchical bitmap of 64-bit words marking non-empty buckets.

    Finding the minimum rank takes one find-first-set per level; three levels cover 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or n_ranks > 1:
            n_ranks = (n_ranks + 63) // 64
            self._levels.append([0] * n_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = stable_argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._buckets:
                self._buckets[rank], index = [], rank
                for level in self._levels:
                    index, bit = divmod(index, 64)
                    level[index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
