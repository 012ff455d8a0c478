"""Build suffix and longest common prefix (LCP) arrays by induced sorting with disk-backed priority queues.

Based on Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory" (2013). Once
the leftmost S-type (LMS) suffixes are sorted, an ascending and a descending pass induce the order of
all other suffixes. The LMS suffixes are sorted by recursing on the names (ranks) of the LMS substrings.
Each queue entry holds a suffix and its LCP with the preceding one. The text and all tables are
memory-mapped, and each step processes one block of entries at a time.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from riskframe.llm import spill
from riskframe.llm.batches import iter_block_slices, find_run_starts, stable_argsort

BLOCK = 2**15
MAX_BLOCKS = 2_048

SuffixArrayWithLcp = tuple[np.ndarray, np.ndarray]


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, depth: int
) -> SuffixArrayWithLcp:
    """Return the suffix array and each suffix's LCP with its predecessor, capped at ``depth``.

    ``text`` must have at least two symbols, all less than ``alphabet_size``, and end in a unique 0 sentinel.
    """
    if not 0 < depth < 255:
        raise ValueError("Common prefixes are counted up to a depth of 1 to 254.")
    level = _RecursionLevel(text, alphabet_size)
    lms_positions = level.valleys()
    names, n_names = level.name_stretches(lms_positions)
    if n_names < len(lms_positions):
        reduced_sa, reduced_lcps = build_suffix_array(names, n_names, depth)
    else:
        reduced_sa, reduced_lcps = spill.memmap_zeros(
            n_names, level.index
        ), spill.memmap_zeros(n_names, np.uint8)
        for block in iter_block_slices(n_names, level.block):
            reduced_sa[names[block]] = np.arange(block.start, block.stop)
    del names

    def iter_sorted_lms() -> Iterator[SuffixArrayWithLcp]:
        """Yield the sorted LMS suffixes, converting their LCPs from whole LMS substrings to symbols."""
        for block in iter_block_slices(len(lms_positions), level.block):
            current = reduced_sa[block]
            previous = reduced_sa[np.arange(block.start, block.stop) - 1]
            positions = lms_positions[current]
            mismatch_starts = lms_positions[current + reduced_lcps[block]]
            base_lcps = np.minimum(mismatch_starts - positions, depth)
            yield positions, base_lcps + level.common(
                mismatch_starts,
                lms_positions[previous + reduced_lcps[block]],
                depth - base_lcps,
            )

    descending = level.induce(iter_sorted_lms(), depth)
    return level.turn_round(
        ((positions, lcps) for positions, lcps, _ in descending), len(text)
    )


class _RecursionLevel:
    """The text and sorting steps for one level of the recursion."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        self.text, self.alphabet = text, alphabet_size
        self.block = max(BLOCK, len(text) // MAX_BLOCKS)
        self.index = np.int32 if len(text) < 2**31 else np.int64

    def valleys(self) -> np.ndarray:
        """Return the LMS positions: the start of each local minimum in the text, plus the final position."""
        file = spill.create_spill_file()
        run_starts = np.empty(0, np.int64)
        for block in iter_block_slices(len(self.text) - 1, self.block):
            changes = np.flatnonzero(self.text[1:][block] != self.text[block])
            run_starts = np.concatenate([run_starts[-1:], block.start + 1 + changes])
            is_increase = self.text[run_starts] > self.text[run_starts - 1]
            file.write(
                run_starts[:-1][is_increase[1:] & ~is_increase[:-1]]
                .astype(self.index)
                .tobytes()
            )
        file.write(self.index(len(self.text) - 1).tobytes())
        return spill.close_and_memmap(file, self.index)

    def common(self, left: np.ndarray, right: np.ndarray, limits) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison, capped at ``limits``."""
        lengths = np.zeros(len(left), np.int64)
        limits = np.broadcast_to(limits, len(left))
        active = np.flatnonzero((limits > 0) & (left != right))
        offset = 0
        while len(active):
            active = active[
                self.text[left[active] + offset] == self.text[right[active] + offset]
            ]
            lengths[active] = offset = offset + 1
            active = active[limits[active] > offset]
        return lengths

    def name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings."""
        lms_lookup = spill.memmap_zeros(len(self.text) // 2 + 1, self.index)
        for block in iter_block_slices(len(lms_positions), self.block):
            lms_lookup[lms_positions[block] // 2] = np.arange(block.start, block.stop)
        unsorted = (
            (lms_positions[block], 0)
            for block in iter_block_slices(len(lms_positions), self.block)
        )
        lms_blocks = (
            (positions[is_lms], lcps[is_lms])
            for positions, lcps, is_lms in self.induce(unsorted, 0)
        )
        sorted_lms, _ = self.turn_round(lms_blocks, len(lms_positions))
        names = spill.memmap_zeros(len(lms_positions), self.index)
        last_rank = 0
        for block in iter_block_slices(len(lms_positions) - 1, self.block):
            starts = sorted_lms[block.start : block.stop + 1].astype(np.int64)
            lms_indices = lms_lookup[starts // 2]
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            ranks = last_rank + np.cumsum(
                self.common(starts[1:], starts[:-1], limits) < lengths[1:]
            )
            names[lms_indices[1:]], last_rank = ranks, int(ranks[-1])
        return names, last_rank + 1

    def turn_round(
        self, blocks: Iterable[SuffixArrayWithLcp], capacity: int
    ) -> SuffixArrayWithLcp:
        """Store the suffixes in reverse order, shifting each LCP to the other suffix of its pair."""
        positions = spill.memmap_zeros(capacity, self.index)
        lcps = spill.memmap_zeros(capacity + 1, np.uint8)
        end = capacity
        for block_positions, block_lcps in blocks:
            start = end - len(block_positions)
            positions[start:end], lcps[start + 1 : end + 1] = (
                block_positions[::-1],
                block_lcps[::-1],
            )
            end = start
        return positions[end:], lcps[end:-1]

    def induce(
        self, lms_blocks: Iterable[SuffixArrayWithLcp], depth: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all suffixes in descending order, with their LCPs and a mask of the LMS suffixes."""
        ascending = _InducedSortPass(self, True, depth).run(lms_blocks)
        l_type_blocks = (
            (positions[is_induced], lcps[is_induced])
            for positions, lcps, is_induced, _ in ascending
        )
        positions, lcps = self.turn_round(l_type_blocks, len(self.text))
        seeds = [
            (positions[block], lcps[block])
            for block in iter_block_slices(len(positions), self.block)
        ]
        for positions, lcps, is_induced, is_inducing in _InducedSortPass(
            self, False, depth
        ).run(seeds):
            yield positions, lcps, is_induced & ~is_inducing


class _InducedSortPass:
    """Pops suffixes in sorted order and enqueues the suffix starting one position earlier if it sorts later.

    A suffix's priority is twice the rank of its first symbol in the pass direction, plus one for a seed.
    """

    def __init__(self, level: _RecursionLevel, ascending: bool, depth: int):
        self.level = level
        self.rising = ascending
        self.depth = depth
        # Per symbol: the block that last induced it (last_block) and the minimum LCP in the rest of it (tails).
        # Per block: the minimum LCP across all later blocks (floors).
        self.last_block = spill.memmap_zeros(level.alphabet if depth else 0, np.int32)
        self.tails = spill.memmap_zeros(level.alphabet if depth else 0, np.uint8)
        self.floors = np.zeros(1, np.uint8)
        self.previous = -2, 0

    def _priority(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.level.text[positions].astype(np.int64)
        return 2 * (symbols if self.rising else self.level.alphabet - 1 - symbols)

    def _edges(self) -> np.ndarray:
        """Choose page boundaries by sampling; a symbol frequent enough to fill a block gets dedicated pages."""
        size = len(self.level.text)
        sample = np.random.default_rng(0).integers(
            size, size=16 * (size // self.level.block)
        )
        quantiles = np.sort(self._priority(sample))[8::16]
        hot_keys = quantiles[1:][quantiles[1:] == quantiles[:-1]]
        return np.unique(
            np.concatenate(
                [[0, 2 * self.level.alphabet], quantiles, hot_keys + 1, hot_keys + 2]
            )
        )

    def run(
        self, seeds: Iterable[SuffixArrayWithLcp]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield positions, LCPs, a mask of induced suffixes, and a mask of suffixes that induce another."""
        with closing(spill.SpillQueue(self._edges(), self.level.block)) as queue:
            for positions, lcps in seeds:
                priorities = self._priority(positions) + 1
                order = stable_argsort(priorities)
                queue.push(
                    priorities[order], (positions.astype(np.int64) << 8 | lcps)[order]
                )
            while page := queue.pop():
                priorities, payloads, targets = self._complete(*page)
                positions, lcps = payloads >> 8, payloads.astype(np.uint8)
                is_inducing = targets >= priorities
                sources = np.flatnonzero(is_inducing)
                sources = sources[stable_argsort(targets[sources])]
                targets = targets[sources]
                n_in_page = np.searchsorted(targets, page[2])
                payloads = (positions[sources[n_in_page:]] - 1) << 8
                if self.depth:
                    payloads |= self._carry(
                        priorities, positions, lcps, sources, targets, n_in_page
                    )
                queue.push(targets[n_in_page:], payloads)
                # The 0 sentinel is induced last, as the symbol before position 0, so wrap its index around.
                positions[-1] %= len(self.level.text)
                yield positions, lcps, priorities & 1 == 0, is_inducing

    def _complete(
        self, priorities: np.ndarray, payloads: np.ndarray, page_end: int
    ) -> tuple[np.ndarray, ...]:
        """Extend a page with the suffixes it induces within its own priority range, then sort it.

        Also returns the priority of the suffix one position before each entry. Added suffixes have a
        placeholder LCP of 255.
        """
        targets = self._priority((payloads >> 8) - 1)
        if page_end <= priorities[0]:
            return priorities, payloads, targets
        rounds = [(priorities, payloads, targets)]
        parents = []
        round_offset = 0
        n_popped = len(payloads)
        while len(
            sources := np.flatnonzero((targets >= priorities) & (targets < page_end))
        ):
            parents.append(round_offset + sources)
            round_offset += len(payloads)
            priorities = targets[sources]
            payloads = (payloads[sources] - 256) | 255
            targets = self._priority((payloads >> 8) - 1)
            rounds.append((priorities, payloads, targets))
        priorities, payloads, targets = map(np.concatenate, zip(*rounds))
        insertion_order = np.arange(len(payloads))
        if parents:
            # Added suffixes follow the order of their parents, computed by pointer doubling along the chains.
            parent = np.concatenate(parents)
            rank = priorities[parent] * (n_popped + 1) + np.minimum(parent, n_popped)
            ancestor = (
                np.where(parent < n_popped, insertion_order[n_popped:], parent)
                - n_popped
            )
            for _ in range((len(parents) - 1).bit_length()):
                rank = np.unique(rank, return_inverse=True)[1]
                rank = rank * len(rank) + rank[ancestor]
                ancestor = ancestor[ancestor]
            insertion_order[n_popped:] = n_popped + np.argsort(rank)
        order = insertion_order[stable_argsort(priorities[insertion_order])]
        return priorities[order], payloads[order], targets[order]

    def _carry(
        self, priorities, positions, lcps, sources, targets, n_in_page: int
    ) -> np.ndarray:
        """Fill in the block's ``lcps`` in place and return the LCPs of the suffixes it enqueues.

        The LCP of two suffixes induced consecutively under the same symbol is one plus the minimum LCP
        between their sources. At boundaries between induced suffixes and seeds, the text is compared
        directly.
        """
        added = np.flatnonzero(lcps == 255)
        prev_priorities = np.append(self.previous[0], priorities[:-1])
        lcps[priorities != prev_priorities] = 0
        boundaries = np.flatnonzero(priorities == prev_priorities ^ 1)
        prev_positions = np.where(
            boundaries, positions[boundaries - 1], self.previous[1]
        )
        lcps[boundaries] = self.level.common(
            positions[boundaries], prev_positions, self.depth
        )
        self.previous = priorities[-1], positions[-1]

        run_starts = find_run_starts(targets)
        symbols = targets[run_starts] // 2
        starts = np.roll(sources, 1) + 1
        carried_min = np.full(len(sources), self.depth - 1, np.uint8)
        starts[run_starts] = 0
        carried_min[run_starts] = np.minimum(
            self.tails[symbols], self.floors[self.last_block[symbols]]
        )
        # The LCPs of added suffixes depend on each other, so lower them until they reach a fixed point.
        while True:
            rmq = _RangeMinimumTable(np.append(lcps, np.uint8(self.depth - 1)))
            new_lcps = 1 + np.minimum(
                rmq.between(starts[:n_in_page], sources[:n_in_page]),
                carried_min[:n_in_page],
            )
            if not (new_lcps < lcps[added]).any():
                break
            lcps[added] = np.minimum(lcps[added], new_lcps)
        last_sources = sources[np.roll(run_starts, -1) - 1]
        self.tails[symbols] = rmq.between(last_sources + 1, len(lcps))
        self.last_block[symbols] = len(self.floors)
        self.floors = np.append(
            np.minimum(self.floors, lcps.min()), np.uint8(self.depth)
        )
        return 1 + np.minimum(
            rmq.between(starts[n_in_page:], sources[n_in_page:]),
            carried_min[n_in_page:],
        )


class _RangeMinimumTable:
    """Sparse table for range minimum queries: row k holds the minimum of every 2 ** k consecutive values."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.table = np.tile(values, (self.size.bit_length(), 1))
        for level in range(1, len(self.table)):
            step = 2 ** (level - 1)
            prev_row = self.table[level - 1]
            np.minimum(prev_row[:-step], prev_row[step:], out=self.table[level, :-step])

    def between(self, first: np.ndarray, last) -> np.ndarray:
        level = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        row_offset = level * self.size
        flat = self.table.ravel()
        return np.minimum(
            flat[row_offset + first], flat[row_offset + last + 1 - (1 << level)]
        )
