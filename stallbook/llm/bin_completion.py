"""Bin completion (Korf, 2002 and 2003): a branch-and-bound search that packs one bounded group of pieces.

Each level of the search tree fills the bin containing the longest remaining piece, branching on its undominated
completions, fullest first. Beating the incumbent solution limits the total wasted space, so a branch is pruned
as soon as it exceeds that limit. The initial incumbent is the best-fit-decreasing packing.

Pieces of equal length are interchangeable, so a bin is a tuple of lengths. Subset sums are stored as integer bitsets.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

Bin = tuple[int, ...]


def complete_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return a packing with the fewest bins, or the best one found within `max_steps` search steps."""
    best = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    if len(best) == min_bins:
        return best
    remaining = RemainingPieces(lengths)
    total = sum(lengths)
    wasted = 0
    path: list[Bin] = []
    branches = [remaining.fillings(capacity)]
    for _ in range(max_steps):
        completion = next(branches[-1], None)
        if (
            completion is None
            or wasted + capacity - sum(completion) > (len(best) - 1) * capacity - total
        ):
            if not path:
                break
            branches.pop()
            wasted -= capacity - sum(path[-1])
            remaining.put_back(path.pop())
            continue
        remaining.take(completion)
        if remaining.can_improve(completion[1:], capacity - sum(completion)):
            remaining.put_back(completion)
            continue
        path.append(completion)
        wasted += capacity - sum(completion)
        branches.append(remaining.fillings(capacity))
        if not remaining.lengths:
            best = path.copy()
            if len(best) == min_bins:
                break
    return best


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place the pieces, longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(position)
        bins[bin_idx].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_idx))
    return list(map(tuple, bins))


def lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total length plus unavoidable waste (Martello and Toth)."""
    sorted_lengths = sorted(lengths)
    wasted = carry = num_used = 0
    for length in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - length
        num_fitting = bisect_right(sorted_lengths, free_space)
        carry = carry + sum(sorted_lengths[num_used:num_fitting])
        num_used = num_fitting
        wasted = wasted + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(sorted_lengths) + wasted) // capacity)


class RemainingPieces:
    """Multiset of unpacked pieces, stored as distinct `lengths` in ascending order and their `counts`."""

    def __init__(self, lengths: Iterable[int]):
        self.counts = Counter(lengths)
        self.lengths = sorted(self.counts)
        self._bits = sum(1 << length for length in self.lengths)

    def take(self, pieces: Bin) -> None:
        """Remove pieces."""
        for length in pieces:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]
                self._bits ^= 1 << length

    def put_back(self, pieces: Bin) -> None:
        """Undo `take`."""
        for length in pieces:
            if not self.counts[length]:
                insort(self.lengths, length)
                self._bits ^= 1 << length
            self.counts[length] += 1

    def can_improve(self, pieces: Bin, free_space: int) -> bool:
        """Check if a completion is dominated: a remaining piece fits `free_space` or can replace some of its `pieces`.

        The displaced pieces fit wherever the replacement would have gone, so the swap never requires an extra bin.
        """
        subset_sums = multi_piece_sums = 0
        for length in pieces:
            multi_piece_sums |= subset_sums << length
            subset_sums |= multi_piece_sums | 1 << length
        if multi_piece_sums & self._bits:
            return True
        dominating_lengths = (subset_sums | 1) << 1
        covered = 1
        while covered < free_space:
            shift = min(covered, free_space - covered)
            dominating_lengths = dominating_lengths | dominating_lengths << shift
            covered = covered + shift
        return bool(free_space and dominating_lengths & self._bits)

    def fillings(self, capacity: int) -> Iterator[Bin]:
        """Yield bins containing the longest piece, fullest first. Restore the remaining pieces before resuming."""
        if not self.lengths:
            return
        longest = self.lengths[-1]
        free_space = capacity - longest
        if self.counts[free_space] > (free_space == longest):
            yield longest, free_space
            return
        # Few bins need a second completion, so release the subset-sum table after the first and rebuild it on demand.
        yield next(self._by_falling_sum(longest, free_space))
        yield from islice(self._by_falling_sum(longest, free_space), 1, None)

    def _by_falling_sum(self, longest: int, free_space: int) -> Iterator[Bin]:
        """Yield bins by descending sum, then by descending minimum length to save short pieces for later.

        `reachable[i]` holds the subset sums of the `i` longest lengths, so the enumeration has no dead ends.
        """
        lengths = self.lengths[: bisect_right(self.lengths, free_space)][::-1]
        reachable = [1]

        def iter_bins_ending_with(last_idx: int, total: int) -> Iterator[Bin]:
            length = lengths[last_idx]
            for copies in range(
                1, min(self.counts[length] - (length == longest), total // length) + 1
            ):
                yield from (
                    prefix + (length,) * copies
                    for prefix in iter_bins_with_sum(total - copies * length, last_idx)
                )

        def iter_bins_with_sum(total: int, num_lengths: int) -> Iterator[Bin]:
            if not total:
                yield (longest,)
                return
            num_required = bisect_left(
                reachable, 1, hi=num_lengths + 1, key=lambda sums: sums >> total & 1
            )
            for last_idx in range(num_required - 1, num_lengths):
                yield from iter_bins_ending_with(last_idx, total)

        sums, capacity_mask = 1, (2 << free_space) - 1
        for last_idx, length in enumerate(lengths):
            for _ in range(
                min(self.counts[length] - (length == longest), free_space // length)
            ):
                sums |= sums << length & capacity_mask
            reachable.append(sums)
            if sums >> free_space:
                yield from iter_bins_ending_with(last_idx, free_space)
        sums = sums & capacity_mask >> 1 | 1
        while sums:
            total = sums.bit_length() - 1
            yield from iter_bins_with_sum(total, len(lengths))
            sums ^= 1 << total
