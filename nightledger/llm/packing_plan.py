"""Plan sequence packing by bin packing on a histogram of piece lengths.

The plan is a list of patterns with repeat counts. Each step exhausts a length, or leaves fewer
pieces than one sequence needs, so plan size and cost scale with capacity rather than corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """``repeats`` sequences that each hold one piece for every entry of ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``counts[length]`` pieces of each length into few sequences.

    The longest remaining piece is combined with pieces that fill the sequence exactly, as often as
    their counts allow. Pieces without such a complement are placed by best fit. Exact fits can use
    up small pieces that would have filled other gaps for free, so on the rare histogram where best
    fit alone needs fewer sequences, that plan is returned instead.
    """
    inventory = _PieceInventory(counts, capacity)
    exact_fits = []
    residual = {}
    while longest := inventory.longest(capacity):
        if lengths := inventory.fill_around(longest):
            required = Counter(lengths)
            repeats = min(
                int(inventory.counts[length]) // count
                for length, count in required.items()
            )
            exact_fits.append(PackingPattern(lengths, repeats))
            for length, count in required.items():
                inventory.add(length, -count * repeats)
        else:
            residual[longest] = int(inventory.counts[longest])
            inventory.add(longest, -residual[longest])
    return min(
        exact_fits + best_fit_decreasing(residual, capacity),
        best_fit_decreasing(counts, capacity),
        key=sequence_count,
    )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack by best-fit decreasing, assigning equal-length pieces to identical sequences in bulk."""
    bins_by_gap: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(counts.values())))
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, best_fit = bins_by_gap.pop(bisect_left(bins_by_gap, (length,)))
            per_sequence = min(gap // length, remaining)
            n_filled = min(best_fit.repeats, remaining // per_sequence)
            remaining -= per_sequence * n_filled
            extended = PackingPattern(
                best_fit.lengths + (length,) * per_sequence, n_filled
            )
            insort(bins_by_gap, (gap - per_sequence * length, extended))
            if n_filled < best_fit.repeats:
                insort(
                    bins_by_gap,
                    (gap, best_fit._replace(repeats=best_fit.repeats - n_filled)),
                )
    return [pattern for _, pattern in bins_by_gap if pattern.lengths]


def sequence_count(patterns: list[PackingPattern]) -> int:
    """Return the number of sequences in a plan."""
    return sum(pattern.repeats for pattern in patterns)


class _PieceInventory:
    """The pieces still available, with an index of the sums of one, two and three lengths.

    ``_ways[k][total]`` counts the ordered choices of ``k`` available lengths with that total. It
    ignores how many pieces each length has, so a match must be confirmed by reserving the pieces.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        """Add ``delta`` to a length's count and update the index using the binomial theorem."""
        was_available = bool(self.counts[length])
        self.counts[length] += delta
        sign = bool(self.counts[length]) - was_available
        if not sign:
            return
        for n_pieces, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for n_uses, coefficient in enumerate(coefficients, 1):
                shifted = self._ways[n_pieces, n_uses * length :]
                shifted += (
                    sign**n_uses
                    * coefficient
                    * self._ways[n_pieces - n_uses, : len(shifted)]
                )

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        available = np.flatnonzero(self.counts[: limit + 1])
        return int(available[-1]) if len(available) else 0

    def fill_around(self, first_length: int) -> tuple[int, ...]:
        """Return available lengths, including ``first_length``, that sum to capacity, or ``()``.

        Greedily adds the longest piece of at most half the gap, until up to three pieces fill it.
        """
        reserved, length, gap, complement = [], first_length, self._capacity, None
        while length and complement is None:
            reserved.append(length)
            self.add(length, -1)
            gap -= length
            attempts = (self._complement(gap, n_pieces) for n_pieces in range(4))
            complement = next(
                (result for result in attempts if result is not None), None
            )
            length = self.longest(gap // 2)
        for length in reserved:
            self.add(length, 1)
        return () if complement is None else (*reserved, *complement)

    def _complement(self, gap: int, n_pieces: int) -> tuple[int, ...] | None:
        """Find ``n_pieces`` available pieces that sum to ``gap``, avoiding short ones if possible."""
        if not self._ways[n_pieces, gap]:
            return None
        if n_pieces < 2:
            return (gap,) * n_pieces
        min_lengths = np.arange(gap // n_pieces, 0, -1)
        is_feasible = (self._ways[1, min_lengths] > 0) & (
            self._ways[n_pieces - 1, gap - min_lengths] > 0
        )
        for length in min_lengths[is_feasible].tolist():
            self.add(length, -1)
            other_lengths = self._complement(gap - length, n_pieces - 1)
            self.add(length, 1)
            if other_lengths is not None:
                return (*other_lengths, length)
        return None
