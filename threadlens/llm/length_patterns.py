"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

A pattern is a combination of up to three lengths that fill a sequence exactly. Non-negative least
squares finds the repeat count of each pattern that best reproduces the histogram. The counts are
rounded, and the remaining pieces are packed with best-fit decreasing. Time and memory depend on
the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

SWEEPS = 12


class PackingLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``parts`` as (length, count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[PackingLayout]:
    """Return layouts with exactly one slot per piece. Lengths must not exceed ``capacity``."""
    remaining, layouts = Counter(histogram), []
    fitted = fit_repeats(histogram, capacity)
    for pattern in sorted(fitted, key=lambda pattern: (-fitted[pattern], pattern)):
        parts = tuple(Counter(pattern).items())
        repeats = min(
            round(fitted[pattern]),
            *(remaining[length] // count for length, count in parts),
        )
        if repeats:
            layouts.append(PackingLayout(parts, repeats))
            remaining.subtract({length: count * repeats for length, count in parts})
    return layouts + best_fit_decreasing(remaining, capacity)


def fit_repeats(
    histogram: Mapping[int, int], capacity: int, sweeps: int = SWEEPS
) -> dict[Pattern, float]:
    """Fit non-negative repeat counts that minimise the squared error in tokens over all lengths.

    There are about ``capacity ** 2 / 12`` patterns, too many for a dense solver. Coordinate descent
    instead updates the pattern with the steepest gradient for each longest length, then all
    active patterns.
    """
    solver = _LeastSquaresSolver(histogram, capacity)
    for _ in range(sweeps):
        for longest, middle_lengths, shortest_lengths in _patterns_by_longest(
            histogram, capacity
        ):
            best_index = (
                solver.slope[middle_lengths] + solver.slope[shortest_lengths]
            ).argmax()
            lengths = (
                longest,
                int(middle_lengths[best_index]),
                int(shortest_lengths[best_index]),
            )
            solver.descend(tuple(length for length in lengths if length))
        for pattern in list(solver.repeats):
            solver.descend(pattern)
    return solver.repeats


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Run best-fit-decreasing bin packing, filling sequences with the same layout in one step."""
    bins: list[tuple[int, PackingLayout]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, layout = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingLayout((), remaining))
            )
            count = min(free_space // length, remaining)
            num_filled = min(layout.repeats, remaining // count)
            extended_layout = PackingLayout(
                (*layout.parts, (length, count)), num_filled
            )
            insort(bins, (free_space - count * length, extended_layout))
            if layout.parts and num_filled < layout.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        PackingLayout(layout.parts, layout.repeats - num_filled),
                    ),
                )
            remaining -= num_filled * count
    return [layout for _, layout in bins]


def _patterns_by_longest(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield all patterns of observed lengths, grouped by longest length. 0 marks an unused slot."""
    is_observed = np.isin(np.arange(capacity + 1), [0, *histogram])
    for longest in sorted(histogram, reverse=True):
        free_space = capacity - longest
        middle_lengths = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle_lengths = middle_lengths[
            is_observed[middle_lengths] & is_observed[free_space - middle_lengths]
        ]
        if len(middle_lengths):
            yield longest, middle_lengths, free_space - middle_lengths


class _LeastSquaresSolver:
    """Tracks the positive ``repeats`` and the negative error gradient (``slope``) per length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.repeats: dict[Pattern, float] = {}
        self.slope = np.array(
            [histogram.get(n, 0) * float(n) ** 2 for n in range(capacity + 1)]
        )

    def descend(self, pattern: Pattern) -> None:
        """Optimise one pattern's repeat count while holding all others fixed."""
        curvature = sum(pattern.count(length) * length**2 for length in pattern)
        old_repeats = self.repeats.pop(pattern, 0.0)
        new_repeats = max(
            old_repeats + sum(map(self.slope.item, pattern)) / curvature, 0.0
        )
        for length in pattern:
            self.slope[length] -= (new_repeats - old_repeats) * length**2
        if new_repeats:
            self.repeats[pattern] = new_repeats
