"""Compute a bin-packing plan for training sequences using only the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
minimizes the fractional number of sequences needed to cover the histogram. It is solved by
multiplicative weights (Young, "Sequential and parallel algorithms for mixed packing and covering",
2001): a length's price decays as it is covered, and a knapsack solver finds the highest-priced
configurations. Running time depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# A single update covers at most this fraction of the pieces of any length.
STEP_SIZE = 0.5

# A length's price decays by a total factor of exp(-DECAY) by the time it is fully covered.
DECAY = 0.02

# Configurations within this relative tolerance of the highest price are selected in the same phase.
PRICE_TOLERANCE = 0.002

# Initial prices are proportional to length, plus this premium on long pieces so short ones are left to fill gaps.
LONG_PIECE_PREMIUM = 0.05

_COVERED = -np.inf


def plan_sequences(histogram: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return (configuration, sequence count) pairs that hold exactly `histogram[n]` pieces of each length n.

    The sequence capacity is the histogram's last index.
    """
    integer_counts, residual = round_down(solve_relaxation(histogram), histogram)
    return sorted(_best_fit_decreasing(integer_counts, residual).items(), reverse=True)


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation, returning fractional sequence counts that cover the histogram.

    Prices only decrease, so one knapsack table remains a valid upper bound for a whole phase of updates.
    """
    lengths = np.arange(len(histogram))
    prices = np.where(
        histogram > 0,
        lengths * (1 + LONG_PIECE_PREMIUM * lengths / lengths[-1]),
        _COVERED,
    )
    uncovered = histogram.astype(float)
    max_steps = np.maximum(STEP_SIZE * histogram, 1)
    fractional_counts = Counter()
    while prices.max() > 0:
        best_values = solve_knapsack(prices)
        min_price = (1 - PRICE_TOLERANCE) * best_values[-1]
        for seed_length in np.flatnonzero(prices + best_values[::-1] >= min_price)[
            ::-1
        ].tolist():
            while configuration := _complete_configuration(
                seed_length, prices, best_values, min_price
            ):
                length_counts = Counter(configuration)
                increment = min(
                    min(uncovered[length], max_steps[length]) / count
                    for length, count in length_counts.items()
                )
                fractional_counts[configuration] += increment
                for length, count in length_counts.items():
                    uncovered[length] -= count * increment
                    prices[length] *= math.exp(
                        -DECAY * count * increment / histogram[length]
                    )
                    if uncovered[length] <= 1e-12 * histogram[length]:
                        prices[length] = _COVERED
    return fractional_counts


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the highest total price for each size up to the capacity."""
    best_values = np.zeros(len(prices))
    for length in np.flatnonzero(prices > 0).tolist():
        size, price = length, prices[length]
        while size < len(best_values) and price > best_values[size]:
            np.maximum(
                best_values[size:], best_values[:-size] + price, out=best_values[size:]
            )
            size, price = 2 * size, 2 * price
    return best_values


def round_down(
    fractional_counts: dict[Configuration, float], histogram: np.ndarray
) -> tuple[Counter, np.ndarray]:
    """Round sequence counts down to integers and return them with the histogram of unassigned pieces."""
    integer_counts = Counter()
    residual = histogram.copy()
    for configuration, fractional_count in fractional_counts.items():
        length_counts = Counter(configuration)
        if num_sequences := min(
            int(fractional_count + 1e-6),
            *(
                int(residual[length]) // count
                for length, count in length_counts.items()
            ),
        ):
            integer_counts[configuration] = num_sequences
            np.subtract.at(residual, list(configuration), num_sequences)
    return integer_counts, residual


def _complete_configuration(
    seed_length: int, prices: np.ndarray, best_values: np.ndarray, min_price: float
) -> Configuration:
    """Build a configuration from a seed piece using the knapsack table. Return () if it is now priced below `min_price`."""
    lengths = [seed_length]
    total_price = prices[seed_length]
    free_space = len(prices) - 1 - seed_length
    while free_space and total_price + best_values[free_space] >= min_price:
        length = (
            int(
                (
                    prices[1 : free_space + 1] + best_values[free_space - 1 :: -1]
                ).argmax()
            )
            + 1
        )
        if prices[length] == _COVERED:
            break
        lengths.append(length)
        total_price = total_price + prices[length]
        free_space = free_space - length
    return tuple(sorted(lengths, reverse=True)) if total_price >= min_price else ()


def _best_fit_decreasing(sequence_counts: Counter, histogram: np.ndarray) -> Counter:
    """Add the pieces in `histogram`, longest first, each to its tightest fit. Identical sequences are updated as a group."""
    capacity = len(histogram) - 1
    groups = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in sequence_counts.items()
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, configuration, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    configuration + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if configuration and num_filled < count:
                insort(groups, (free_space, configuration, count - num_filled))
            remaining -= num_filled * per_sequence
    plan = Counter()
    for _, configuration, count in groups:
        plan[tuple(sorted(configuration, reverse=True))] += count
    return plan
