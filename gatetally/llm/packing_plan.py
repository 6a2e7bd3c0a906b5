"""Bin packing on a length histogram, using the Gilmore-Gomory configuration linear program (LP).

A configuration is a multiset of lengths that fits into one sequence. The LP chooses a sequence count for each
configuration that covers the demand for every length while minimizing the total number of sequences.
Its size depends only on the sequence length, so planning cost is independent of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain, compress

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gatetally.llm.arrays import lengths_to_offsets, parent_indices

# Piece lengths in descending order.
Configuration = tuple[int, ...]

# Per pricing pass, how far a configuration may fall below the best and still be used, as a fraction of a sequence.
TOLERANCES = np.geomspace(0.02, 0.0002, 24)
UPDATES_PER_PRICING = 40
# Configurations that supply less than this fraction of the demand for each of their lengths are pruned from the pool.
NEGLIGIBLE_SHARE = 0.002
# Thresholds for rounding up fractional counts. All are tried, and the first with the fewest sequences is chosen.
ROUND_UP_FROM = (0.02, 0.5, 0.75, 1.0)
_MAX_EXPONENT = 50
_CAPACITIES_PER_STEP = 128


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration needed to hold exactly the pieces in the histogram.

    ``histogram[length]`` is the number of pieces of that length, from 0 (must be empty) up to the sequence length.
    """
    if not histogram.any():
        return Counter()
    lp_solution = solve_relaxation(histogram)
    return min(
        (
            _round_solution(lp_solution, histogram, threshold)
            for threshold in ROUND_UP_FROM
        ),
        key=Counter.total,
    )


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation with multiplicative weights, returning a fractional sequence count per configuration.

    Each length has weight ``exp(price / tolerance)``, and a configuration is used in proportion to the product of its
    pieces' weights. An update multiplies each weight by a power of demand over supply. Between updates, a knapsack
    step adds the highest-value configurations at the current prices (column generation), and the tolerance shrinks.
    """
    prices = np.linspace(0, 1, len(histogram))
    feasible = list(pack_best_fit(histogram, Counter()))
    solution = {}
    for tolerance in TOLERANCES:
        pool = list(
            dict.fromkeys(
                chain(
                    feasible, solution, find_best_configurations(prices, histogram > 0)
                )
            )
        )
        prices, usage, max_usage = _update_prices(pool, histogram, prices, tolerance)
        solution = dict(
            compress(zip(pool, usage.tolist()), usage >= NEGLIGIBLE_SHARE * max_usage)
        )
    return solution


def _update_prices(
    pool: list[Configuration],
    histogram: np.ndarray,
    prices: np.ndarray,
    tolerance: float,
):
    """Return updated prices, each configuration's usage, and the usage at which it would exhaust one of its lengths."""
    sizes = np.fromiter(map(len, pool), np.int64)
    piece_lengths = np.fromiter(chain.from_iterable(pool), np.int64)
    config_indices = parent_indices(sizes)
    starts = lengths_to_offsets(sizes)[:-1]
    _, inverse, multiplicities = np.unique(
        config_indices * len(histogram) + piece_lengths,
        return_inverse=True,
        return_counts=True,
    )
    max_usage = np.minimum.reduceat(
        histogram[piece_lengths] / multiplicities[inverse], starts
    )
    lengths = np.flatnonzero(histogram)
    prices = prices.copy()
    for _ in range(UPDATES_PER_PRICING):
        profits = np.add.reduceat(prices[piece_lengths], starts) - 1
        usage = max_usage * np.exp(
            np.clip(profits / tolerance, -_MAX_EXPONENT, _MAX_EXPONENT)
        )
        supply = np.bincount(piece_lengths, usage[config_indices])[lengths]
        # All prices in a configuration update simultaneously, so damp each step by the mean configuration size.
        mean_size = (
            np.bincount(piece_lengths, (usage * sizes)[config_indices])[lengths]
            / supply
        )
        prices[lengths] = np.maximum(
            prices[lengths]
            + tolerance * np.log(histogram[lengths] / supply) / mean_size,
            0,
        )
    return prices, usage, max_usage


def find_best_configurations(
    prices: np.ndarray, is_present: np.ndarray
) -> list[Configuration]:
    """For each length present, return the highest-value configurations with it and up to 1, 2, 4, ... other pieces.

    Solves the unbounded knapsack problem by dynamic programming over the remaining capacity: the best packing with
    twice as many pieces is the best split of that capacity between two packings.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(is_present).tolist()
    masked_prices = np.where(is_present, prices, 0)
    values = np.maximum.accumulate(masked_prices)
    best_lengths = np.maximum.accumulate(
        np.where(is_present & (masked_prices == values), np.arange(capacity + 1), 0)
    )
    packings = [(length,) if length else () for length in best_lengths.tolist()]
    configurations, improved = [], np.ones(capacity + 1, bool)
    while improved.any():
        candidates = (
            (length, *packings[capacity - length])
            for length in lengths
            if improved[capacity - length]
        )
        configurations += [
            tuple(sorted(configuration, reverse=True)) for configuration in candidates
        ]
        splits = _find_best_splits(values)
        next_values = values[splits] + values[np.arange(capacity + 1) - splits]
        improved = ~np.isclose(next_values, values, rtol=0, atol=1e-9)
        packings = [
            (
                packings[split] + packings[free_space - split]
                if improved[free_space]
                else packings[free_space]
            )
            for free_space, split in enumerate(splits.tolist())
        ]
        values = next_values
    return configurations


def _find_best_splits(values: np.ndarray) -> np.ndarray:
    """For each capacity, return the split that maximizes ``values[split] + values[capacity - split]``."""
    size = len(values)
    remainder_values = sliding_window_view(
        np.concatenate((values[::-1], np.full(size - 1, -np.inf))), size
    )[::-1]
    splits = []
    for start in range(0, size, _CAPACITIES_PER_STEP):
        n_splits = (start + _CAPACITIES_PER_STEP) // 2 + 1
        splits.append(
            (
                remainder_values[start : start + _CAPACITIES_PER_STEP, :n_splits]
                + values[:n_splits]
            ).argmax(axis=1)
        )
    return np.concatenate(splits)


def _round_solution(
    lp_solution: dict[Configuration, float], histogram: np.ndarray, threshold: float
) -> Counter:
    """Round the LP solution to integer counts, capped by the available pieces, and pack the rest using best fit."""
    remaining, plan = histogram.tolist(), Counter()
    for configuration in sorted(lp_solution, key=lp_solution.get, reverse=True):
        rounded_count = int(lp_solution[configuration] + 1 - threshold)
        if rounded_count == 0:
            break
        length_counts = Counter(configuration)
        plan[configuration] = min(
            rounded_count,
            *(remaining[length] // count for length, count in length_counts.items())
        )
        for length, count in length_counts.items():
            remaining[length] -= count * plan[configuration]
    return pack_best_fit(np.array(remaining), +plan)


def pack_best_fit(
    histogram: np.ndarray, plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Extend a plan using best-fit decreasing: put each piece, longest first, in the fullest sequence that fits it."""
    capacity = len(histogram) - 1
    # Sequences with the same configuration are grouped as (free space, configuration, sequence count).
    groups = sorted(
        (capacity - sum(configuration), configuration, count)
        for configuration, count in plan.items()
    )
    for length in reversed(np.flatnonzero(histogram).tolist()):
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, configuration, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            extended = tuple(
                sorted(configuration + (length,) * per_sequence, reverse=True)
            )
            insort(groups, (free_space - per_sequence * length, extended, n_filled))
            if configuration and n_filled < count:
                insort(groups, (free_space, configuration, count - n_filled))
            remaining -= per_sequence * n_filled
    extended_plan = Counter()
    for _, configuration, count in groups:
        extended_plan[configuration] += count
    return extended_plan
