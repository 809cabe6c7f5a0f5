"""Bin packing of a length histogram using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The LP, due to Gilmore and
Gomory (1961), chooses how often to use each so that all items are covered by the fewest sequences.
Its size depends only on the capacity, not on the number of items.

It is solved with multiplicative weights. Every length has a dual price. Each iteration adds the
full histogram as new demand, which multiplies all prices by a small factor. A knapsack DP table
then finds configurations whose total price exceeds the unit cost of a sequence; using one scales
down the prices of its lengths in proportion to the demand it covers. Prices converge to the dual
optimum, and the average usage per iteration is a near-optimal fractional solution.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Warm up the prices with large step sizes; only iterations at the final step size are averaged.
_SEARCH_STEPS = np.geomspace(0.1, 0.005, 16)
_FINAL_STEP, _AVERAGED_ITERATIONS = 0.005, 30
_TABLES_PER_ITERATION = 12


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the sequence count per configuration that packs exactly the items in ``histogram``.

    Rounds the fractional solution in three ways and picks the plan with the fewest sequences.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    solution = solve_lp_relaxation(counts).most_common()
    rounded_down = [(lengths, int(amount)) for lengths, amount in solution]
    rounded_up = rounded_down + [(lengths, 1) for lengths, _ in solution]
    # Pairing two items that exactly fill a sequence is always optimal, even with inexact prices.
    exact_pairs = [
        (pair, math.inf)
        for pair, _ in solution
        if len(pair) == 2 and sum(pair) == capacity
    ]
    plans = (
        _complete_with_best_fit(rounded, counts)
        for rounded in (rounded_down, rounded_up, exact_pairs)
    )
    return min(plans, key=Counter.total)


def solve_lp_relaxation(counts: np.ndarray) -> Counter[Configuration]:
    """Solve the LP relaxation for ``counts[length]`` items of each length up to the capacity."""
    solution: Counter[Configuration] = Counter()
    if counts.any():
        prices = np.arange(len(counts), dtype=float) * (counts > 0)
        for step in _SEARCH_STEPS:
            _run_pricing_iteration(prices, counts, step)
        for _ in range(_AVERAGED_ITERATIONS):
            for lengths, amount in _run_pricing_iteration(
                prices, counts, _FINAL_STEP
            ).items():
                solution[lengths] += amount / _AVERAGED_ITERATIONS
    return solution


def _run_pricing_iteration(
    prices: np.ndarray, counts: np.ndarray, step: float
) -> Counter[Configuration]:
    """Scale up all prices, then apply configurations until none has a total price above 1."""
    demand, usage = counts.tolist(), Counter()
    best_values = _solve_knapsack(prices)
    scale = math.exp(step) / best_values[-1]
    prices *= scale
    best_values *= scale
    for _ in range(_TABLES_PER_ITERATION):
        for first_length in np.flatnonzero(
            (prices + best_values[::-1] > 1) & (counts > 0)
        )[::-1].tolist():
            if lengths := _find_improving_configuration(
                first_length, prices, best_values
            ):
                amount = min(
                    demand[length] / n for length, n in Counter(lengths).items()
                )
                for length in lengths:
                    prices[length] *= math.exp(-step * amount / demand[length])
                usage[lengths] += amount
        best_values = _solve_knapsack(prices)
        if best_values[-1] <= 1 + 1e-9:
            break
    return usage


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the maximum total price for each capacity."""
    best_values = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        best_values[capacity] = (
            prices[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        ).max()
    return best_values


def _find_improving_configuration(
    first_length: int, prices: np.ndarray, best_values: np.ndarray
) -> Configuration:
    """Backtrack through the knapsack table to build a configuration containing ``first_length``.

    Prices may have dropped since the table was built, so this can fail and return ``()``.
    """
    lengths = [first_length]
    total_price = prices[first_length]
    slack = len(prices) - 1 - first_length
    while slack and total_price + best_values[slack] > 1:
        length = (
            int((prices[1 : slack + 1] + best_values[slack - 1 :: -1]).argmax()) + 1
        )
        slack -= length
        if prices[length]:
            lengths.append(length)
            total_price += prices[length]
    return tuple(sorted(lengths, reverse=True)) if total_price > 1 else ()


def _complete_with_best_fit(
    rounded: list[tuple[Configuration, float]], counts: np.ndarray
) -> Counter[Configuration]:
    """Allocate the ``rounded`` sequences while items remain; pack the rest by best-fit decreasing."""
    capacity = len(counts) - 1
    remaining = counts.tolist()
    bins_by_slack: list[list[tuple[Configuration, int]]] = [[] for _ in range(capacity)]
    for lengths, max_copies in rounded:
        if copies := min(
            max_copies,
            *(remaining[length] // n for length, n in Counter(lengths).items()),
        ):
            bins_by_slack[capacity - sum(lengths)].append((lengths, copies))
            for length in lengths:
                remaining[length] -= copies

    for length in range(capacity, 0, -1):
        while remaining[length]:
            slack = next(
                (slack for slack in range(length, capacity) if bins_by_slack[slack]),
                capacity,
            )
            lengths, copies = (
                bins_by_slack[slack].pop()
                if slack < capacity
                else ((), remaining[length])
            )
            items_per_bin = min(slack // length, remaining[length])
            n_filled = min(copies, remaining[length] // items_per_bin)
            bins_by_slack[slack - items_per_bin * length].append(
                (lengths + (length,) * items_per_bin, n_filled)
            )
            remaining[length] -= items_per_bin * n_filled
            if lengths and n_filled < copies:
                bins_by_slack[slack].append((lengths, copies - n_filled))

    plan: Counter[Configuration] = Counter()
    for sequences in bins_by_slack:
        for lengths, copies in sequences:
            plan[lengths] += copies
    return plan
