"""The fewest bins for a histogram of lengths, by its configuration linear program.

A configuration is a multiset of lengths that fits one bin. The program asks how often to use
each so that all lengths are covered with the fewest bins. There are too many configurations
to list, so multiplicative weights price the lengths by how well they are covered so far, and
a knapsack over these prices finds the configurations that are worth most. The fractional
answer is rounded down and the program solved again for what is left; the last few bins are
filled by subset sums. The work depends on the capacity, hardly on how many pieces there are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from ledgerlake.llm.packing import fill_window

ROUNDS = 60
LEARNING_RATE = 4.0
STEP = 0.1        # share of a length's pieces that one round may cover at most
NEAR_BEST = 0.02  # configurations worth this much less than the best are used with it
BY_HAND = 500     # bins that are left to subset sums


def best_configurations(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """For each of the ascending ``lengths``: the highest sum of prices of a multiset that holds it, and that multiset."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(1, capacity + 1):
        worth[size] = worth[size - 1]
        if usable[size]:
            sums = prices[:usable[size]] + worth[size - lengths[:usable[size]]]
            pick = int(sums.argmax())
            if sums[pick] > worth[size]:
                worth[size], last[size] = sums[pick], pick
    filled: list[tuple[int, ...]] = [()]
    for size in range(1, capacity + 1):
        length = int(lengths[last[size]])
        filled.append(filled[size - 1] if last[size] < 0 else (length, *filled[size - length]))
    return prices + worth[capacity - lengths], [(n, *filled[capacity - n]) for n in lengths.tolist()]


def cover_lengths(counts: dict[int, int], capacity: int) -> Counter:
    """A fractional solution: how many bins each configuration, a descending tuple of lengths, fills.

    Prices start in proportion to length, which is the optimum wherever bins can be filled
    without a gap, and fall as lengths are covered. Every round uses all configurations
    that are worth nearly as much as the best.
    """
    lengths = np.array(sorted(counts))
    needed = np.array([counts[n] for n in lengths.tolist()], float)
    place = {n: i for i, n in enumerate(lengths.tolist())}
    covered, used, bins = np.zeros(len(lengths)), Counter(), 0.0
    least = float(lengths @ needed) / capacity
    for _ in range(ROUNDS):
        # Long pieces are worth a trifle more, so that equal sums go to few long ones.
        prices = lengths * (1 + 1e-6 * lengths) * np.exp(-LEARNING_RATE * covered / needed)
        worth, found = best_configurations(lengths, prices, capacity)
        good: Counter = Counter()
        for i in np.flatnonzero(worth >= (1 - NEAR_BEST) * worth.max()).tolist():
            good[tuple(sorted(found[i], reverse=True))] += needed[i]
        gain = np.zeros(len(lengths))
        for configuration, share in good.items():
            for n in configuration:
                gain[place[n]] += share
        step = min(STEP / float((gain / needed).max()), (least - bins) / sum(good.values()))
        covered += step * gain
        bins += step * sum(good.values())
        for configuration, share in good.items():
            used[configuration] += step * share
        if bins >= least * (1 - 1e-9):
            break
    return Counter({configuration: share * least / bins for configuration, share in used.items()})


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Configurations and how many bins each fills; together they hold every length exactly ``counts`` times."""
    left = {n: k for n, k in counts.items() if k}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan: Counter = Counter()
    if capacity in left:
        plan[(capacity, 1),] = left.pop(capacity)
    while sum(n * k for n, k in left.items()) > BY_HAND * capacity:
        before = sum(left.values())
        for lengths, share in cover_lengths(left, capacity).most_common():
            configuration = tuple(Counter(lengths).items())
            bins = min([int(share), *(left[n] // copies for n, copies in configuration)])
            if bins:
                plan[configuration] += bins
                for n, copies in configuration:
                    left[n] -= bins * copies
        left = {n: k for n, k in left.items() if k}
        if sum(left.values()) > 0.8 * before:  # most configurations fill less than one bin by now
            break
    while left:
        plan[tuple(sorted(Counter(fill_window(left, capacity)).items(), reverse=True))] += 1
    return list(plan.items())
