"""Plan sequence packing from a histogram of chunk lengths.

This is the configuration linear program (LP) of Gilmore and Gomory (1961): cover the demand for
each length with as few configurations (multisets of lengths that fit in a sequence) as possible.
It is solved with multiplicative weights, following Garg and Könemann (1998). Each length has a
price. Each iteration solves a knapsack for the highest-value configuration, adds a small amount of
it to the solution, and decays the prices of its lengths. The fractional solution is then rounded,
and the remaining chunks are packed with best-fit decreasing.

The cost depends only on the capacity, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# A Pattern holds the chunk lengths in one sequence. A Plan counts the sequences per pattern.
Pattern = tuple[int, ...]
Plan = Counter[Pattern]

_LENGTH_CLASSES = 128
_STEP_SIZE = 1 / 12
_PRICE_DECAY = 1.0

# Rounding strategies to try: (fraction of the LP solution, minimum fill ratio to keep a sequence).
# Keeping fewer sequences leaves best-fit more chunks to compensate for rounding errors.
_ROUNDINGS = (1.0, 0.0), (1.0, 0.99), (1.0, 1.0), (0.9, 0.0), (0.7, 0.0)


def plan_packing(histogram: np.ndarray) -> Plan:
    """Return a plan that packs exactly ``histogram[n]`` chunks of each length n >= 1.

    The last index of the histogram is the sequence capacity.
    """
    capacity = len(histogram) - 1
    classes = _length_classes(histogram)
    demands = np.array([histogram[lengths].sum() for lengths in classes])
    sizes = np.array([lengths @ histogram[lengths] for lengths in classes]) // demands
    solution = solve_configurations(sizes, demands, capacity)

    plans = []
    for fraction, min_fill in _ROUNDINGS:
        remaining = histogram.copy()
        rounded = _round_solution(solution, fraction, classes, remaining)
        for pattern in [
            pattern for pattern in rounded if sum(pattern) < min_fill * capacity
        ]:
            np.add.at(remaining, list(pattern), rounded.pop(pattern))
        plans.append(best_fit_decreasing(rounded, remaining))
    return min(plans, key=Counter.total)


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[Pattern, float]]:
    """Return configurations (indices into ``sizes``) and fractional amounts covering ``demands``."""
    prices = sizes / capacity
    uncovered = demands.astype(float)
    solution = []
    while prices.any():
        configuration = solve_pricing_knapsack(sizes, prices, capacity)
        members, copies = np.unique(configuration, return_counts=True)
        amount = (np.minimum(_STEP_SIZE * demands, uncovered)[members] / copies).min()
        solution.append((configuration, amount))
        uncovered[members] -= amount * copies
        prices[members] *= np.exp(-_PRICE_DECAY * amount * copies / demands[members])
        prices[uncovered <= 1e-9 * demands] = 0
    return solution


def solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> Pattern:
    """Solve the unbounded knapsack. Return indices into ``sizes``, descending and with repeats."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Binary decomposition: groups of 1, 2, 4... copies can form any item count.
        while size <= capacity and price > best_value[size] * (1 - 1e-12):
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price

    selected, free_space = [], capacity
    while best_value[free_space] > 0:
        feasible = np.flatnonzero((sizes <= free_space) & (prices > 0))
        selected.append(
            int(
                feasible[
                    np.argmax(
                        prices[feasible] + best_value[free_space - sizes[feasible]]
                    )
                ]
            )
        )
        free_space -= sizes[selected[-1]]
    return tuple(sorted(selected, reverse=True))


def best_fit_decreasing(initial_plan: Plan, histogram: np.ndarray) -> Plan:
    """Add chunks to a plan, longest first, placing each in the sequence with the tightest fit."""
    capacity = len(histogram) - 1
    by_free_space: defaultdict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_sequences(pattern: Pattern, count: int, free_space: int) -> None:
        if count:
            if not by_free_space[free_space]:
                insort(free_spaces, free_space)
            by_free_space[free_space].append((pattern, count))

    add_sequences((), int(histogram.sum()), capacity)
    for pattern, count in initial_plan.items():
        add_sequences(pattern, count, capacity - sum(pattern))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[index := bisect_left(free_spaces, length)]
            pattern, count = by_free_space[free_space].pop()
            if not by_free_space[free_space]:
                del free_spaces[index]
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            add_sequences(pattern, count - n_filled, free_space)
            add_sequences(
                pattern + (length,) * copies, n_filled, free_space - copies * length
            )
            remaining -= n_filled * copies

    plan: Plan = Counter()
    for free_space in free_spaces[: bisect_left(free_spaces, capacity)]:
        for pattern, count in by_free_space[free_space]:
            plan[tuple(sorted(pattern, reverse=True))] += count
    return plan


def _length_classes(histogram: np.ndarray) -> list[np.ndarray]:
    """Return one class per LP row: single lengths, or narrow buckets if there are many lengths."""
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:capacity])
    width = (
        math.ceil(capacity / _LENGTH_CLASSES) if len(lengths) > _LENGTH_CLASSES else 1
    )
    class_ids = (lengths + width // 2) // width
    return [lengths[class_ids == class_id] for class_id in np.unique(class_ids)]


def _round_solution(
    solution: list[tuple[Pattern, float]],
    fraction: float,
    classes: list[np.ndarray],
    remaining: np.ndarray,
) -> Plan:
    """Round the first ``fraction`` of a solution to integer sequence counts.

    Packed chunks are subtracted from ``remaining`` in place. Fractional remainders carry over to
    the next, similar configuration so that they are not lost.
    """
    amounts: defaultdict[Pattern, float] = defaultdict(float)
    budget = fraction * sum(amount for _, amount in solution)
    for configuration, amount in solution:
        amounts[configuration] += min(amount, budget)
        budget = max(budget - amount, 0)

    plan: Plan = Counter()
    carry = 1e-6
    for configuration in sorted(amounts, reverse=True):
        needed, carry = divmod(carry + amounts[configuration], 1)
        while needed and (
            pattern := _choose_lengths([classes[c] for c in configuration], remaining)
        ):
            lengths, copies = np.unique(pattern, return_counts=True)
            count = int(min(needed, (remaining[lengths] // copies).min()))
            remaining[lengths] -= count * copies
            plan[pattern] += count
            needed -= count
    return plan


def _choose_lengths(slots: list[np.ndarray], remaining: np.ndarray) -> Pattern:
    """Pick one available length per slot, choosing the last two jointly to minimize free space.

    The last may come from an adjacent class. Return an empty pattern if the slots cannot be filled.
    """
    remaining, free_space, pattern = remaining.copy(), len(remaining) - 1, []
    for lengths in slots[: max(len(slots) - 2, 0)] if len(slots) > 1 else slots:
        pattern.append(int(lengths[remaining[lengths].argmax()]))
        remaining[pattern[-1]] -= 1
        free_space -= pattern[-1]
    if remaining.min() < 0 or free_space < 0:
        return ()
    if len(slots) == 1:
        return tuple(pattern)

    margin = len(slots[-1]) - 1
    lengths_a = slots[-2][:, None]
    lengths_b = np.arange(
        max(slots[-1][0] - margin, 1), min(slots[-1][-1] + margin + 1, len(remaining))
    )
    supply = np.minimum(remaining[lengths_a], remaining[lengths_b]) // (
        1 + (lengths_a == lengths_b)
    )
    totals = np.where(
        (supply > 0) & (lengths_a + lengths_b <= free_space), lengths_a + lengths_b, 0
    )
    i, j = np.unravel_index(np.argmax(supply * (totals == totals.max())), totals.shape)
    return (*pattern, int(lengths_a[i, 0]), int(lengths_b[j])) if totals.any() else ()
