"""Pack pieces into sequences of fixed length by column generation.

How many sequences are needed, and what goes into each, depends only on how many
pieces there are of each length.  That histogram is small whatever the number of
documents.  A pattern is one way to fill a sequence, such as "one of 600, one of
424".  A linear program chooses how often to use each pattern; the patterns it
has not seen yet are priced by a knapsack, and the best one joins the program
until none would save anything.  Whole numbers of each pattern are kept, and the
few pieces that rounding leaves are packed largest first.
"""

from __future__ import annotations

import numpy as np


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Fill ``capacity`` with sizes 1, 2, ... of the given values, each any number of times."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, int)  # 0: leave one unit empty
    for c in range(1, capacity + 1):
        totals = values[:c] + best[c - 1 :: -1][:c]
        i = int(totals.argmax())
        best[c], choice[c] = (totals[i], i + 1) if totals[i] > best[c - 1] else (best[c - 1], 0)
    pattern, c = np.zeros(len(values), int), capacity
    while c > 0:
        if choice[c]:
            pattern[choice[c] - 1] += 1
        c -= choice[c] or 1
    return float(best[capacity]), pattern


def solve_patterns(demand: np.ndarray, max_steps: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program; ``demand[i]`` pieces have size ``i + 1``, the capacity is ``len(demand)``.

    Returns patterns (one per column) and how often each is used, as fractions.
    Every step of the method holds a valid solution, so ``max_steps`` bounds the
    time and not the correctness.
    """
    capacity = len(demand)
    sizes = np.arange(1, capacity + 1)
    basis = np.diag((capacity // sizes).astype(float))
    used = demand / np.diag(basis)
    for _ in range(max_steps):
        prices = np.linalg.solve(basis.T, np.ones(capacity))
        value, pattern = _best_pattern(prices, capacity)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        falls = change > 1e-9
        steps = np.where(falls, used / np.where(falls, change, 1), np.inf)
        leaves = int(steps.argmin())
        used = np.maximum(used - steps[leaves] * change, 0)
        used[leaves] = steps[leaves]
        basis[:, leaves] = pattern
    return basis.round().astype(int), used


def plan_sequences(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of patterns that together hold exactly the demanded pieces.

    Returns (times, pattern) pairs; ``pattern[i]`` is the number of pieces of
    size ``i + 1``.  No demand gives no patterns.
    """
    demand = np.asarray(demand, np.int64)
    if not demand.any():
        return []
    patterns, used = solve_patterns(demand.astype(float))
    left, plan = demand.copy(), []
    for j in np.argsort(-used, kind="stable"):
        pattern = patterns[:, j]
        has = pattern > 0
        times = min(int(used[j] + 1e-6), int((left[has] // pattern[has]).min()) if has.any() else 0)
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros_like(left), len(left)
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        has = pattern > 0
        times = int((left[has] // pattern[has]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan
