"""Cutting stock for piece lengths: which lengths share a sequence, and where.

Everything here works on a histogram of lengths, so its size depends on the
sequence size and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

UNITS = 128
MAX_COLUMNS = 3000
TOLERANCE = 1e-7

# A row places the last pieces of one length ranked from low up to high (excluded).
# They may be cut: piece low + i has its part at begin in sequence + i, at offset.
PLAN_SCHEMA = "length long, low long, high long, parts array<struct<begin:long,size:long,sequence:long,offset:long>>"


def best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack: the multiset of sizes that fits the room and is worth most."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fits = np.searchsorted(sizes, c, side="right")
        best[c] = best[c - 1]
        if fits:
            value = best[c - sizes[:fits]] + worth[:fits]
            k = int(value.argmax())
            if value[k] > best[c] + 1e-12:
                best[c], choice[c] = value[k], k
    counts, c = np.zeros(len(sizes)), room
    while c > 0:
        if choice[c] < 0:
            c -= 1
        else:
            counts[choice[c]] += 1
            c -= sizes[choice[c]]
    return float(best[room]), counts


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by Gauss-Jordan elimination.

    Elementwise on purpose: the threads of a linear algebra library can stall
    in a process that starts others, as Spark's driver does.
    """
    n = len(matrix)
    both = np.concatenate([matrix, np.eye(n)], axis=1)
    for i in range(n):
        pivot = i + int(np.abs(both[i:, i]).argmax())
        both[[i, pivot]] = both[[pivot, i]]
        both[i] /= both[i, i]
        factor = both[:, i].copy()
        factor[i] = 0
        both -= factor[:, None] * both[i]
    return both[:, n:]


def patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, rounded down from the linear program's optimum.

    The program asks for the fewest sequences that hold the demand.  Its columns
    are priced by the knapsack above and enter one at a time.
    """
    if not len(sizes):
        return []
    columns = np.diag(room // sizes).astype(float)
    inverse, used = np.diag(1 / (room // sizes)), demand / (room // sizes)
    for turn in range(MAX_COLUMNS):
        value, column = best_pattern(sizes, inverse.sum(axis=0), room)
        if value <= 1 + TOLERANCE:
            break
        change = (inverse * column).sum(axis=1)
        ratio = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = column
        if turn % 50 == 49:
            inverse = inverted(columns)
            used = (inverse * demand).sum(axis=1)
        else:
            step = ratio[out]
            used = used - step * change
            used[out] = step
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    copies = np.floor(np.maximum(used, 0) + 1e-6).astype(int)
    return [(columns[:, i].astype(int), int(n)) for i, n in enumerate(copies) if n]


def packing_plan(counts: np.ndarray, room: int) -> tuple[list[tuple], int]:
    """Rows of ``PLAN_SCHEMA`` for ``counts[length]`` pieces of each length below ``room``, and the number of sequences.

    Patterns are found for lengths rounded up to a coarse unit, then used with
    true lengths.  What rounding leaves over, and the sequences with the widest
    gaps, are cut up to fill the gaps of the others.
    """
    unit = -(-room // UNITS)
    unit_of = -(-np.arange(len(counts)) // unit)
    demand = np.bincount(unit_of, weights=counts).astype(int)
    sizes = np.flatnonzero(demand)
    sizes = sizes[sizes > 0]
    # Runs of pieces not yet placed, by unit class: [length, next rank, number].
    queues = {int(u): [[int(n), 0, int(counts[n])] for n in np.flatnonzero((unit_of == u) & (counts > 0))] for u in sizes}
    blocks, sequence = [], 0
    for pattern, copies in patterns(sizes, demand[sizes], room // unit):
        slots = [(int(sizes[i]), int(pattern[i])) for i in np.flatnonzero(pattern)]
        while copies and all(sum(run[2] for run in queues[u]) >= a for u, a in slots):
            k = max(1, min([copies, *(queues[u][0][2] // a for u, a in slots)]))
            items = []
            for u, a in slots:
                for _ in range(a):
                    run = queues[u][0]
                    items.append((run[0], run[1]))
                    run[1], run[2] = run[1] + k, run[2] - k
                    if not run[2]:
                        queues[u].pop(0)
            blocks.append((sum(n for n, _ in items), k, items))
            copies -= k
    loose = [tuple(run) for queue in queues.values() for run in queue]
    blocks.sort(key=lambda b: b[0])
    gap = sum((room - fill) * k for fill, k, _ in blocks)
    spare = sum(n * k for n, _, k in loose)
    while gap > spare:  # each sequence given up closes the difference by its room
        fill, k, items = blocks.pop(0)
        cut = min(k, -(-(gap - spare) // room))
        loose += [(n, low, cut) for n, low in items]
        gap, spare = gap - (room - fill) * cut, spare + fill * cut
        if cut < k:
            blocks.insert(0, (fill, k - cut, [(n, low + cut) for n, low in items]))
    plan, gaps = [], []
    for fill, k, items in blocks:
        offset = 0
        for n, low in items:
            plan.append((n, low, low + k, [(0, n, sequence, offset)]))
            offset += n
        if fill < room:
            gaps.append((room - fill, sequence, k))
        sequence += k
    if spare > gap:
        fresh = -(-(spare - gap) // room)
        gaps.append((room, sequence, fresh))
        sequence += fresh
    gaps.sort()
    loose.sort()
    while loose:
        n, low, count = loose.pop()
        k, begin, parts = count, 0, []
        while begin < n:
            # The narrowest gap that takes all the rest, or else the widest.
            width, first, m = gaps.pop(min(bisect_left(gaps, (n - begin,)), len(gaps) - 1))
            take = min(k, m if width >= n - begin else max(1, m // 2))
            if take < k:
                for w, f, _, _ in parts:
                    insort(gaps, (w, f + take, k - take))
                k = take
            if m > k:
                insort(gaps, (width, first + k, m - k))
            parts.append((width, first, begin, min(width, n - begin)))
            begin += parts[-1][3]
        plan.append((n, low, low + k, [(b, size, first, room - width) for width, first, b, size in parts]))
        for width, first, _, size in parts:
            if width > size:
                insort(gaps, (width - size, first, k))
        if count > k:
            loose.append((n, low + k, count - k))
    return plan, sequence
