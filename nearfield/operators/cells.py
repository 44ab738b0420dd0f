"""Cells of a feature space, and the nearest rows within one of them.

These NumPy helpers work on what one task holds: a bounded sample when the
cells are laid out, an Arrow batch when rows are placed in them, or one
cell's rows when they are searched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Stands for the distance of pairs whose weighted sum is negative: after every number, before excluded pairs.
NOT_A_NUMBER = np.finfo(np.float64).max
# Candidates compared with a query at once inside a cell.
TILE_ROWS = 512
# Queries searched at once inside a cell.
TILE_QUERIES = 1024
# Distances held at once for them.
TILE_VALUES = 1_000_000


@dataclass(frozen=True)
class SpaceTree:
    """Binary cuts of a feature space; the nodes without a cut are the cells."""

    feature: np.ndarray  # feature that a node cuts, -1 for a cell
    cut: np.ndarray      # values below it go to ``child``, others to ``child + 1``
    child: np.ndarray

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while True:
            rows = rows[self.feature[node[rows]] >= 0]
            if len(rows) == 0:
                return node
            at = node[rows]
            node[rows] = self.child[at] + (points[rows, self.feature[at]] >= self.cut[at])


def split_space(points: np.ndarray, weights: np.ndarray, most: float) -> SpaceTree:
    """Halve the points along their most varied feature until cells hold at most ``most``.

    Cuts lie between different values, so far outliers and repeated values
    only shape their own cells; copies of one point always share a cell.
    """
    feature, cut, child = [-1], [0.0], [0]
    stack = [(0, points)]
    while stack:
        node, rows = stack.pop()
        if len(rows) <= max(most, 1):
            continue
        f = int(np.argmax(np.abs(weights) * rows.var(axis=0)))
        values = np.sort(rows[:, f])
        if values[0] == values[-1]:
            continue
        half = len(values) // 2
        start, end = np.searchsorted(values, values[half], "left"), np.searchsorted(values, values[half], "right")
        at = values[end] if start == 0 or (end < len(values) and end - half < half - start) else values[start]
        feature[node], cut[node], child[node] = f, at, len(feature)
        below = rows[:, f] < at
        for part in (rows[below], rows[~below]):
            stack.append((len(feature), part))
            feature.append(-1)
            cut.append(0.0)
            child.append(0)
    return SpaceTree(np.array(feature), np.array(cut), np.array(child))


def _ranked(d2: np.ndarray, digits: int | None) -> np.ndarray:
    """Squared distances for ranking: negative sums come last, and rounded distances tie."""
    d2 = np.where(d2 < 0, NOT_A_NUMBER, d2)
    return d2 if digits is None else np.round(np.sqrt(d2), digits) ** 2


def box_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray, weights: np.ndarray,
             digits: int | None = None) -> np.ndarray:
    """Squared distance of every point from every box.

    Summed in feature order like the distances themselves, and rounding
    keeps order, so a gap never exceeds the distance of a row in the box.
    Where a weight is negative, the far side of the box counts.  A feature
    that a point lacks (NaN) adds nothing.
    """
    total = np.zeros((len(points), len(low)))
    for j, w in enumerate(weights):
        below, above = low[None, :, j] - points[:, j:j + 1], points[:, j:j + 1] - high[None, :, j]
        gap = np.fmax(np.fmax(below, above) if w >= 0 else -np.fmin(below, above), 0.0)
        total += w * (gap * gap)
    return _ranked(np.maximum(total, 0.0), digits)


def squared_distances(points: np.ndarray, rows: np.ndarray, weights: np.ndarray, digits: int | None = None) -> np.ndarray:
    """Squared distance of every point from every row over the features that the point has."""
    total = np.zeros((len(points), len(rows)))
    for j, w in enumerate(weights):
        diff = points[:, j:j + 1] - rows[None, :, j]
        missing = np.isnan(points[:, j])
        if missing.any():
            diff[missing] = 0.0
        total += w * (diff * diff)
    return _ranked(total, digits)


def smallest(key: np.ndarray, nid: np.ndarray, k: int) -> np.ndarray:
    """Per row, column indices of the k smallest ``(key, nid)`` pairs.

    ``argpartition`` finds each row's k-th key; entries tied with it are
    settled by the smaller ``nid``, row by row, only where ties cross the
    boundary.
    """
    rows, n = key.shape
    if n <= k:
        return np.broadcast_to(np.arange(n), (rows, n))
    part = np.argpartition(key, k - 1, axis=1)[:, :k]
    kth = np.take_along_axis(key, part, axis=1).max(axis=1)
    take = key <= kth[:, None]
    counts = take.sum(axis=1)
    out = np.empty((rows, k), dtype=np.int64)
    exact = counts == k
    if exact.any():
        out[exact] = np.nonzero(take[exact])[1].reshape(-1, k)
    for r in np.nonzero(~exact)[0]:
        cols = np.nonzero(take[r])[0]
        out[r] = cols[np.lexsort((nid[r, cols], key[r, cols]))[:k]]
    return out


def box_bounds(q_low: np.ndarray, q_high: np.ndarray, low: np.ndarray, high: np.ndarray, weights: np.ndarray,
               digits: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between any point of each query box and any point of each box.

    Summed in feature order like the distances themselves, so rounding keeps
    the order.  A feature that the queries lack (NaN) adds nothing.
    """
    least, most = np.zeros((len(q_low), len(low))), np.zeros((len(q_low), len(low)))
    for j, w in enumerate(weights):
        near = np.fmax(np.fmax(low[None, :, j] - q_high[:, j:j + 1], q_low[:, j:j + 1] - high[None, :, j]), 0.0)
        far = np.fmax(np.fmax(high[None, :, j] - q_low[:, j:j + 1], q_high[:, j:j + 1] - low[None, :, j]), 0.0)
        if w < 0:
            near, far = far, near
        least += w * (near * near)
        most += w * (far * far)
    return _ranked(np.maximum(least, 0.0), digits), _ranked(np.where(least < 0, -1.0, most), digits)


def first_copies(ids: np.ndarray, points: np.ndarray, most: int) -> np.ndarray:
    """Row numbers without the copies of a point beyond its ``most`` lowest ids."""
    order = np.lexsort((ids, *points.T))
    ordered = points[order]
    start = np.flatnonzero(np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)])
    copy = np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)]))
    return order[copy < most]


def nearest_rows(qid: np.ndarray, queries: np.ndarray, cid: np.ndarray, cands: np.ndarray, k: int, weights: np.ndarray,
                 exclude_self: bool, digits: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, candidate rows and squared distances of each query's ``k`` nearest, nearest first.

    The queries all lack the same features, if any.  Candidates are cut into
    tiles.  A query first meets its nearest tile, then those that can still
    hold one of its ``k`` nearest.
    """
    known = ~np.isnan(queries[0])
    if known.any():
        queries, cands, weights = queries[:, known], cands[:, known], weights[known]
    members_of = first_copies(cid, cands, k + exclude_self)
    cid, cands = cid[members_of], cands[members_of]
    tree = split_space(cands, weights, max(TILE_ROWS, k))
    tile = tree.cells_of(cands)
    order = np.argsort(tile, kind="stable")
    tiles = np.split(order, np.flatnonzero(np.diff(tile[order])) + 1)
    low = np.array([cands[t].min(axis=0) for t in tiles])
    high = np.array([cands[t].max(axis=0) for t in tiles])
    # Queries that lie together meet the same tiles.
    together = np.argsort(tree.cells_of(queries), kind="stable")
    found = []
    step = max(1, min(TILE_QUERIES, TILE_VALUES // max(len(tiles), k)))
    for start in range(0, len(queries), step):
        part = together[start:start + step]
        q, ids = queries[part], qid[part]
        gaps = box_gaps(q, low, high, weights, digits)
        first = gaps.argmin(axis=1)
        key = np.full((len(q), k), np.inf)
        near = np.full((len(q), k), -1)
        reach = np.full(len(q), np.inf)
        for own in (True, False):
            for t in np.unique(first) if own else np.argsort(gaps.min(axis=0), kind="stable"):
                rows = np.flatnonzero(((first == t) == own) & (gaps[:, t] <= reach))
                if len(rows) == 0:
                    continue
                members = tiles[t]
                d2 = squared_distances(q[rows], cands[members], weights, digits)
                if exclude_self:
                    d2[ids[rows, None] == cid[None, members]] = np.inf
                closer = (d2 <= reach[rows, None]).any(axis=1)
                rows, d2 = rows[closer], d2[closer]
                if len(rows) == 0:
                    continue
                keys = np.concatenate([key[rows], d2], axis=1)
                at = np.concatenate([near[rows], np.broadcast_to(members, d2.shape)], axis=1)
                keep = smallest(keys, np.where(at < 0, np.iinfo(np.int64).max, cid[at]), k)
                key[rows] = np.take_along_axis(keys, keep, axis=1)
                near[rows] = np.take_along_axis(at, keep, axis=1)
                reach[rows] = key[rows].max(axis=1)
        row, col = np.nonzero(key < np.inf)
        at, d2 = near[row, col], key[row, col]
        ranked = np.lexsort((cid[at], d2, row))
        found.append((part[row[ranked]], members_of[at[ranked]], d2[ranked]))
    return tuple(np.concatenate(parts) for parts in zip(*found))
