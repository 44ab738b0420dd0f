"""Suffix arrays by induced sorting, and permuted common prefixes, on NumPy arrays.

A suffix is *smaller-type* (S) when it sorts before the suffix after it, and
larger-type (L) otherwise.  The leftmost suffix of each S run is sorted first;
all others follow from those in two passes over the buckets of first symbols.
Each pass handles a bucket's suffixes together, in as many rounds as its symbol
repeats in a row.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller-type; the text ends in a symbol less than all others."""
    n = len(text)
    step = np.append(np.sign(np.diff(text.astype(np.int32))), 1)
    after = np.where(step != 0, np.arange(n), n - 1)
    return step[np.minimum.accumulate(after[::-1])[::-1]] > 0


def _put(order: np.ndarray, edge: np.ndarray, text: np.ndarray, found: np.ndarray, step: int) -> None:
    """Write suffixes at the edges of their buckets, in order, and move the edges."""
    symbols = text[found]
    by = np.argsort(symbols, kind="stable")
    symbols = symbols[by]
    first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    counts = np.diff(np.append(first, len(symbols)))
    order[edge[symbols] + step * (np.arange(len(symbols)) - np.repeat(first, counts))] = found[by]
    edge[symbols[first]] += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost S suffixes in ``seeds``."""
    n, sizes = len(text), np.bincount(text)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.full(n, -1, np.int64)
    used = np.flatnonzero(sizes)
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=len(sizes)))
    by_symbol = seeds[np.argsort(text[seeds], kind="stable")]
    head = starts.copy()
    for c in used:
        low = starts[c]
        while low < head[c]:  # L suffixes of this bucket, also those found on the way
            high = head[c]
            before = order[low:high] - 1
            before = before[before >= 0]
            before = before[~smaller[before]]
            if len(before):
                _put(order, head, text, before, 1)
            low = high
        own = by_symbol[seed_ends[c - 1] if c else 0:seed_ends[c]] - 1
        own = own[own >= 0]
        if len(own):
            _put(order, head, text, own, 1)
    tail = ends - 1
    order[0] = n - 1
    for c in used[::-1]:
        high = ends[c] - 1
        while high > tail[c]:
            low = tail[c]
            before = order[high:low:-1] - 1
            before = before[before >= 0]
            before = before[smaller[before]]
            if len(before):
                _put(order, tail, text, before, -1)
            high = low
        before = order[starts[c]:head[c]][::-1] - 1
        before = before[before >= 0]
        before = before[smaller[before]]
        if len(before):
            _put(order, tail, text, before, -1)
    return order


def _names(text: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost S suffixes, given in sorted order; equal ones share a rank."""
    length = np.zeros(len(text), np.int64)
    length[left] = np.append(np.diff(left), 0)
    a, b = order[:-1], order[1:]
    new = length[a] != length[b]
    at, k = np.flatnonzero(~new), 0
    while len(at):
        differ = text[a[at] + k] != text[b[at] + k]
        new[at[differ]] = True
        at = at[~differ]
        k += 1
        at = at[length[a[at]] >= k]
    return np.append(0, np.cumsum(new))


def _rank_order(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names.

    Its alphabet is too large for bucket passes, so each level sorts pairs of
    spans of the level before, until all are distinct.
    """
    rank, step, n = names.astype(np.int64), 1, len(names)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(np.diff(key[order]) > 0))
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, for symbols from 0 to 65534."""
    if not len(text):
        return np.zeros(0, np.int64)
    text = np.append(text.astype(np.uint16) + np.uint16(1), np.uint16(0))
    smaller = _smaller(text)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_left = np.zeros(len(text), bool)
    is_left[left] = True
    order = _induce(text, smaller, left)
    order = order[is_left[order]]
    names = np.zeros(len(text), np.int64)
    names[order] = _names(text, left, order)
    return _induce(text, smaller, left[_rank_order(names[left])])[1:]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length that it shares with the one sorted just before it.

    A suffix that follows the same symbol as its neighbour shares one less than
    the suffix before it in the text.  Only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    follows = (here > 0) & (before > 0)
    follows[follows] = text[here[follows] - 1] == text[before[follows] - 1]
    shared = np.zeros(n, np.int64)
    padded = np.append(text, np.zeros(8, text.dtype))
    at, k = np.flatnonzero(~follows & (before >= 0)), 0
    while len(at):
        at = at[np.maximum(at, before[at]) + k < n]
        at = at[padded[at + k] == padded[before[at] + k]]
        k += 1
        shared[at] = k
    last = np.maximum.accumulate(np.where(follows, 0, here))
    return shared[last] - (here - last)
