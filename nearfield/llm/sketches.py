"""Fixed-size sketches of hashed keys, built in slices over the cluster.

A sketch tells which keys *may* occur twice or more.  It never misses one that
does; it may name a few that don't.  Tasks send their keys, once each, to the
slice that owns the key's hash range.  The slices are merged side by side and
keep only their own range in memory.  The merged bits then go to every task.

The number of slices follows the number of keys, so that no merging task reads
more as the texts grow.  The size follows the bytes of text and stops at
``MAX_BITS``.  Past that more keys are named than need be, so more rows are
shuffled for the exact steps that follow, and results stay the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_SLICE = 1 << 21
MIN_SLICE_BITS, MAX_SLICE_BITS = 6, 13
MIN_BITS, MAX_BITS = 1 << 20, 1 << 31
KEYS_AT_ONCE = 1 << 21
ROWS = 2  # cells that each key has in a slice
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

KEYS_SCHEMA = "slice int, once binary, again binary, heavy binary"
# A key with more than this share of all keys is heavy.
HEAVY_SHARE = 1 / 1024
HEAVY = np.dtype([("key", np.uint64), ("count", np.int64)])


@dataclass(frozen=True)
class SketchSize:
    """Bits of the whole sketch, and how many leading bits of a key name its slice."""

    bits: int
    slice_bits: int

    @classmethod
    def of(cls, n_keys: int, bits_per_key: int) -> SketchSize:
        """Size for about so many keys."""
        return cls(min(MAX_BITS, max(MIN_BITS, 1 << (n_keys * bits_per_key).bit_length())),
                   min(MAX_SLICE_BITS, max(MIN_SLICE_BITS, (n_keys // KEYS_PER_SLICE).bit_length())))


def sketch_size(docs: DataFrame, bytes_per_key: int, bits_per_key: int = 16) -> SketchSize:
    """Sketch size for texts with about one key in ``bytes_per_key`` bytes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return SketchSize.of(int(total) // bytes_per_key, bits_per_key)


def cells(keys: np.ndarray, slice_bits: int, size: int, row: int) -> np.ndarray:
    """The key's cell in the given row of its slice of ``size`` cells."""
    bits = np.uint64(size.bit_length() - 1)
    return (((keys << np.uint64(slice_bits)) * _FACTORS[row]) >> (np.uint64(64) - bits)).astype(np.int64)


def packed(keys: np.ndarray, width: int) -> bytes:
    """The highest ``width`` bytes of each key."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """Keys from ``packed``, with zeros for the bytes left out."""
    keys = np.zeros((len(data) // width, 8), np.uint8)
    keys[:, 8 - width:] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return keys.view("<u8").ravel().astype(np.uint64, copy=False)


def key_rows(keys: np.ndarray, slice_bits: int, width: int = 8) -> Iterator[pa.RecordBatch]:
    """Keys of a task as one row per slice: those met once, those met again, and counts of those that may be heavy.

    A key that is heavy over all tasks has half that share in tasks that count it.
    """
    distinct, counts = np.unique(keys, return_counts=True)
    edges = np.searchsorted(distinct, np.arange(1 << slice_bits, dtype=np.uint64) << np.uint64(64 - slice_bits))
    least = max(2, HEAVY_SHARE * len(keys) / 2)
    once, again, heavy = [], [], []
    for part, n in zip(np.split(distinct, edges[1:]), np.split(counts, edges[1:])):
        once.append(packed(part[n == 1], width))
        again.append(packed(part[n > 1], width))
        top = np.zeros(int((n >= least).sum()), HEAVY)
        top["key"], top["count"] = part[n >= least], n[n >= least]
        heavy.append(top.tobytes())
    yield pa.record_batch([pa.array(range(1 << slice_bits), pa.int32()),
                           *[pa.array(x, pa.binary()) for x in (once, again, heavy)]],
                          names=["slice", "once", "again", "heavy"])


def gather_keys(chunks: Iterator[np.ndarray], size: SketchSize, width: int = 8) -> Iterator[pa.RecordBatch]:
    """Rows of ``key_rows`` for many keys; with less than 8 bytes of ``width``, lower bytes must be zero."""
    held, n = [], 0
    for keys in chunks:
        held.append(keys)
        n += len(keys)
        if n >= KEYS_AT_ONCE:
            yield from key_rows(np.concatenate(held), size.slice_bits, width)
            held, n = [], 0
    if n:
        yield from key_rows(np.concatenate(held), size.slice_bits, width)


class TwoBlooms:
    """One Bloom filter for keys seen once, and one for keys seen twice."""

    def __init__(self, slice_bits: int, size: int):
        self.slice_bits = slice_bits
        self.once, self.twice = np.zeros(size, bool), np.zeros(size, bool)

    def add(self, once: np.ndarray, again: np.ndarray) -> None:
        size = len(self.once)
        at = [cells(once, self.slice_bits, size, r) for r in range(ROWS)]
        seen = np.logical_and.reduce([self.once[c] for c in at])
        for c in at:
            self.twice[c[seen]] = True
            self.once[c] = True
        for r in range(ROWS):
            c = cells(again, self.slice_bits, size, r)
            self.once[c] = self.twice[c] = True

    def repeated(self) -> np.ndarray:
        return np.packbits(self.twice)


class CountMin:
    """Rows of counters; a key's count is at most the least of its counters.

    Counters stop at two, which is all that a later question needs.  Rows have
    half the slice each.
    """

    def __init__(self, slice_bits: int, size: int):
        self.slice_bits = slice_bits
        self.counts = np.zeros((ROWS, size), np.uint8)

    def add(self, once: np.ndarray, again: np.ndarray) -> None:
        size = self.counts.shape[1]
        for r in range(ROWS):
            first, more = (cells(keys, self.slice_bits, size, r) for keys in (once, again))
            met, n = np.unique(np.concatenate([first, np.repeat(more, 2)]), return_counts=True)
            self.counts[r, met] = np.minimum(2, self.counts[r, met] + np.minimum(n, 2))

    def repeated(self) -> np.ndarray:
        return np.packbits(self.counts >= 2)


class Repeated:
    """The merged sketch in a task: which keys may occur twice or more, and which are heavy."""

    def __init__(self, bits: np.ndarray, slice_bits: int, size: int, split_rows: bool, heavy: np.ndarray):
        self.slice_bits = slice_bits
        self.bits, self.size, self.step = bits, size, size if split_rows else 0
        self.whole = size * (ROWS if split_rows else 1)
        self.heavy = heavy

    def test(self, keys: np.ndarray) -> np.ndarray:
        first = (keys >> np.uint64(64 - self.slice_bits)).astype(np.int64) * self.whole
        found = np.ones(len(keys), bool)
        for r in range(ROWS):
            at = first + r * self.step + cells(keys, self.slice_bits, self.size, r)
            found &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
        return found


def repeated_keys(keys: DataFrame, kind: type[TwoBlooms] | type[CountMin], sketch: SketchSize,
                  width: int = 8) -> Broadcast:
    """Merge the rows of ``gather_keys``, made for the same ``sketch``, and broadcast a ``Repeated``.

    Keys must come in such a way that a key's second occurrence is either in
    ``again`` or in another row.
    """
    split_rows = kind is CountMin
    size = (sketch.bits >> sketch.slice_bits) // (ROWS if split_rows else 1)
    merged = (keys.repartition("slice")
              .mapInArrow(_merger(kind, sketch.slice_bits, size, width),
                          "slice int, bits binary, total long, heavy binary").toArrow())
    step = (sketch.bits >> sketch.slice_bits) // 8
    out = np.zeros(step << sketch.slice_bits, np.uint8)
    for k, own in zip(merged.column("slice").to_pylist(), merged.column("bits")):
        out[k * step:(k + 1) * step] = np.frombuffer(own.as_buffer(), np.uint8)
    top = np.concatenate([np.zeros(0, HEAVY), *[np.frombuffer(own, HEAVY) for own in merged.column("heavy").to_pylist()]])
    heavy = top["key"][top["count"] >= HEAVY_SHARE * sum(merged.column("total").to_pylist()) / 2]
    del merged
    return keys.sparkSession.sparkContext.broadcast(Repeated(out, sketch.slice_bits, size, split_rows, np.sort(heavy)))


def _merger(kind: type, slice_bits: int, size: int,
            width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, TwoBlooms | CountMin] = {}
        totals: Counter[int] = Counter()
        heavy: dict[int, Counter[int]] = {}
        for batch in batches:
            for k, once, again, top in zip(*[c.to_pylist() for c in batch.columns]):
                if k not in slices:
                    slices[k], heavy[k] = kind(slice_bits, size), Counter()
                slices[k].add(unpacked(once, width), unpacked(again, width))
                top = np.frombuffer(top, HEAVY)
                heavy[k].update(dict(zip(top["key"].tolist(), top["count"].tolist())))
                totals[k] += (len(once) + 2 * len(again)) // width
        for k, sketch in slices.items():
            # No more than this many can have the share.
            top = np.array(heavy[k].most_common(int(2 / HEAVY_SHARE)), HEAVY)
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([sketch.repeated().tobytes()], pa.binary()),
                                   pa.array([totals[k]]), pa.array([top.tobytes()], pa.binary())],
                                  names=["slice", "bits", "total", "heavy"])

    return merge
