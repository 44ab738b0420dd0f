"""What the two operators on repeated passages share: anchors of windows, and removal of what windows cover.

A window is a fixed number of consecutive units (bytes or words) of one text.
Its anchor is the shorter span inside it whose hash is least.  Equal windows
have equal anchors, so that

* a window can repeat only if its anchor does, and neighbouring windows mostly
  share an anchor: counting anchors is enough to rule out most windows;
* dealing windows by anchor brings equal windows together, in runs.

An anchor with a large share of all windows would fill one shard, so its
windows are dealt one by one, by the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfield.llm.sketches import KEYS_SCHEMA, CountMin, TwoBlooms, gather_keys, repeated_keys, sketch_size
from nearfield.llm.texts import mix, order_id, text_runs, whole_text

PLACE_BITS = 22
SHARD_BYTES = 1 << 22
SPANS_SCHEMA = "doc long, rid long, start long, length long"


@dataclass
class Sequence:
    """Units of a run of texts: offsets of each text's units, hashes of anchor spans and of whole windows."""

    offsets: np.ndarray
    grams: np.ndarray
    windows: np.ndarray | None = None


@dataclass
class Runs:
    """Runs of neighbouring windows with one anchor: first window, number of windows, hash of the anchor."""

    first: np.ndarray
    count: np.ndarray
    key: np.ndarray

    def __getitem__(self, at: np.ndarray) -> Runs:
        return Runs(self.first[at], self.count[at], self.key[at])


def anchor_runs(units: Sequence, window: int, gram: int) -> Runs:
    """Runs of the windows that lie in one text."""
    width, offsets = window - gram + 1, units.offsets
    if len(units.grams) < width:
        return Runs(*[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64))
    # The place in the low bits makes anchors distinct, and picks the first of equal ones.
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = (units.grams & ~place) | (np.arange(len(units.grams), dtype=np.uint64) & place)
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:len(least) - step], least[step:])
        done += step
    edge = np.zeros(len(least) + 1, np.int64)
    begin = np.minimum(offsets[:-1], len(least))
    np.add.at(edge, begin, 1)
    np.add.at(edge, np.minimum(np.maximum(offsets[1:] - window + 1, offsets[:-1]), len(least)), -1)
    inside = np.cumsum(edge[:-1]) > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(new)
    stops = np.flatnonzero(np.append(inside[:-1] & (~inside[1:] | new[1:]), inside[-1])) + 1
    return Runs(first, stops - first, mix(least[first] >> np.uint64(PLACE_BITS)))


def texts_by_row(docs: DataFrame) -> DataFrame:
    """``doc, rid, text``: ``doc`` orders documents; with ``rid`` it names a row, or several that are equal."""
    return docs.select(order_id().alias("doc"), F.xxhash64("doc_id", whole_text()).alias("rid"),
                       whole_text().alias("text"))


def single_windows(runs: Runs, windows: np.ndarray, heavy: np.ndarray) -> Runs:
    """Runs with those of a heavy anchor cut into windows, each with its own hash as the key."""
    hot = np.isin(runs.key, heavy)
    if not hot.any():
        return runs
    cut, runs = runs[hot], runs[~hot]
    one = each(cut.first, cut.count)
    return Runs(np.append(runs.first, one), np.append(runs.count, np.ones(len(one), np.int64)),
                np.append(runs.key, mix(windows[one])))


def each(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1`` and so on, ``count`` numbers for each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def shard_count(texts: DataFrame) -> int:
    """Shards for texts of this many bytes: a power of two."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(3, int(total // SHARD_BYTES).bit_length())


def repeated_anchors(texts: DataFrame, read: Callable[[np.ndarray, np.ndarray], Sequence], window: int, gram: int,
                     kind: type[TwoBlooms] | type[CountMin], bytes_per_anchor: int):
    """Broadcast sketch of the anchors that may occur twice or more over all texts."""
    size = sketch_size(texts, bytes_per_anchor)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gather_keys((anchor_runs(read(data, offsets), window, gram).key
                                for batch in batches for _, data, offsets in text_runs(batch)), size)

    return repeated_keys(texts.select("text").mapInArrow(keys, KEYS_SCHEMA), kind, size)


def span_batch(doc: np.ndarray, rid: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.RecordBatch:
    """Runs of covered windows as rows; neighbours in order are joined."""
    if len(doc) > 1:
        near = (doc[1:] == doc[:-1]) & (rid[1:] == rid[:-1]) & (start[1:] == start[:-1] + length[:-1])
        first = np.flatnonzero(np.append(True, ~near))
        doc, rid, start, length = doc[first], rid[first], start[first], np.add.reduceat(length, first)
    return pa.record_batch([pa.array(x) for x in (doc, rid, start, length)], names=["doc", "rid", "start", "length"])


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the covered runs of windows of each row in ``__spans``."""
    own = (spans.groupBy(F.col("doc").alias("__doc"), F.col("rid").alias("__rid"))
           .agg(F.collect_list(F.struct("start", "length")).alias("__spans")))
    return (docs.withColumns({"__doc": order_id(), "__rid": F.xxhash64("doc_id", whole_text())})
            .join(own.hint("shuffle_hash"), ["__doc", "__rid"], "left").drop("__doc", "__rid"))


def covered(spans: pa.Array, row: int, units: int, window: int) -> np.ndarray | None:
    """Which units of a text the row's windows cover; None if none."""
    own = spans[row].values
    if own is None or not len(own):
        return None
    start, length = (own.field(i).to_numpy() for i in (0, 1))
    edge = np.zeros(units + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + length - 1 + window, -1)
    return np.cumsum(edge[:-1]) > 0
