"""Exact dedup: groups of equal texts through a cuckoo-filter index of live digests.

Texts are equal when they are equal without their white space.  Each task keeps
an index of the digests it has met: a cuckoo filter whose slots point at the
stored digests.  A digest that the filter doesn't know is new and is inserted;
one that it seems to know is verified against the stored digest, so a filter
error never joins two texts.  Tasks first group their own rows, so that a text
with very many copies sends one row per task to the shuffle, and the same index
then groups what the tasks found.

Nulls and odd rows: a null text counts as empty, and all empty texts are equal.
A null ``doc_id`` comes before all others.  Of rows repeated whole, one stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.texts import LOWEST_ID, mix, order_id, whole_text
from nearfield.session import materialize
from nearfield.sources.tables import read_table

SLOTS = 4
MAX_PASSES = 200
# Digests that a task holds before it sends the older half on.
MAX_LIVE = 1 << 20
GROUP_SCHEMA = "digest binary, n_chars long, doc long, row long, size long"


class CuckooIndex:
    """Cuckoo filter over 32-byte digests that also knows where each digest is stored.

    A digest has two buckets of four slots.  A slot holds a 16-bit mark and the
    row of the stored digest.  When no place is found for a digest, the buckets
    are doubled and filled again from the stored digests.
    """

    def __init__(self, buckets: int = 1 << 10):
        self.digests = np.zeros((0, 4), np.uint64)
        self.live = np.zeros(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, SLOTS), np.uint16)
        self.rows = np.full((buckets, SLOTS), -1, np.int64)

    def _mark(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 1] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    def _home(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 0] & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.marks) - 1)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Stored row of each digest, or -1."""
        found = np.full(len(digests), -1, np.int64)
        mark, bucket = self._mark(digests), self._home(digests)
        for at in (bucket, self._other(bucket, mark)):
            for slot in range(SLOTS):
                hit = np.flatnonzero(self.marks[at, slot] == mark)
                rows = self.rows[at[hit], slot]
                same = (self.digests[rows] == digests[hit]).all(axis=1)
                found[hit[same]] = rows[same]
        return found

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Store distinct digests that the index doesn't hold; returns their rows."""
        first = len(self.digests)
        rows = np.arange(first, first + len(digests))
        self.digests = np.concatenate([self.digests, digests])
        self.live = np.concatenate([self.live, np.ones(len(digests), bool)])
        if not self._place(rows):
            self._grow()
        return rows

    def _grow(self) -> None:
        buckets = 2 * len(self.marks)
        self._clear(buckets)
        while not self._place(np.flatnonzero(self.live)):
            buckets *= 2
            self._clear(buckets)

    def _place(self, rows: np.ndarray) -> bool:
        if 10 * int(self.live.sum()) > 9 * self.marks.size:
            return False
        at = self._home(self.digests[rows])
        for turn in range(MAX_PASSES):
            if not len(rows):
                return True
            mark = self._mark(self.digests[rows])
            if turn == 0:
                full = self.marks[at].all(axis=1)
                at = np.where(full, self._other(at, mark), at)
            mine = np.zeros(len(rows), bool)  # one digest a bucket and pass
            mine[np.unique(at, return_index=True)[1]] = True
            free = self.marks[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            a, s = at[mine], slot[mine]
            out_rows, out_marks = self.rows[a, s], self.marks[a, s]
            self.rows[a, s], self.marks[a, s] = rows[mine], mark[mine]
            pushed = out_marks != 0
            at = np.concatenate([at[~mine], self._other(a, out_marks)[pushed]])
            rows = np.concatenate([rows[~mine], out_rows[pushed]])
        return False

    def delete(self, rows: np.ndarray) -> None:
        """Take stored rows out of the index."""
        mark = self._mark(self.digests[rows])
        bucket = self._home(self.digests[rows])
        for at in (bucket, self._other(bucket, mark)):
            for slot in range(SLOTS):
                hit = self.rows[at, slot] == rows
                self.rows[at[hit], slot], self.marks[at[hit], slot] = -1, 0
        self.live[rows] = False

    def compact(self) -> np.ndarray:
        """Forget deleted digests; returns the old rows of those that stay."""
        kept = np.flatnonzero(self.live)
        self.digests, self.live = self.digests[kept], np.ones(len(kept), bool)
        buckets = len(self.marks)
        self._clear(buckets)
        while not self._place(np.arange(len(kept))):
            buckets *= 2
            self._clear(buckets)
        return kept


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Digests as four 64-bit numbers each, and (n_chars, doc, row, size)."""
    digests = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, 4)
    return digests, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1).astype(np.int64)


def _grouping(max_live: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Group rows by digest: the row that stays and the group's size.

    With ``max_live``, the older half of the groups is sent on and deleted from
    the index whenever it holds more; a later grouping puts the parts together.
    """

    def rows_of(index: CuckooIndex, best: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        digests = [d.tobytes() for d in index.digests[rows]]
        return pa.record_batch([pa.array(digests, pa.binary()), *[pa.array(c) for c in best[rows].T]],
                               names=["digest", "n_chars", "doc", "row", "size"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, best = CuckooIndex(), np.zeros((0, 4), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            digests, new = _columns(batch)
            # The batch's own groups, best row first in each.
            order = np.lexsort([new[:, 2], new[:, 1], -new[:, 0], *digests.T])
            digests, new = digests[order], new[order]
            first = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]).any(axis=1)))
            sizes = np.add.reduceat(new[:, 3], first)
            digests, new = digests[first], new[first]
            new[:, 3] = sizes
            at = index.find(digests)
            known = at >= 0
            old, more = best[at[known]], new[known]
            better = np.lexsort([np.stack([old[:, 2], more[:, 2]]), np.stack([old[:, 1], more[:, 1]]),
                                 -np.stack([old[:, 0], more[:, 0]])], axis=0)[0] == 1
            total = old[:, 3] + more[:, 3]
            old[better] = more[better]
            old[:, 3] = total
            best[at[known]] = old
            index.insert(digests[~known])
            best = np.concatenate([best, new[~known]])
            if max_live and len(best) > max_live:
                oldest = np.arange(len(best) // 2)
                yield rows_of(index, best, oldest)
                index.delete(oldest)
                best = best[index.compact()]
        if len(best):
            yield rows_of(index, best, np.arange(len(best)))

    return group


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays, and the group's size.

    The row with the most code points stays, then the one of the smallest
    ``doc_id``.
    """
    plain = F.translate(whole_text(), " \t\n\x0b\x0c\r", "")
    rows = materialize(docs.select(
        "doc_id", F.unhex(F.sha2(plain, 256)).alias("digest"), F.char_length(whole_text()).cast("long").alias("n_chars"),
        order_id().alias("doc"), F.monotonically_increasing_id().alias("row")))
    parts = (rows.select("digest", "n_chars", "doc", "row", F.lit(1).cast("long").alias("size"))
             .mapInArrow(_grouping(MAX_LIVE), GROUP_SCHEMA))
    # The second grouping keeps all digests that it is dealt, so its tasks follow the rows.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, 2 * rows.count() // MAX_LIVE)
    groups = (parts.repartition(tasks, "digest").mapInArrow(_grouping(None), GROUP_SCHEMA)
              .select("digest", F.col("doc").alias("keep"), F.col("row").alias("keep_row"), "size"))
    return rows.join(groups, "digest").select(
        "doc_id", F.nullif("keep", F.lit(LOWEST_ID)).alias("keep_id"),
        F.col("size").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the document that stands for all texts equal to its own."""
    return exact_groups(read_table(spark, data_dir, "documents"))
