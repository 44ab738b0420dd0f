"""Substring dedup: words covered by a window of words that also starts earlier are removed.

A count-min sketch comes first: each task counts its windows through their
anchors, and the merged counts are never below the true ones.  The second pass
sends only windows estimated to repeat to the shards, which group them exactly
by 96-bit hashes.  So no repeated window is lost, and most others never move.

A task keeps the earliest of its own equal windows, and marks the others as
covered at once, so that a passage in very many documents sends one window a
task to its shard.

Nulls and odd rows: a null text has no words.  A text shorter than a window
loses nothing.  Documents are ordered by ``doc_id``, null first; rows with the
same ``doc_id`` and other texts by a hash, and rows repeated whole get the same
result.  Columns of ``docs`` named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.llm.repeats import (SPANS_SCHEMA, Sequence, anchor_runs, covered, each, repeated_anchors, shard_count,
                                   single_windows, span_batch, texts_by_row, with_spans)
from nearfield.llm.sketches import CountMin
from nearfield.llm.texts import SECOND_BASE, Spans, find_words, text_runs, whole_text, with_result_columns
from nearfield.sources.tables import read_table

WINDOW_WORDS = 20
GRAM_WORDS = 8
BYTES_PER_ANCHOR = 32
WINDOWS_AT_ONCE = 1 << 19
WINDOW = np.dtype([("doc", np.int64), ("rid", np.int64), ("start", np.int64), ("hash", np.uint64), ("more", np.uint32)])


def earliest_windows(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of each group of equal windows, and all others in order of place."""
    own = own[np.lexsort([own["start"], own["rid"], own["doc"], own["more"], own["hash"]])]
    same = np.append(False, (own["hash"][1:] == own["hash"][:-1]) & (own["more"][1:] == own["more"][:-1]))
    # Rows repeated whole are one document: their equal places don't cover each other.
    place = np.append(True, np.any([own[c][1:] != own[c][:-1] for c in ("doc", "rid", "start")], axis=0))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(own))))
    twin = same & np.logical_and.reduce([own[c] == own[c][first] for c in ("doc", "rid", "start")])
    late = own[same & place & ~twin]
    return own[~same], late[np.lexsort([late["start"], late["rid"], late["doc"]])]


def dedup_windows(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``docs`` with repeated words removed from ``text``, ``n_words`` and ``n_removed``.

    A word goes when a window of ``window`` words that covers it also starts
    earlier, in a document before its own or in the same one.  The other words
    are joined by single spaces.  ``gram`` is the number of words in an anchor.
    """
    docs = with_result_columns(docs, "n_words", "n_removed")
    texts = texts_by_row(docs)

    def read(data: np.ndarray, offsets: np.ndarray) -> Sequence:
        words = find_words(data, offsets)
        spans = Spans(words.hash)
        return Sequence(words.offsets(len(offsets) - 1), spans.rolling(gram), spans.rolling(window))

    repeated = repeated_anchors(texts, read, window, gram, CountMin, BYTES_PER_ANCHOR)
    shards = np.uint64(65 - shard_count(texts).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            doc, rid = (batch.column(i).to_numpy() for i in (0, 1))
            for at, data, offsets in text_runs(batch):
                words = find_words(data, offsets)
                spans = Spans(words.hash)
                units = Sequence(words.offsets(len(offsets) - 1), spans.rolling(gram), spans.rolling(window))
                runs = anchor_runs(units, window, gram)
                runs = single_windows(runs[repeated.value.test(runs.key)], units.windows, repeated.value.heavy)
                if not len(runs.first):
                    continue
                one = each(runs.first, runs.count)
                row = words.row[one]
                own = np.zeros(len(one), WINDOW)
                own["doc"], own["rid"], own["start"] = doc[at + row], rid[at + row], one - units.offsets[row]
                own["hash"] = units.windows[one]
                own["more"] = Spans(words.hash, SECOND_BASE).hashes(one, one + window) >> np.uint64(32)
                held.append((np.repeat(runs.key >> shards, runs.count), own))
                size += len(own)
                if size >= WINDOWS_AT_ONCE:
                    yield from deal(held)
                    held, size = [], 0
        if size:
            yield from deal(held)

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """One row a shard: its windows, and runs that are known to be covered."""
        shard, own = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(shard, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(shard[order]) > 0))
        firsts, late = [], []
        for part in np.split(own[order], edges[1:]):
            first, rest = earliest_windows(part)
            firsts.append(first.tobytes())
            late.append(rest[["doc", "rid", "start"]].astype([(c, np.int64) for c in ("doc", "rid", "start")]).tobytes())
        yield pa.record_batch([pa.array(shard[order][edges].astype(np.int64)), pa.array(firsts, pa.binary()),
                               pa.array(late, pa.binary())], names=["shard", "windows", "covered"])

    def group(shard: pa.Table) -> pa.Table:
        windows = np.frombuffer(b"".join(shard.column("windows").to_pylist()), WINDOW)
        known = np.frombuffer(b"".join(shard.column("covered").to_pylist()), np.int64).reshape(-1, 3)
        late = earliest_windows(windows)[1]
        rows = np.concatenate([np.stack([late["doc"], late["rid"], late["start"]], axis=1), known])
        rows = rows[np.lexsort([rows[:, 2], rows[:, 1], rows[:, 0]])]
        return pa.Table.from_batches([span_batch(*rows.T, np.ones(len(rows), np.int64))])

    spans = (texts.mapInArrow(send, "shard long, windows binary, covered binary")
             .groupBy("shard").applyInArrow(group, SPANS_SCHEMA))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            texts, n_words, n_removed = [], [], []
            for i, text in enumerate(columns["text"].to_pylist()):
                words = (text or "").encode().split()
                gone = covered(columns["__spans"], i, len(words), window)
                n_words.append(len(words))
                n_removed.append(0 if gone is None else int(gone.sum()))
                texts.append(b" ".join(words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g]))
            columns |= {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()),
                        "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.record_batch([columns[c] for c in schema.names], names=schema.names)

    return with_spans(docs, spans).mapInArrow(apply, schema)


def window_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many went because an earlier passage has them, and a digest of the rest."""
    kept = dedup_windows(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(whole_text(), 256).alias("kept_sha256"))
