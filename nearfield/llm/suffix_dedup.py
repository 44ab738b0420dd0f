"""Suffix-array dedup: bytes covered by a string of bytes that also starts earlier are removed.

Pieces of text whose anchors may repeat are dealt to shards by anchor, so equal
strings always meet.  A shard sorts the suffixes of its pieces by induced
sorting and computes their permuted common prefixes; strings that share enough
bytes are neighbours there, and all but the earliest are covered.

Equal pieces enter a shard's array once.  A task already keeps the earliest of
its own, so a passage in very many documents sends one piece a task.

Nulls and odd rows: a null text has no bytes.  A text shorter than the string
length loses nothing.  Documents are ordered by ``doc_id``, null first; rows
with the same ``doc_id`` and other texts by a hash, and rows repeated whole get
the same result.  Columns of ``docs`` named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.llm.repeats import (SPANS_SCHEMA, Sequence, anchor_runs, covered, each, repeated_anchors, shard_count,
                                   span_batch, texts_by_row, with_spans)
from nearfield.llm.sketches import TwoBlooms
from nearfield.llm.suffix_arrays import common_prefixes, suffix_array
from nearfield.llm.texts import Spans, mix, text_runs, with_result_columns
from nearfield.sources.tables import read_table

STRING_BYTES = 100
GRAM_BYTES = 32
BYTES_PER_ANCHOR = 32
PIECES_AT_ONCE = 1 << 16
# Text that one suffix array covers, unless a single anchor has more.
ARRAY_BYTES = 1 << 20
PIECE = np.dtype([("doc", np.int64), ("rid", np.int64), ("start", np.int64), ("count", np.int64),
                  ("hash", np.uint64), ("key", np.uint64)])
BREAK = 0


def earliest_pieces(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the earliest of each group of equal pieces, and of the pieces that it covers."""
    order = np.lexsort([own["start"], own["rid"], own["doc"], own["count"], own["key"], own["hash"]])
    own = own[order]
    same = np.append(False, np.logical_and.reduce([own[c][1:] == own[c][:-1] for c in ("hash", "key", "count")]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(own))))
    # Rows repeated whole are one document: their equal places don't cover each other.
    twin = np.logical_and.reduce([own[c] == own[c][first] for c in ("doc", "rid", "start")])
    return order[~same], order[same & ~twin]


def by_anchor(own: np.ndarray, first: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Parts of the pieces ``first``, each in order of place; pieces with one anchor stay together."""
    first = first[np.lexsort([own["start"][first], own["rid"][first], own["doc"][first], own["key"][first]])]
    key = own["key"][first]
    part = np.cumsum(own["count"][first] - 1 + length) // ARRAY_BYTES
    anchor = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    part = np.repeat(part[anchor], np.diff(np.append(anchor, len(first))))
    for own_part in np.split(first, np.flatnonzero(np.diff(part)) + 1):
        if len(own_part):
            yield own_part[np.lexsort([own["start"][own_part], own["rid"][own_part], own["doc"][own_part]])]


def single_strings(own: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, list[bytes]]:
    """Pieces cut into strings of ``length``, each with its own hash as the key."""
    whole = b"".join(pieces)
    at = each(np.cumsum(own["count"] - 1 + length) - own["count"] + 1 - length, own["count"])
    cut = np.repeat(own, own["count"])
    cut["start"] = each(own["start"], own["count"])
    cut["count"] = 1
    cut["hash"] = Spans(np.frombuffer(whole, np.uint8)).hashes(at, at + length)
    cut["key"] = mix(cut["hash"])
    return cut, [whole[i:i + length] for i in at.tolist()]


def late_starts(texts: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each text, the starts of strings of ``length`` that also start earlier, here or in a text before."""
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes + 1) - sizes - 1
    whole = np.full(int(sizes.sum()) + len(texts), BREAK, np.uint16)
    text_of = np.repeat(np.arange(len(texts)), sizes + 1)
    place = np.arange(len(whole)) - begin[text_of]
    whole[place < sizes[text_of]] = np.concatenate(texts).astype(np.uint16) + 1
    order = suffix_array(whole)
    group = np.cumsum(common_prefixes(whole, order)[order] < length)
    fits = (place + length <= sizes[text_of])[order]
    order, group = order[fits], group[fits]
    if not len(order):
        return [np.zeros(0, np.int64)] * len(texts)
    first = np.flatnonzero(np.append(True, np.diff(group) > 0))
    least = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    late = np.sort(order[order > least])
    return np.split(place[late], np.searchsorted(late, begin[1:]))


def dedup_strings(docs: DataFrame, length: int = STRING_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes when a string of ``length`` bytes that covers it also starts
    earlier, in a document before its own or in the same one.  ``n_spans``
    counts maximal runs of removed bytes.  ``gram`` is the length of an anchor.
    """
    docs = with_result_columns(docs, "kept", "n_bytes", "n_removed", "n_spans")
    texts = texts_by_row(docs)

    def read(data: np.ndarray, offsets: np.ndarray) -> Sequence:
        return Sequence(offsets, Spans(data).rolling(gram))

    repeated = repeated_anchors(texts, read, length, gram, TwoBlooms, BYTES_PER_ANCHOR)
    shards = np.uint64(65 - shard_count(texts).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pieces, size = [], [], 0
        for batch in batches:
            doc, rid = (batch.column(i).to_numpy() for i in (0, 1))
            for at, data, offsets in text_runs(batch):
                spans = Spans(data)
                runs = anchor_runs(Sequence(offsets, spans.rolling(gram)), length, gram)
                runs = runs[repeated.value.test(runs.key)]
                if not len(runs.first):
                    continue
                row = np.searchsorted(offsets, runs.first, side="right") - 1
                end = runs.first + runs.count - 1 + length
                own = np.zeros(len(row), PIECE)
                own["doc"], own["rid"], own["start"] = doc[at + row], rid[at + row], runs.first - offsets[row]
                own["count"], own["hash"], own["key"] = runs.count, spans.hashes(runs.first, end), runs.key
                whole = data.tobytes()
                held.append(own)
                pieces += [whole[a:b] for a, b in zip(runs.first.tolist(), end.tolist())]
                size += len(own)
                if size >= PIECES_AT_ONCE:
                    yield deal(np.concatenate(held), pieces)
                    held, pieces, size = [], [], 0
        if size:
            yield deal(np.concatenate(held), pieces)

    def deal(own: np.ndarray, pieces: list[bytes]) -> pa.RecordBatch:
        """One row a shard: its pieces with their bytes, and pieces that are known to be covered."""
        first, late = earliest_pieces(own)
        heavy = np.isin(own["key"][first], repeated.value.heavy)
        if heavy.any():
            cut, strings = single_strings(own[first[heavy]], [pieces[i] for i in first[heavy].tolist()], length)
            one, again = (x + len(own) for x in earliest_pieces(cut))
            own, pieces = np.concatenate([own, cut]), pieces + strings
            first, late = np.concatenate([first[~heavy], one]), np.concatenate([late, again])
        rows: dict[int, list[bytes]] = {}
        for k, part in enumerate((first, late)):
            shard = own["key"][part] >> shards
            part = part[np.argsort(shard, kind="stable")]
            shard = np.sort(shard)
            edges = np.flatnonzero(np.append(True, np.diff(shard) > 0)) if len(shard) else []
            for s, group in zip(shard[edges].tolist(), np.split(part, edges[1:]) if len(shard) else []):
                row = rows.setdefault(s, [b"", b"", b""])
                row[k] = own[group].tobytes()
                if k == 0:
                    row[2] = b"".join([pieces[i] for i in group.tolist()])
        return pa.record_batch([pa.array(rows, pa.int64()), *[pa.array([r[i] for r in rows.values()], pa.binary())
                                                              for i in range(3)]],
                               names=["shard", "pieces", "covered", "bytes"])

    def search(shard: pa.Table) -> pa.Table:
        own, late = (np.frombuffer(b"".join(shard.column(c).to_pylist()), PIECE) for c in ("pieces", "covered"))
        data = np.frombuffer(b"".join(shard.column("bytes").to_pylist()), np.uint8)
        ends = np.cumsum(own["count"] - 1 + length)
        first, more = earliest_pieces(own)
        late = np.concatenate([late, own[more]])
        rows = [np.stack([late[c] for c in ("doc", "rid", "start", "count")], axis=1)]
        for part in by_anchor(own, first, length):
            found = late_starts([data[e - c + 1 - length:e] for e, c in zip(ends[part], own["count"][part])], length)
            single = own[np.repeat(part, [len(f) for f in found])]
            rows.append(np.stack([single["doc"], single["rid"], single["start"] + np.concatenate(found),
                                  np.ones(len(single), np.int64)], axis=1))
        rows = np.concatenate(rows)
        rows = rows[np.lexsort([rows[:, 2], rows[:, 1], rows[:, 0]])]
        return pa.Table.from_batches([span_batch(*rows.T)])

    spans = (texts.mapInArrow(send, "shard long, pieces binary, covered binary, bytes binary")
             .groupBy("shard").applyInArrow(search, SPANS_SCHEMA))
    schema = T.StructType([*docs.schema.fields, T.StructField("kept", T.BinaryType()),
                           *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            kept, counts = [], []
            for i, text in enumerate(columns["text"].to_pylist()):
                data = (text or "").encode()
                gone = covered(columns["__spans"], i, len(data), length)
                if gone is None:
                    kept.append(data)
                    counts.append((len(data), 0, 0))
                else:
                    kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                    counts.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            n = np.array(counts, np.int64).reshape(-1, 3)
            columns |= {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(n[:, 0]),
                        "n_removed": pa.array(n[:, 1]), "n_spans": pa.array(n[:, 2])}
            yield pa.record_batch([columns[c] for c in schema.names], names=schema.names)

    return with_spans(docs, spans).mapInArrow(apply, schema)


def suffix_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many went in how many runs because they repeat, and a digest of the rest."""
    kept = dedup_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
