"""Texts as counts of hashed n-grams, and labelled samples to learn from.

A text's features are how often each hashed word, word pair and short run of
bytes occurs, over its whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.llm.texts import Spans, Words, find_words, mix, text_runs, whole_text

BINS = 2048  # for each kind of n-gram
GRAM_BYTES = 4
KINDS = 3
WIDTH = KINDS * BINS
ROWS_AT_ONCE = 256


def ngram_counts(data: np.ndarray, offsets: np.ndarray, words: Words | None = None) -> np.ndarray:
    """One row a text: shares of hashed words, of word pairs and of runs of bytes, each kind summing to one."""
    rows = len(offsets) - 1
    words = words or find_words(data, offsets)
    pairs = np.flatnonzero(words.row[1:] == words.row[:-1])
    grams = Spans(data).rolling(GRAM_BYTES)
    row = np.repeat(np.arange(rows), np.diff(offsets))[:len(grams)]
    inside = np.arange(len(grams)) + GRAM_BYTES <= offsets[row + 1] if len(grams) else np.zeros(0, bool)
    both = mix(words.hash[pairs] * np.uint64(3) + words.hash[pairs + 1])
    out = np.empty((rows, WIDTH), np.float32)
    for k, (at, h) in enumerate(((words.row, words.hash), (words.row[pairs], both), (row[inside], grams[inside]))):
        bins = at * BINS + (h >> np.uint64(40)).astype(np.int64) % BINS
        own = np.bincount(bins, minlength=rows * BINS).reshape(rows, BINS)
        out[:, k * BINS:(k + 1) * BINS] = own / np.maximum(1, own.sum(axis=1, keepdims=True))
    return out


def row_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and offsets of small groups of a batch's texts."""
    for at, data, offsets in text_runs(batch):
        for i in range(0, len(offsets) - 1, ROWS_AT_ONCE):
            own = offsets[i:i + ROWS_AT_ONCE + 1]
            yield at + i, at + i + len(own) - 1, data[own[0]:own[-1]], own - own[0]


def row_features(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last row and features, for small groups of a batch's rows."""
    for a, b, data, offsets in row_groups(batch):
        yield a, b, ngram_counts(data, offsets)


def labelled_sample(docs: DataFrame, labels: DataFrame, allowed: Column, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``limit`` labelled documents, half of either label where there are enough.

    Which ones is settled by a hash of the id, so it doesn't depend on how rows
    are dealt.  Ids with two different labels are left out.
    """
    clean = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).filter("label = other").drop("other"))
    draw = F.xxhash64("doc_id", F.lit("sample"))
    picked = [clean.filter(allowed & (F.col("label") == k)).orderBy(draw, "doc_id").limit(limit // 2) for k in (0, 1)]
    rows = (docs.select("doc_id", whole_text().alias("text"))
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "label", "text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, x in row_features(batch):
                yield pa.record_batch([batch.column(0)[a:b], batch.column(1)[a:b].cast(pa.int64()),
                                       pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())],
                                      names=["doc_id", "label", "x"])

    found = rows.mapInArrow(read, "doc_id long, label long, x binary").toPandas().sort_values(["doc_id", "x"])
    x = np.frombuffer(b"".join(found["x"]), np.float16).reshape(-1, WIDTH).astype(np.float32)
    return x, found["label"].to_numpy(np.float64)


def label_share(labels: DataFrame, allowed: Column) -> float:
    """Share of label 1 among the allowed labelled rows; a half if there are none."""
    share = labels.filter(allowed & F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
    return 0.5 if share is None else float(share)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each feature occurs, over all documents, and their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(WIDTH, np.int64), 0
        for batch in batches:
            for a, b, x in row_features(batch):
                total += (x > 0).sum(axis=0)
                n += b - a
        yield pa.record_batch([pa.array([*range(WIDTH), WIDTH]), pa.array([*total, n])], names=["feature", "n"])

    found = (docs.select(whole_text().alias("text")).mapInArrow(count, "feature long, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros(WIDTH + 1, np.int64)
    n[found["feature"]] = found["n"]
    return n[:-1], int(n[-1])
