"""Quality rules: a few text statistics, and a logistic regression over hashed n-grams.

The regression learns from labelled documents, on the shares of hashed words,
word pairs and runs of bytes.  Its scores are calibrated to probabilities on
documents that the fold at hand has not seen, for the labels' natural mix.
Texts are then scored in Arrow batches, and fixed thresholds decide.

Nulls and odd rows: a null text has no words, and so fails the base rules.
Labels that are null or contradict each other are not learnt from.  Without
labels of both kinds the base rules decide alone.  Columns of ``docs`` named
like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.llm.features import label_share, labelled_sample, ngram_counts, row_groups
from nearfield.llm.texts import IS_SPACE, Spans, Words, find_words, mix, whole_text, with_result_columns
from nearfield.sources.tables import read_table

# At most this many labelled documents are learnt from.
MAX_LABELLED = 2000
PENALTY = 0.1
FOLDS = 4
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def solve(products: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weight of each sample row in a penalised logistic regression, by Newton's method."""
    a = np.zeros(len(y))
    for _ in range(10):
        score = products @ a
        p = sigmoid(score)
        w = np.maximum(1e-5, p * (1 - p))
        a = np.linalg.solve(products + penalty * np.diag(1 / w), score + (y - p) / w)
    return a


@dataclass
class QualityModel:
    """Probability that a text is labelled 1."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * (np.sqrt(x) @ self.weights + self.bias) + self.shift)


def fit_quality(x: np.ndarray, y: np.ndarray, share: float, penalty: float = PENALTY) -> QualityModel | None:
    """Fit and calibrate; ``share`` is the natural share of label 1.  None without both labels."""
    if min(y.sum(), len(y) - y.sum()) < FOLDS:
        return None
    x = np.sqrt(x)
    products = (x @ x.T).astype(np.float64) + 1
    fold, unseen = np.arange(len(y)) % FOLDS, np.zeros(len(y))
    for k in range(FOLDS):
        rest = fold != k
        unseen[~rest] = products[np.ix_(~rest, rest)] @ solve(products[np.ix_(rest, rest)], y[rest], penalty)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())).clip(1e-3)
    design, beta = np.stack([unseen, np.ones(len(y))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(design @ beta)
        slope = design.T @ (design * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(slope, design.T @ (weight * (y - p)) - 1e-3 * (beta - [1, 0]))
    a = solve(products, y, penalty)
    return QualityModel((x.T @ a).astype(np.float32), float(a.sum()), max(0.05, float(beta[0])), float(beta[1]))


def repeated_words(words: Words, rows: int) -> np.ndarray:
    """Per text, its words in windows of three words that it has twice or more."""
    grams = Spans(words.hash).rolling(3)
    at = np.flatnonzero(words.row[2:] == words.row[:-2])
    keys = mix(grams[at] + words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words.row) + 1, np.int64)
    twice = at[n[which] > 1]
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + 3, -1)
    return np.bincount(words.row[np.cumsum(edge[:-1]) > 0], minlength=rows)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def text_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """The columns ``COUNTS`` of each text."""
    rows = len(offsets) - 1
    sums = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets])
    whole = data.tobytes()
    return np.stack([np.bincount(words.row, minlength=rows), sums(~IS_SPACE[data] & (data & 0xC0 != 0x80)),
                     sums(SYMBOLS[data]), [repeated_lines(whole[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
                     repeated_words(words, rows)], axis=1).astype(np.int64)


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed``, ``probability`` and ``kept``."""
    results = [*COUNTS, "base_failed", "probability", "kept"]
    docs = with_result_columns(docs, *results)
    everyone = F.lit(True)
    model = docs.sparkSession.sparkContext.broadcast(
        fit_quality(*labelled_sample(docs, labels, everyone, max_labelled), label_share(labels, everyone)))
    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("base_failed", T.BooleanType()), T.StructField("probability", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in row_groups(batch):
                words = find_words(data, offsets)
                n = text_counts(data, offsets, words)
                failed = (n[:, 0] < MIN_WORDS) | (100 * n[:, 4] > MAX_REPEAT_PERCENT * n[:, 0])
                p = (np.ones(b - a) if model.value is None
                     else model.value.probability(ngram_counts(data, offsets, words)).astype(np.float64))
                yield pa.record_batch([*[c[a:b] for c in batch.columns], *[pa.array(c) for c in n.T], pa.array(failed),
                                       pa.array(p), pa.array(~failed & (p >= MIN_PROBABILITY))], names=schema.names)

    return docs.mapInArrow(judge, schema)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's statistics, and whether the rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "probability")
