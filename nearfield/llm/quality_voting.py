"""Quality classifier: labelled neighbours vote in a latent-semantic space.

Texts are shares of hashed n-grams, weighted by how rare each is over all
documents.  A singular value decomposition of labelled documents gives the
latent directions.  Every document is then compared with all labelled vectors
by exact cosine products in blocks, and each label votes with a power of its
similarity.

Nulls and odd rows: null and empty texts have no n-grams and get the score of
such a vector, like any other text.  Labels that are null or contradict each
other don't vote.  Without labels of both kinds every score is the share of
label 1, or a half.  A null ``doc_id`` is held out of nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.features import document_frequencies, label_share, labelled_sample, row_features
from nearfield.llm.texts import whole_text
from nearfield.sources.tables import read_table

# At most this many labelled documents vote; their vectors are broadcast.
MAX_LABELLED = 2000
DIMENSIONS = 48
POWER = 16


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, whose label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


@dataclass
class Voters:
    """Labelled vectors and the way into their space."""

    rarity: np.ndarray
    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher where label 1 is likelier."""
        like = unit((np.sqrt(x) * self.rarity - self.mean) @ self.directions) @ self.vectors.T
        weight = np.maximum(0, like) ** POWER + 1e-9
        return np.clip(weight @ self.labels / weight.sum(axis=1), 0, 1)


def fit_voters(x: np.ndarray, y: np.ndarray, frequencies: np.ndarray, n_docs: int,
               dimensions: int = DIMENSIONS) -> Voters | None:
    """Latent directions of the labelled rows, and their vectors.  None without both labels."""
    if not 0 < y.sum() < len(y):
        return None
    rarity = np.sqrt(np.log((2 + n_docs) / (1 + frequencies))).astype(np.float32)
    x = np.sqrt(x) * rarity
    mean = x.mean(axis=0)
    x = x - mean
    # The sample has fewer rows than features, so the left side is decomposed.
    values, left = np.linalg.eigh((x @ x.T).astype(np.float64))
    kept = np.arange(len(y))[values > 1e-9 * values[-1]][-dimensions:]
    directions = (x.T @ (left[:, kept] / np.sqrt(values[kept]))).astype(np.float32)
    return Voters(rarity, mean, directions, unit(x @ directions), y.astype(np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, hidden: Column, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and ``score`` of every document; labels of ``hidden`` documents are not used."""
    frequencies, n_docs = document_frequencies(docs)
    voters = docs.sparkSession.sparkContext.broadcast(
        fit_voters(*labelled_sample(docs, labels, ~hidden, max_labelled), frequencies, n_docs))
    share = label_share(labels, ~hidden)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, x in row_features(batch):
                score = np.full(b - a, share) if voters.value is None else voters.value.score(x).astype(np.float64)
                yield pa.record_batch([batch.column(0)[a:b], pa.array(score)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(vote, "doc_id long, score double")


def quality_voting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learnt without the labels of a third of all documents."""
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
