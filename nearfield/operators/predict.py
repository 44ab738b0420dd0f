"""Predictors over neighbour rows.

Each takes the output of ``knn_join`` (``query_id, neighbor_id, rank, ...``
plus the label column) and returns one prediction per query.  All are
grouped aggregations on ``query_id``; the neighbour rows are already
clustered by ``query_id`` after the join's window, so no further shuffle
is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_weight(k: int, rank_col: str = "rank"):
    """Integer weight ``k + 1 - rank`` of the neighbour at ``rank`` (1..k)."""
    return (F.lit(k + 1) - F.col(rank_col)).cast("long")


def regress_mean(neighbors: DataFrame, label: str = "price") -> DataFrame:
    """``query_id, predicted``: mean label of the neighbours present."""
    return neighbors.groupBy("query_id").agg(F.avg(label).alias("predicted"))


def regress_rank(neighbors: DataFrame, k: int, label: str = "price") -> DataFrame:
    """``query_id, predicted``: rank-weighted mean with weights ``k + 1 - rank``.

    Divides by the sum of the weights of the neighbours actually present, so
    a query with fewer than ``k`` neighbours is not pulled towards zero.
    """
    w = rank_weight(k)
    return neighbors.groupBy("query_id").agg(
        (F.sum(w.cast("double") * F.col(label)) / F.sum(w).cast("double")).alias("predicted"))


def regress_rank_grid(neighbors: DataFrame, ks: list[int], label: str = "price") -> DataFrame:
    """``query_id, k, predicted, predicted_plain`` for every ``k`` in ``ks`` from one neighbour list.

    ``neighbors`` must hold at least ``max(ks)`` ranks per query.  Each
    neighbour row is expanded to the values of ``k`` that include it, so a
    whole sweep is one aggregation instead of one join per ``k``.  The plain
    mean of the same neighbours comes along as ``predicted_plain``.
    """
    grid = F.array(*[F.lit(int(k)) for k in sorted(set(ks))])
    expanded = neighbors.select("query_id", "rank", label,
                                F.explode(F.filter(grid, lambda k: k >= F.col("rank"))).alias("k"))
    w = (F.col("k") + 1 - F.col("rank")).cast("long")
    return expanded.groupBy("query_id", "k").agg(
        (F.sum(w.cast("double") * F.col(label)) / F.sum(w).cast("double")).alias("predicted"),
        F.avg(label).alias("predicted_plain"))


def classify_vote(neighbors: DataFrame, label: str = "band") -> DataFrame:
    """``query_id, predicted``: most frequent label, ties to the smaller label."""
    return neighbors.groupBy("query_id").agg(
        F.mode(label, deterministic=True).cast("int").alias("predicted"))
