"""Evaluation metrics for regressors and classifiers.

Inputs are prediction frames ``(id, actual, predicted)``.  Every metric is
one aggregation; empty inputs give nulls rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def abs_error() -> Column:
    return F.abs(F.col("actual") - F.col("predicted"))


def mae() -> Column:
    """Mean absolute error."""
    return F.avg(abs_error())


def mape() -> Column:
    """``100 * mean(|actual - predicted| / actual)`` over rows with nonzero actual."""
    pct = F.when(F.col("actual") != 0, abs_error() / F.col("actual"))
    return F.lit(100.0) * F.avg(pct)


def regression_scores(predictions: DataFrame) -> DataFrame:
    """One row: ``test_rows, mae, mape``."""
    return predictions.agg(F.count(F.lit(1)).alias("test_rows"), mae().alias("mae"), mape().alias("mape"))


def class_tallies(predictions: DataFrame, label: str = "band") -> DataFrame:
    """Per class: ``actual_rows, predicted_rows, correct_rows``.

    Each prediction row contributes to its actual and its predicted class;
    both are emitted by one ``explode`` and summed in one aggregation.
    """
    a, p = F.col("actual"), F.col("predicted")
    entries = F.array(
        F.struct(a.alias("cls"), F.lit(1).alias("is_actual"), F.lit(0).alias("is_pred"),
                 (a == p).cast("int").alias("is_correct")),
        F.struct(p.alias("cls"), F.lit(0).alias("is_actual"), F.lit(1).alias("is_pred"),
                 F.lit(0).alias("is_correct")))
    e = predictions.select(F.explode(entries).alias("e")).select("e.*")
    return e.groupBy(F.col("cls").cast("int").alias(label)).agg(
        F.sum("is_actual").cast("long").alias("actual_rows"),
        F.sum("is_pred").cast("long").alias("predicted_rows"),
        F.sum("is_correct").cast("long").alias("correct_rows"))


def class_precision(tallies: DataFrame, label: str = "band") -> DataFrame:
    return (tallies.filter(F.col("predicted_rows") > 0)
            .select(label, (F.col("correct_rows") / F.col("predicted_rows")).alias("precision")))


def class_recall(tallies: DataFrame, label: str = "band") -> DataFrame:
    return (tallies.filter(F.col("actual_rows") > 0)
            .select(label, (F.col("correct_rows") / F.col("actual_rows")).alias("recall")))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p > 0) & (r > 0), F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def class_f1(tallies: DataFrame, label: str = "band") -> DataFrame:
    p = F.when(F.col("predicted_rows") > 0, F.col("correct_rows") / F.col("predicted_rows"))
    r = F.when(F.col("actual_rows") > 0, F.col("correct_rows") / F.col("actual_rows"))
    return tallies.select(label, p.alias("precision"), r.alias("recall"),
                          _f1(F.coalesce(p, F.lit(0.0)), F.coalesce(r, F.lit(0.0))).alias("f1"))


def classification_scores(predictions: DataFrame, by_position: bool = False) -> DataFrame:
    """One row of pooled precision, macro recall, F1 and their legacy forms.

    ``precision`` is correct over all rows and ``recall`` the mean of the
    per-class recalls over the actual classes.  The legacy forms are kept
    for older reports: ``precision_legacy`` divides the correct
    rows by the rows predicted into the classes valued ``0 .. m-1``, ``m``
    being the number of classes with a correct row (null when nothing is
    correct); ``recall_legacy`` is the share of actual classes predicted at
    least as often as they occur.  ``by_position`` takes the first ``m``
    classes in order of their labels instead, for labels that needn't start at 0.
    """
    t = class_tallies(predictions, "cls")
    w = t.agg(
        F.sum("actual_rows").alias("n"),
        F.sum("correct_rows").alias("correct"),
        F.avg(F.when(F.col("actual_rows") > 0, F.col("correct_rows") / F.col("actual_rows"))).alias("recall"),
        F.count(F.when(F.col("correct_rows") > 0, 1)).alias("m"),
        F.collect_list(F.struct("cls", "predicted_rows")).alias("by_cls"),
        F.avg(F.when(F.col("actual_rows") > 0,
                     (F.col("predicted_rows") >= F.col("actual_rows")).cast("double"))).alias("recall_legacy"),
    )
    precision = F.when(F.col("n") > 0, F.col("correct") / F.col("n"))
    # Predictions into the first m classes; at most one entry per class.
    first = (F.slice(F.array_sort("by_cls"), F.lit(1), F.col("m").cast("int")) if by_position
             else F.filter("by_cls", lambda s: (s["cls"] >= 0) & (s["cls"] < F.col("m"))))
    first_m = F.aggregate(first, F.lit(0).cast("long"), lambda acc, s: acc + s["predicted_rows"])
    precision_legacy = F.when((F.col("m") > 0) & (first_m > 0), F.col("correct") / first_m)
    recall = F.col("recall")
    recall_legacy = F.col("recall_legacy")
    out = w.select(precision.alias("precision"), recall.alias("recall"),
                   precision_legacy.alias("precision_legacy"), recall_legacy.alias("recall_legacy"))
    return out.select(
        "precision", "recall",
        F.when(F.col("precision").isNotNull() & F.col("recall").isNotNull(),
               _f1(F.col("precision"), F.col("recall"))).alias("f1"),
        "precision_legacy", "recall_legacy",
        F.when(F.col("precision_legacy").isNotNull() & F.col("recall_legacy").isNotNull(),
               _f1(F.col("precision_legacy"), F.col("recall_legacy"))).alias("f1_legacy"))
