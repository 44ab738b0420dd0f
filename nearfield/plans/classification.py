"""Classification jobs: price bands by neighbour vote, and labelled vectors.

The band classifier labels every clean listing with its equal-width price
band, holds out about 100 listings, and predicts each test listing's band
as the most frequent band among its 50 nearest training listings.  The
same vote classifies labelled embedding vectors.  Scores are computed from
one tally per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import metrics, predict
from nearfield.operators.features import FEATURES, band_expr
from nearfield.operators.neighbors import FeatureSpace, knn_join, search_cells
from nearfield.operators.split import check_split_size, held_out_expr, without_training_twins
from nearfield.plans.common import (CLASSIFICATION_K, CLASSIFICATION_TEST_ROWS, DEFAULT_SEED, LISTING_SPACE,
                                    prepare_listings, split_listings)
from nearfield.plans.listing_stats import observed_bounds
from nearfield.session import materialize, output_dir
from nearfield.sources.tables import EMBEDDINGS, read_table
from nearfield.sources.versions import new_version


def classify_bands(spark: SparkSession, data_dir: str, observed: bool = False,
                   seed: int = DEFAULT_SEED, n_test: int = CLASSIFICATION_TEST_ROWS,
                   k: int = CLASSIFICATION_K) -> DataFrame:
    """``id, actual, predicted`` bands of the held-out listings.

    ``observed=True`` widens the band bounds by every parsed price; otherwise bands span 1000 to 200000.
    """
    prepared = prepare_listings(spark, data_dir)
    lo_hi = observed_bounds(spark, data_dir) if observed else (1000.0, 200000.0)
    points = prepared.scaled.select("id", band_expr(F.col("price"), *lo_hi).alias("band"), *FEATURES)
    split = split_listings(prepared, seed, n_test, value_cols=["band", *FEATURES], table=points)
    nb = search_cells(prepared.index, split.test, LISTING_SPACE, k, keep=split.in_training)
    nb = nb.withColumn("band", band_expr(F.col("price"), *lo_hi))
    votes = predict.classify_vote(nb, "band").withColumnRenamed("query_id", "id")
    return (split.test.select("id", F.col("band").alias("actual"))
            .join(votes, "id").select("id", F.col("actual").cast("int"), F.col("predicted").cast("int")))


def report_bands(predictions: DataFrame, out_dir: str) -> DataFrame:
    """The predictions; their precision, recall and F1 are written to ``out_dir/scores``."""
    predictions = materialize(predictions)
    metrics.classification_scores(predictions).write.parquet(new_version(f"{out_dir}/scores"))
    return predictions


def price_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price band of every held-out listing by vote of its 50 nearest, with the scores."""
    return report_bands(classify_bands(spark, data_dir), output_dir(spark, "price_classification", fresh=False))


def price_classification_observed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band classification with bands widened by every parsed price."""
    return classify_bands(spark, data_dir, observed=True)


def _band_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(classify_bands(spark, data_dir))


def price_classification_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled precision, macro recall, F1 and legacy forms of the band classifier."""
    return metrics.classification_scores(_band_predictions(spark, data_dir))


def class_tallies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band: actual, predicted and correct test rows."""
    return metrics.class_tallies(_band_predictions(spark, data_dir), "band")


def class_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the band classifier per predicted band."""
    return metrics.class_precision(class_tallies_job(spark, data_dir), "band")


def class_recall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the band classifier per actual band."""
    return metrics.class_recall(class_tallies_job(spark, data_dir), "band")


def class_f1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the band classifier per band."""
    return metrics.class_f1(class_tallies_job(spark, data_dir), "band")


def band_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (actual band, predicted band)."""
    return (_band_predictions(spark, data_dir).groupBy("actual", "predicted")
            .agg(F.count(F.lit(1)).alias("rows")))


# Labelled vectors -------------------------------------------------------------

def vector_points(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label") -> tuple[DataFrame, list[str]]:
    """Valid labelled vectors with one double column per element.

    Rows need a label and a vector without null or non-finite elements.
    All vectors must have the same length; otherwise ``ValueError``.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = vectors.filter(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    sizes = valid.agg(F.min(F.size(vector_col)).alias("lo"), F.max(F.size(vector_col)).alias("hi")).first()
    if sizes["lo"] is None:
        return valid.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")), []
    if sizes["lo"] != sizes["hi"]:
        raise ValueError(f"vectors of unequal length ({sizes['lo']} to {sizes['hi']} elements)")
    cols = [f"e{i}" for i in range(sizes["lo"])]
    points = valid.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                          *[F.col(vector_col)[i].cast("double").alias(c) for i, c in enumerate(cols)])
    return points, cols


def classify_vectors(vectors: DataFrame, seed: int = DEFAULT_SEED, n_test: int = CLASSIFICATION_TEST_ROWS,
                     k: int = CLASSIFICATION_K) -> DataFrame:
    """``vec_id, actual, predicted`` for held-out labelled vectors by vote of ``k`` nearest."""
    points, cols = vector_points(vectors)
    points = materialize(points)
    n = points.count()
    check_split_size(n, n_test)
    flagged = materialize(points.withColumn("held_out", held_out_expr(F.col("id"), seed, n_test, n)))
    test = materialize(without_training_twins(flagged, ["label", *cols]))
    training = flagged.filter(~F.col("held_out"))
    nb = knn_join(test, training, FeatureSpace(tuple(cols)), k, payload=("label",), strategy="blocks")
    votes = predict.classify_vote(nb, "label").withColumnRenamed("query_id", "vec_id")
    return (test.select(F.col("id").alias("vec_id"), F.col("label").alias("actual"))
            .join(votes, "vec_id").select("vec_id", F.col("actual").cast("int"), F.col("predicted").cast("int")))


def knn_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out embedding vectors classified by vote of their 50 nearest labelled vectors."""
    return classify_vectors(read_table(spark, data_dir, EMBEDDINGS))


def embedding_class_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled precision, macro recall, F1 and legacy forms of the vector classifier."""
    return metrics.classification_scores(materialize(knn_classify_job(spark, data_dir)), by_position=True)
