"""Jobs over the clean listings: bounds, scaling, bands, splits and statistics.

All read ``listing_lines`` and ``category_codes`` from a data folder.  The
clean listings are computed once per job and stored (see ``plans.common``);
the remaining work is projections and single aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import stats
from nearfield.operators.cleaning import parse_numeric, project_positions
from nearfield.operators.features import (FEATURES, assemble_features, band_expr, bounds_frame,
                                          observed_band_bounds)
from nearfield.operators.neighbors import default_k
from nearfield.plans.common import (DEFAULT_SEED, REGRESSION_TEST_ROWS, VALUE_COLUMNS, clean_feed,
                                    feed_lines, prepare_listings, split_listings)
from nearfield.sources.feed import scan_delimited


def column_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact min/max of year, odometer and price of the clean listings."""
    return bounds_frame(clean_feed(spark, data_dir))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with the seven features scaled; price unchanged."""
    return prepare_listings(spark, data_dir).scaled


def bucket_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width price bands between 1000 and 200000 for every clean listing."""
    clean = clean_feed(spark, data_dir)
    return clean.select("id", "price", band_expr(F.col("price")).alias("band"))


def observed_bounds(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """Band bounds widened by every parsed price of the usable lines."""
    prices = parse_numeric(project_positions(scan_delimited(feed_lines(spark, data_dir))))
    return observed_band_bounds(prices.select("price"))


def bucket_label_observed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price bands with bounds widened by every parsed price."""
    lo, hi = observed_bounds(spark, data_dir)
    clean = clean_feed(spark, data_dir)
    return clean.select("id", "price", band_expr(F.col("price"), lo, hi).alias("band"))


def prepare_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification points: band label and the seven scaled features."""
    scaled = prepare_listings(spark, data_dir).scaled
    return scaled.select("id", band_expr(F.col("price")).alias("band"), *FEATURES)


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled listings as ``id, label, features`` with the features in an array."""
    return assemble_features(prepare_listings(spark, data_dir).scaled)


def holdout_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean listing with its hold-out flag (seed 42, about 1000 held out)."""
    split = split_listings(prepare_listings(spark, data_dir), DEFAULT_SEED, REGRESSION_TEST_ROWS)
    return split.table.select("id", "held_out")


def holdout_subtract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows: held-out listings whose full value no training row shares."""
    split = split_listings(prepare_listings(spark, data_dir), DEFAULT_SEED, REGRESSION_TEST_ROWS)
    return split.test.select("id", "price")


def holdout_complement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out listing, twins of training rows included."""
    split = split_listings(prepare_listings(spark, data_dir), DEFAULT_SEED, REGRESSION_TEST_ROWS)
    return split.table.filter("held_out").select("id", "price")


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, training, held-out and test row counts of the default split."""
    prepared = prepare_listings(spark, data_dir)
    split = split_listings(prepared, DEFAULT_SEED, REGRESSION_TEST_ROWS)
    counts = split.table.agg(F.count(F.lit(1)).alias("clean_rows"),
                             F.count_if(~F.col("held_out")).alias("training_rows"),
                             F.count_if(F.col("held_out")).alias("held_out_rows"))
    test = split.test.agg(F.count(F.lit(1)).alias("test_rows"))
    return counts.join(test, how="inner")


def default_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training row count of the default split and ``k = round(sqrt(n))``."""
    split = split_listings(prepare_listings(spark, data_dir), DEFAULT_SEED, REGRESSION_TEST_ROWS)
    n = split.training_rows()
    return spark.range(1).select(F.lit(n).cast("long").alias("training_rows"),
                                 F.lit(default_k(n)).cast("int").alias("k"))


def value_twins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled listing values shared by two or more listings, with copies and smallest id."""
    scaled = prepare_listings(spark, data_dir).scaled
    return (scaled.groupBy(*VALUE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("min_id"))
            .filter(F.col("copies") >= 2))


def pearson_corr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of model year with price over all clean listings."""
    return stats.pearson_corr(clean_feed(spark, data_dir), "year", "price")


def training_correlations(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    split = split_listings(prepare_listings(spark, data_dir), seed, REGRESSION_TEST_ROWS)
    return stats.feature_correlations(split.training, FEATURES)


def feature_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed correlation of each scaled feature with price on the training rows."""
    return training_correlations(spark, data_dir)


def feed_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's correlations of the features with price, about the means of all feeds."""
    return stats.group_correlations(clean_feed(spark, data_dir, keep=("feed",)), "feed", FEATURES)


def correlation_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative distance weights: absolute training correlations, 0 when undefined."""
    return stats.correlation_weights(training_correlations(spark, data_dir))


def group_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common price band per feed, ties to the smaller band, with its count."""
    clean = clean_feed(spark, data_dir, keep=("feed",))
    banded = clean.select("feed", band_expr(F.col("price")).alias("band"))
    return stats.group_mode(banded, "feed", "band")


def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings per price band."""
    clean = clean_feed(spark, data_dir)
    return stats.class_counts(clean.select(band_expr(F.col("price")).alias("band")), "band")
