"""Pricing service jobs: estimate prices of incoming requests and exports.

A price request carries a raw listing line.  Valid requests (long enough,
finite year and odometer, every category coded; the price field is not
needed) are scaled with the bounds of the clean feed listings and matched
against all of them with the exact kNN join.  Dealer export records are
cleaned with the same rules and appraised the same way.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import predict, stats
from nearfield.operators.cleaning import (CATEGORY_FIELDS, FIELD_POSITIONS, MIN_FIELDS, NUMERIC_FIELDS,
                                          Vocabulary, price_in_range)
from nearfield.operators.features import FEATURES, band_expr, scaled_feature_columns
from nearfield.operators.neighbors import search_cells
from nearfield.functions.text import parse_finite_double
from nearfield.plans.common import (CLASSIFICATION_K, LISTING_SPACE, REGRESSION_K, PreparedListings,
                                    prepare_listings, vocabulary)
from nearfield.session import materialize, output_dir
from nearfield.sources.feed import scan_delimited
from nearfield.sources.tables import LISTING_EXPORTS, PRICE_REQUESTS, read_table
from nearfield.sources.versions import new_version, read_latest


def typed_requests(requests: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every request with its parsed fields and a ``valid`` flag.

    Valid: at least 15 fields, finite year and odometer, all five
    categories coded.  The stated price is parsed but not required.
    """
    split = scan_delimited(requests, keep=("request_id",))
    ok_len = F.col("n_fields") >= MIN_FIELDS
    raw = {name: F.when(ok_len, F.get(F.col("fields"), pos)) for name, pos in FIELD_POSITIONS.items()}
    typed = vocab.encode(split.select("request_id", *[
        (parse_finite_double(raw[c]) if c in NUMERIC_FIELDS else raw[c]).alias(c) for c in FIELD_POSITIONS]))
    # Lines that are too short have no values at all.
    valid = reduce(and_, [F.col(c).isNotNull() for c in FIELD_POSITIONS if c != "price"])
    return typed.select("*", valid.alias("valid")).withColumnRenamed("title_status", "title")


def scale_like(prepared: PreparedListings, typed: DataFrame, id_col: str,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Scale raw listing features with the prepared listings' bounds (no clamping)."""
    cols = scaled_feature_columns(prepared.bounds, prepared.vocab)
    return typed.select(F.col(id_col).alias("id"), *keep, *[c.alias(f) for f, c in cols.items()])


def request_queries(spark: SparkSession, data_dir: str, prepared: PreparedListings) -> tuple[DataFrame, DataFrame]:
    """(scaled valid requests keyed ``id``, invalid request ids)."""
    typed = materialize(typed_requests(read_table(spark, data_dir, PRICE_REQUESTS), prepared.vocab))
    valid = scale_like(prepared, typed.filter("valid"), "request_id", keep=("price",))
    invalid = typed.filter(~F.col("valid")).select("request_id")
    return valid, invalid


def request_neighbors(spark: SparkSession, data_dir: str, k: int = REGRESSION_K,
                      with_band: bool = False) -> tuple[DataFrame, DataFrame]:
    prepared = prepare_listings(spark, data_dir)
    queries, invalid = request_queries(spark, data_dir, prepared)
    nb = search_cells(prepared.index, queries, LISTING_SPACE, k)
    return nb.withColumn("band", band_expr(F.col("price"))) if with_band else nb, invalid


def estimate_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``request_id, predicted`` for every valid request; rank-weighted over 105 neighbours.

    With ``out_dir`` the estimates and the ids of invalid requests are
    written there as ``estimates`` and ``invalid``.
    """
    nb, invalid = request_neighbors(spark, data_dir)
    est = predict.regress_rank(nb, REGRESSION_K).select(F.col("query_id").alias("request_id"), "predicted")
    if out_dir is None:
        return est
    est.write.parquet(new_version(f"{out_dir}/estimates"))
    invalid.write.parquet(new_version(f"{out_dir}/invalid"))
    return read_latest(spark, f"{out_dir}/estimates")


def request_price_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price estimate of every valid request from its 105 nearest clean listings."""
    return estimate_requests(spark, data_dir, output_dir(spark, "request_price_estimates"))


def align_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' stated asking prices beside their estimates."""
    typed = typed_requests(read_table(spark, data_dir, PRICE_REQUESTS), vocabulary(spark, data_dir))
    asks = typed.filter(price_in_range(F.col("price"))).select("request_id", F.col("price").alias("actual"))
    est = estimate_requests(spark, data_dir)
    return asks.join(est, "request_id").select("request_id", "actual", "predicted")


def request_price_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of every valid request by vote of its 50 nearest clean listings."""
    nb, _ = request_neighbors(spark, data_dir, k=CLASSIFICATION_K, with_band=True)
    return predict.classify_vote(nb, "band").select(F.col("query_id").alias("request_id"),
                                                    F.col("predicted").alias("band"))


def request_price_estimates_weighted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request priced with plain and with correlation-weighted distances.

    Both estimates are rank-weighted means over the 105 nearest clean
    listings.  The weighted one multiplies each feature's squared
    difference by ``|r|``, its correlation with price over all clean
    listings (0 when undefined), so features that track price count more.
    Returns ``request_id, predicted, predicted_weighted``.
    """
    prepared = prepare_listings(spark, data_dir)
    queries, _ = request_queries(spark, data_dir, prepared)
    queries = materialize(queries.drop("price"))
    weights = stats.collect_weights(stats.feature_correlations(prepared.scaled, FEATURES), FEATURES)
    plain = search_cells(prepared.index, queries, LISTING_SPACE, REGRESSION_K)
    weighted = search_cells(prepared.index, queries, LISTING_SPACE.with_weights(weights), REGRESSION_K)
    return (predict.regress_rank(plain, REGRESSION_K).select(F.col("query_id").alias("request_id"), "predicted")
            .join(predict.regress_rank(weighted, REGRESSION_K)
                  .select(F.col("query_id").alias("request_id"), F.col("predicted").alias("predicted_weighted")),
                  "request_id"))


def request_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 105 comparable clean listings behind each request's estimate, nearest first."""
    nb, _ = request_neighbors(spark, data_dir)
    return nb.select(F.col("query_id").alias("request_id"), "rank", "neighbor_id", "distance", "price")


# Dealer exports ---------------------------------------------------------------

def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def clean_exports(exports: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Typed export records cleaned with the feed's rules (``id`` is ``export_id``)."""
    finite = _finite
    price = F.col("price").cast("double")
    year = F.col("year").cast("double")
    odo = F.col("odometer").cast("double")
    typed = vocab.encode(exports.filter(finite(price) & finite(year) & finite(odo) & price_in_range(price)).select(
        F.col("export_id").alias("id"), price.alias("price"), year.alias("year"), "condition", "cylinders", "fuel",
        odo.alias("odometer"), "title_status", "transmission"))
    return typed.dropna(subset=list(CATEGORY_FIELDS)).withColumnRenamed("title_status", "title")


def filter_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer export records with an asking price strictly between 1000 and 200000."""
    exports = read_table(spark, data_dir, LISTING_EXPORTS)
    return exports.filter(price_in_range(F.col("price"))).select("export_id", "price")


def export_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned export listing records; written to ``out_dir/exports`` when given."""
    from nearfield.plans.common import vocabulary

    clean = clean_exports(read_table(spark, data_dir, LISTING_EXPORTS), vocabulary(spark, data_dir))
    if out_dir is None:
        return clean
    clean.write.parquet(new_version(f"{out_dir}/exports"))
    return read_latest(spark, f"{out_dir}/exports")


def export_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealer export records cleaned into listing records by the feed's rules."""
    return export_ingest(spark, data_dir, output_dir(spark, "export_ingest"))


def combined_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean feed listings and cleaned exports in one table with their ``source``."""
    from nearfield.plans.common import clean_feed, vocabulary

    vocab = vocabulary(spark, data_dir)
    feed = clean_feed(spark, data_dir, vocab).select(F.lit("feed").alias("source"), "*")
    exports = clean_exports(read_table(spark, data_dir, LISTING_EXPORTS), vocab)
    both = feed.unionByName(exports.select(F.lit("export").alias("source"), "*"))
    if out_dir is None:
        return both
    both.write.parquet(new_version(f"{out_dir}/combined"))
    return read_latest(spark, f"{out_dir}/combined")


def combined_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and export listings merged into one table with their source."""
    return combined_listings(spark, data_dir, output_dir(spark, "combined_listings"))


def export_price_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned export record appraised from its 105 nearest clean feed listings."""
    prepared = prepare_listings(spark, data_dir)
    exports = materialize(clean_exports(read_table(spark, data_dir, LISTING_EXPORTS), prepared.vocab))
    queries = scale_like(prepared, exports, "id")
    nb = search_cells(prepared.index, queries, LISTING_SPACE, REGRESSION_K)
    pred = predict.regress_rank(nb, REGRESSION_K).withColumnRenamed("query_id", "id")
    return (exports.select("id", F.col("price").alias("actual")).join(pred, "id")
            .select(F.col("id").alias("export_id"), "actual", "predicted"))

