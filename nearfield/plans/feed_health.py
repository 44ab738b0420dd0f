"""Feed health jobs: daily rejected share per feed, price drops of reposted
listings, and dealer exports beside the feed's copies of the same listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators.cleaning import price_in_range, triage_lines
from nearfield.operators.feed_health import (arrival_lag_daily, feed_quality_daily, listing_ref_prices, match_exports,
                                             repost_price_drops)
from nearfield.plans.common import feed_lines, vocabulary
from nearfield.sources.feed import scan_delimited
from nearfield.sources.tables import read_table


def feed_quality_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, day, lines, rejected, rejected_share`` over the whole feed."""
    triaged = triage_lines(feed_lines(spark, data_dir), vocabulary(spark, data_dir),
                           keep=("feed", "received_at"))
    return feed_quality_daily(triaged)


def repost_price_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing ref with two or more clean copies, and how its asking price moved."""
    return repost_price_drops(_ref_lines(spark, data_dir))


def _ref_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage_lines(feed_lines(spark, data_dir), vocabulary(spark, data_dir),
                        keep=("received_at",), with_ref=True)


def export_listing_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dealer export with the feed's clean copies of its listing ref and the price gap.

    The export price counts only when it is a finite price inside the range
    the feed's clean listings use; otherwise it is null.
    """
    exports = read_table(spark, data_dir, "listing_exports")
    price = F.col("price").cast("double")
    exports = exports.withColumn("export_price", F.when(price_in_range(price), price))
    return match_exports(exports, listing_ref_prices(_ref_lines(spark, data_dir)))


def feed_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, day, lines, mean_lag_hours, max_lag_hours, late, late_share`` over the whole feed."""
    return arrival_lag_daily(scan_delimited(feed_lines(spark, data_dir), keep=("line_id", "feed", "received_at")))
