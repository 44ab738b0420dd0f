"""Feed ingestion jobs: raw listing lines to typed records and a quarantine.

Every job reads ``listing_lines`` (and the ``category_codes`` vocabulary)
from a data folder.  Cleaning is narrow, so each of these jobs is a single
scan-and-project stage apart from the final aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import cleaning
from nearfield.operators.cleaning import (LISTING_COLUMNS, drop_invalid, encode_ordinal, parse_numeric,
                                          project_positions, triage_lines, typed_fields)
from nearfield.plans.common import clean_feed, feed_lines, vocabulary
from nearfield.session import output_dir
from nearfield.sources.feed import scan_delimited
from nearfield.sources.versions import new_version, read_latest


def scan_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line split into its fields, honouring double quotes."""
    return scan_delimited(feed_lines(spark, data_dir))


def _projected(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_positions(scan_delimited(feed_lines(spark, data_dir)))


def project_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight listing fields, as raw strings, of lines with at least 15 fields."""
    return _projected(spark, data_dir)


def parse_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, year and odometer of every usable line as finite doubles or null."""
    return parse_numeric(_projected(spark, data_dir))


def encode_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary codes of the five category fields of every usable line."""
    return encode_ordinal(_projected(spark, data_dir), vocabulary(spark, data_dir))


def drop_invalid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines whose eight values all parse or encode (no price range rule)."""
    typed = typed_fields(_projected(spark, data_dir), vocabulary(spark, data_dir))
    return drop_invalid(typed)


def clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clean listing records of the feed."""
    return clean_feed(spark, data_dir)


def clean_listings_plain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings read with a plain comma split that ignores quotes."""
    return clean_feed(spark, data_dir, quoted=False)


def reject_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines counted per feed and first failing check."""
    t = triage_lines(feed_lines(spark, data_dir), vocabulary(spark, data_dir), keep=("feed",))
    return (t.filter(F.col("reason").isNotNull())
            .groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("lines")))


def column_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings per feed with their mean asking price."""
    clean = clean_feed(spark, data_dir, keep=("feed",))
    return clean.groupBy("feed").agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"))


LISTING_TABLE_COLUMNS = ("id", "feed", "received_at", *LISTING_COLUMNS[1:])
QUARANTINE_COLUMNS = ("line_id", "feed", "received_at", "line", "reason")


def triage_feed(lines: DataFrame, vocab: cleaning.Vocabulary) -> DataFrame:
    """Every line with its typed values, raw text and reject reason."""
    return triage_lines(lines, vocab, keep=("feed", "received_at", "line"))


def listing_rows(triaged: DataFrame) -> DataFrame:
    return (triaged.filter(F.col("reason").isNull())
            .select(F.col("line_id").alias("id"), "feed", "received_at", "price", "year", "condition",
                    "cylinders", "fuel", "odometer", F.col("title_status").alias("title"), "transmission"))


def quarantine_rows(triaged: DataFrame) -> DataFrame:
    return triaged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_listings(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed listing table and the quarantine under ``out_dir``.

    Both outputs are complementary filters of one deterministic triage of
    each line (null reason or not), so every line lands in exactly one of
    them.  Scanning the feed twice is cheaper than writing a staged copy of
    every raw line.  Returns the two tables read back from ``out_dir``.
    """
    triaged = triage_feed(feed_lines(spark, data_dir), vocabulary(spark, data_dir))
    listing_rows(triaged).write.parquet(new_version(f"{out_dir}/listings"))
    quarantine_rows(triaged).write.parquet(new_version(f"{out_dir}/quarantine"))
    return read_latest(spark, f"{out_dir}/listings"), read_latest(spark, f"{out_dir}/quarantine")


def listing_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listing table of the feed; rejected lines go to a quarantine table."""
    listings, _ = ingest_listings(spark, data_dir, output_dir(spark, "listing_ingest"))
    return listings
