"""Feed health: how much of each feed is usable, and how reposted listings are priced.

Both operators take triaged lines (``nearfield.operators.cleaning.triage_lines``)
and are plain grouped aggregations, which Spark combines inside each map
task before the shuffle.  A feed or a listing ref that holds a large share
of all lines therefore sends one partial row per task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def feed_quality_daily(triaged: DataFrame) -> DataFrame:
    """Lines, rejected lines and rejected share per feed and UTC arrival day.

    ``triaged`` needs ``feed``, ``received_at`` and ``reason``.  A feed that
    starts sending junk, headers or cut lines shows up as a jump in its
    rejected share on that day.
    """
    rejected = F.col("reason").isNotNull().cast("long")
    return (triaged.groupBy("feed", utc_day(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(rejected).alias("rejected"))
            .withColumn("rejected_share", F.col("rejected") / F.col("lines")))


def listing_ref_prices(triaged: DataFrame) -> DataFrame:
    """One row per listing ref with its clean copies and how their asking price moved.

    ``triaged`` needs ``line_id``, ``received_at``, ``price``, ``reason``
    and ``listing_ref``.  Only clean lines count as copies, so every price
    is a valid asking price.  Copies are ordered by arrival, ties by
    ``line_id``.
    """
    copies = triaged.filter(F.col("reason").isNull() & F.col("listing_ref").isNotNull())
    arrival = F.struct("received_at", "line_id")
    return (copies.groupBy("listing_ref")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.min_by("price", arrival).alias("first_price"),
                 F.max_by("price", arrival).alias("last_price"),
                 F.min("price").alias("lowest_price")))


def repost_price_drops(triaged: DataFrame) -> DataFrame:
    """Listings posted more than once, with their first and last asking price.

    ``price_drop`` is first minus last price (negative when the price went
    up) and ``drop_share`` is that drop over the first price.
    """
    return (listing_ref_prices(triaged).filter(F.col("copies") >= 2)
            .withColumn("price_drop", F.col("first_price") - F.col("last_price"))
            .withColumn("drop_share", F.col("price_drop") / F.col("first_price")))


def match_exports(exports: DataFrame, ref_prices: DataFrame) -> DataFrame:
    """Every export record beside the feed's copies of its listing ref.

    ``exports`` needs ``export_id``, ``dealer_code``, ``listing_ref`` and a
    valid ``export_price`` (null when unusable); ``ref_prices`` comes from
    ``listing_ref_prices``.  Each export meets at most one summary row, so
    a ref with many lines or many exports never multiplies into pairs;
    exports whose ref matches no clean line keep ``feed_copies = 0``.
    ``price_gap`` is the export price minus the feed's latest price.
    """
    feed = ref_prices.select("listing_ref", F.col("copies").alias("feed_copies"),
                             F.col("last_received_at").alias("feed_last_received_at"),
                             F.col("first_price").alias("feed_first_price"),
                             F.col("last_price").alias("feed_last_price"),
                             F.col("lowest_price").alias("feed_lowest_price"))
    return (exports.select("export_id", "dealer_code", "listing_ref", "export_price")
            .join(feed, "listing_ref", "left")
            .select("export_id", "dealer_code", "listing_ref", "export_price",
                    F.coalesce(F.col("feed_copies"), F.lit(0)).alias("feed_copies"),
                    "feed_last_received_at", "feed_first_price", "feed_last_price", "feed_lowest_price",
                    (F.col("export_price") - F.col("feed_last_price")).alias("price_gap")))


# Posted time as the feed writes it (field 4), such as 2026-01-10T02:09:35-0500.
POSTED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
POSTED_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}"
MICROS_PER_HOUR = 3_600_000_000


def posted_time(field: Column) -> Column:
    """Timestamp of a posted-time field of exactly the feed's shape, else null."""
    shaped = (F.length(field) == 24) & field.rlike(POSTED_SHAPE)
    return F.when(shaped, F.try_to_timestamp(field, F.lit(POSTED_FORMAT)))


def arrival_lag_daily(split: DataFrame) -> DataFrame:
    """How late lines arrive after they were posted, per feed and UTC arrival day.

    ``split`` is the delimited scan with ``feed``, ``received_at``,
    ``fields`` and ``n_fields``.  Lines long enough to hold a record whose
    posted time parses count; ``late`` lines arrive more than a day after
    posting.  Late lines shift every job that follows arrival order.
    """
    posted = posted_time(F.when(F.col("n_fields") >= 15, F.get(F.col("fields"), 4)))
    lag = (F.unix_micros("received_at") - F.unix_micros("posted")) / F.lit(MICROS_PER_HOUR)
    timed = split.select("feed", "received_at", posted.alias("posted")).filter(F.col("posted").isNotNull())
    return (timed.groupBy("feed", utc_day(F.col("received_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(lag).alias("mean_lag_hours"),
                 F.max(lag).alias("max_lag_hours"), F.sum((lag > 24).cast("long")).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("lines")))
