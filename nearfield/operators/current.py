"""One up-to-date record per vehicle listing, and what such records tell about prices.

Reposts of a listing share its listing ref.  Copies are folded with one
grouped aggregation that Spark combines inside each task first, so a ref with
very many copies sends one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfield.operators.cleaning import (LISTING_COLUMNS, Vocabulary, as_listing, drop_invalid, filter_outliers,
                                          project_positions, typed_fields)
from nearfield.sources.feed import scan_delimited

REF_POSITION = 0
MAKE_POSITION = 7
# Fields that appraisals ignore; each word of the description is a detail of its own.
DETAIL_POSITIONS = {"region": 2, "make": 7, "model": 8, "drive": 16, "color": 17}
DESCRIPTION_POSITION = 18
RECORD_COLUMNS = ("feed", "received_at", *LISTING_COLUMNS[1:])


def identified_listings(lines: DataFrame, vocab: Vocabulary, with_make: bool = False) -> DataFrame:
    """Clean listing records with ``feed``, ``received_at`` and ``listing_ref`` (and ``make``), as the line has them."""
    named = {"listing_ref": REF_POSITION} | ({"make": MAKE_POSITION} if with_make else {})
    split = scan_delimited(lines, keep=("line_id", "feed", "received_at"))
    split = split.select("*", *[F.get("fields", pos).alias(name) for name, pos in named.items()])
    kept = ("feed", "received_at", *named)
    carried = ("line_id", *kept)
    typed = typed_fields(project_positions(split, keep=carried), vocab, keep=carried)
    return as_listing(filter_outliers(drop_invalid(typed)), keep=kept)


def _alone() -> Column:
    """The id of a record with an empty ref, which is nobody's copy."""
    return F.when(F.col("listing_ref") == "", F.col("id")).alias("own")


def last_changes(changes: DataFrame) -> DataFrame:
    """The last of several results of :func:`fold_copies` for each listing: that with the most copies."""
    others = [c for c in changes.columns if c != "copies"]
    last = changes.groupBy("listing_ref", _alone()).agg(F.max(F.struct("copies", *others)).alias("last"))
    return last.select(*[f"last.{c}" for c in changes.columns])


def fold_copies(listings: DataFrame) -> DataFrame:
    """The latest copy of every listing, with ``copies``, the number of its copies.

    The latest copy is that with the greatest ``received_at``, then the greatest
    ``id``.  A record with an empty ref is a listing of its own.  Works on a
    stream of listings as well.
    """
    values = [c for c in listings.columns if c not in ("received_at", "id", "listing_ref")]
    folded = (listings.groupBy("listing_ref", _alone())
              .agg(F.max(F.struct("received_at", "id", *values)).alias("latest"), F.count(F.lit(1)).alias("copies")))
    extra = [c for c in values if c not in RECORD_COLUMNS]
    return folded.select("latest.id", "listing_ref", *[f"latest.{c}" for c in (*RECORD_COLUMNS, *extra)], "copies")


def price_guide(current: DataFrame) -> DataFrame:
    """Count and price quartiles of current listings per make and model year.

    Makes are compared trimmed and in lower case; listings without one are
    left out.  Quartiles are exact, linear between neighbouring prices.  Their
    buffers hold one count per distinct price, not one entry per listing.
    """
    named = current.withColumn("make", F.lower(F.trim("make"))).filter("make <> ''")
    quartiles = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    guide = named.groupBy("make", "year").agg(F.count(F.lit(1)).alias("listings"), quartiles.alias("q"))
    return guide.select("make", "year", "listings", *[F.col("q")[i].alias(f"price_{name}")
                                                      for i, name in enumerate(("low", "median", "high"))])


def best_discounts(appraised: DataFrame, per_feed: int) -> DataFrame:
    """The ``per_feed`` listings of each feed that ask furthest below their ``appraisal``, with ``rank`` and ``discount``.

    Only listings that ask less than their appraisal qualify; ties go to the smaller ``id``.
    """
    discounted = (appraised.withColumn("discount", (F.col("appraisal") - F.col("price")) / F.col("appraisal"))
                  .filter("discount > 0"))
    order = Window.partitionBy("feed").orderBy(F.desc("discount"), "id")
    return discounted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_feed)


def detail_ratios(appraised: DataFrame) -> DataFrame:
    """``detail, value, listings, price_ratio`` of every detail in appraised feed lines.

    ``price_ratio`` is the sum of asking prices over the sum of appraisals.
    Values are compared in lower case; a word counts once per listing.
    """
    split = scan_delimited(appraised, keep=("price", "appraisal"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.get("fields", DESCRIPTION_POSITION)), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    fields = [F.struct(F.lit(name).alias("detail"), F.trim(F.lower(F.get("fields", at))).alias("value"))
              for name, at in DETAIL_POSITIONS.items()]
    said = F.concat(F.array(*fields), F.coalesce(
        F.transform(words, lambda w: F.struct(F.lit("word").alias("detail"), w.alias("value"))), F.array()))
    return (split.select("price", "appraisal", F.inline(said)).filter("value <> ''").groupBy("detail", "value")
            .agg(F.count(F.lit(1)).alias("listings"), (F.sum("price") / F.sum("appraisal")).alias("price_ratio")))
