"""Sharding: documents in a few shards of nearly equal bytes, by sampled splitters.

A sample of keys, drawn in proportion to text size, gives splitters at its
quantiles.  They cut the key range into many small ranges of about equal bytes.
The bytes of each range are then measured over all documents, ranges that are
too full are subdivided, and runs of ranges become shards.

The key is the hash of the text, so equal texts share a shard unless their
range had to be subdivided.

Nulls and odd rows: a null text has no bytes; each document counts one byte
more than its text, so that empty texts are spread too.  Repeated rows are rows
like any other.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfield.llm.texts import LOWEST_ID, whole_text
from nearfield.session import materialize
from nearfield.sources.tables import read_table

SHARDS = 8
RANGES_PER_SHARD = 256
SAMPLE_PER_RANGE = 8


def key_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """``range_id, prefix, low, high`` (both ends included), one row for each first byte of the key.

    Draws ``SAMPLE_PER_RANGE`` keys a range without replacement, each with a
    chance that grows with its row's ``size``.
    """
    uniform = (F.shiftrightunsigned("tie", 11) + F.lit(1)) / F.lit(2.0 ** 53)
    sample = (rows.select("key", (-F.log(uniform) / F.col("size")).alias("draw"))
              .orderBy("draw", "key").limit(ranges * SAMPLE_PER_RANGE))
    by_key = Window.orderBy("key")
    splitters = (sample.withColumn("n", F.row_number().over(by_key))
                 .filter(F.col("n") % SAMPLE_PER_RANGE == 0).select(F.col("key").alias("low")).distinct())
    first = rows.sparkSession.range(1).select(F.lit(LOWEST_ID).alias("low"))
    by_low = Window.orderBy("low")
    return (splitters.union(first).distinct()
            .select(F.row_number().over(by_low).alias("range_id"), "low",
                    (F.coalesce(F.lead("low").over(by_low) - 1, F.lit(2 ** 63 - 1))).alias("high"))
            .withColumn("prefix", F.explode(F.sequence(F.shiftright("low", 56), F.shiftright("high", 56)))))


def shard_documents(docs: DataFrame, shards: int = SHARDS, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots count from 0 in each shard."""
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(whole_text()) + 1).cast("long").alias("size"), F.crc32(whole_text()).alias("text_crc32"),
        F.xxhash64(whole_text()).alias("key"), F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("tie")))
    ranges = key_ranges(rows, shards * ranges_per_shard)
    # At most one row for each splitter and each first byte of the key.
    ranged = (rows.withColumn("prefix", F.shiftright("key", 56)).join(F.broadcast(ranges), "prefix")
              .filter("key between low and high").drop("prefix", "low", "high"))
    total = rows.agg(F.sum("size").alias("total"))
    fair = F.col("total") / (shards * ranges_per_shard)
    parts = (ranged.groupBy("range_id").agg(F.sum("size").alias("bytes")).crossJoin(F.broadcast(total))
             .select("range_id", F.greatest(F.lit(1), F.ceil(F.col("bytes") / fair)).alias("parts")))
    placed = (ranged.join(F.broadcast(parts), "range_id")
              .withColumn("part", F.when(F.col("parts") > 2, F.pmod("tie", "parts")).otherwise(0)).drop("parts"))
    before = Window.orderBy("range_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range_id", "part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    cells = (placed.groupBy("range_id", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.sum("bytes").over(everything)))
                         .cast("int")))
    in_shard = Window.partitionBy("shard").orderBy("range_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("range_id", "part", "shard", F.coalesce(F.sum("n").over(in_shard), F.lit(0)).alias("skip"))
    in_cell = Window.partitionBy("range_id", "part").orderBy("key", "tie")
    return (placed.withColumn("place", F.row_number().over(in_cell) - 1).join(F.broadcast(cells), ["range_id", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("skip")).cast("long").alias("slot")))


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight with nearly equal bytes, and its place there."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
