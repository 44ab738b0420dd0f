"""Streaming appraisal of feed listings from the listings that came before.

Each micro-batch of feed lines is cleaned.  Its listings are priced from
their 105 nearest listings among those stored by earlier micro-batches,
scaled with the bounds of those earlier listings; then the batch's own
listings are added to the store.  The store is partitioned by batch id and
each batch reads only the partitions before its own, so a replayed batch
sees exactly the same history and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearfield.operators import predict
from nearfield.operators.cleaning import Vocabulary, clean_listings
from nearfield.operators.features import Bounds, bounds_frame, minmax_scale
from nearfield.operators.neighbors import knn_join
from nearfield.plans.common import LISTING_SPACE, REGRESSION_K
from nearfield.session import materialize
from nearfield.streaming.common import batch_path, read_batches, written_table

ESTIMATE_SCHEMA = ("id bigint, feed string, received_at timestamp, actual double, predicted double, "
                   "earlier_listings bigint")
STORE_SCHEMA = ("id bigint, feed string, received_at timestamp, price double, year double, condition int, "
                "cylinders int, fuel int, odometer double, title int, transmission int, batch_id int")


def start_feed_estimates(spark: SparkSession, source: str, vocab: Vocabulary, out_dir: str, checkpoint: str,
                         k: int = REGRESSION_K, available_now: bool = True,
                         max_files_per_trigger: int | None = 1) -> StreamingQuery:
    """Start appraising the feed files at ``source`` as they land."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    store_root = f"{out_dir}/store"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(clean_listings(batch, vocab, keep=("feed", "received_at")))
        earlier = written_table(spark, store_root)
        if earlier is not None:
            earlier = materialize(earlier.filter(F.col("batch_id") < batch_id).drop("batch_id"))
            bounds = Bounds(**bounds_frame(earlier).first().asDict())
        if earlier is not None and bounds.rows > 0:
            keep = ("id", "price")
            cands = minmax_scale(earlier, bounds, vocab, keep=keep)
            queries = minmax_scale(fresh, bounds, vocab, keep=keep)
            nb = knn_join(queries, cands, LISTING_SPACE, k, payload=("price",))
            pred = predict.regress_rank(nb, k).withColumnRenamed("query_id", "id")
            est = (fresh.select("id", "feed", "received_at", F.col("price").alias("actual")).join(pred, "id")
                   .withColumn("earlier_listings", F.lit(bounds.rows).cast("long")))
            est.write.parquet(batch_path(f"{out_dir}/estimates", batch_id))
        fresh.write.parquet(batch_path(store_root, batch_id))

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def estimates_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/estimates", ESTIMATE_SCHEMA)
