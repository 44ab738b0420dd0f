"""Streaming price-request scoring against a fixed table of clean listings.

The clean listings are prepared once (cleaned, bounded, scaled and
stored).  Each micro-batch of requests is validated; valid requests are
scaled with the stored bounds and priced from their 105 nearest listings,
invalid request ids go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearfield.operators import predict
from nearfield.operators.neighbors import search_cells
from nearfield.plans.common import LISTING_SPACE, REGRESSION_K, PreparedListings, prepare_listings
from nearfield.plans.requests import scale_like, typed_requests
from nearfield.session import output_dir
from nearfield.sources.tables import PRICE_REQUESTS, stream_path, table_path
from nearfield.streaming.common import batch_path, read_batches, run_to_end

ESTIMATE_SCHEMA = "request_id bigint, predicted double"


def start_request_scoring(spark: SparkSession, source: str, prepared: PreparedListings, out_dir: str,
                          checkpoint: str, k: int = REGRESSION_K, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring the request files at ``source`` against ``prepared`` listings."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = typed_requests(batch, prepared.vocab)
        typed.filter(~F.col("valid")).select("request_id").write.parquet(
            batch_path(f"{out_dir}/invalid", batch_id))
        queries = scale_like(prepared, typed.filter("valid"), "request_id")
        nb = search_cells(prepared.index, queries, LISTING_SPACE, k)
        est = predict.regress_rank(nb, k).select(F.col("query_id").alias("request_id"), "predicted")
        est.write.parquet(batch_path(f"{out_dir}/estimates", batch_id))

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def estimates_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/estimates", ESTIMATE_SCHEMA)


def request_scoring_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored as a stream to its end; returns the estimates table."""
    prepared = prepare_listings(spark, data_dir)
    out = output_dir(spark, "request_scoring_stream")
    query = start_request_scoring(spark, stream_path(data_dir, PRICE_REQUESTS), prepared, out, f"{out}/_checkpoint")
    run_to_end(query)
    return estimates_table(spark, out)
