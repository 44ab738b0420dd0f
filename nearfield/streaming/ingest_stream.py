"""Streaming feed ingestion with a quarantine.

Lines are read from a folder of Parquet feed files as they land; late lines
are accepted whenever they arrive (no watermark, no cut-off).  Each
micro-batch is triaged once: clean listings are appended to the listing
table, rejected lines with their reason to the quarantine.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearfield.operators.cleaning import Vocabulary
from nearfield.plans.common import vocabulary
from nearfield.plans.ingest import listing_rows, quarantine_rows, triage_feed
from nearfield.session import output_dir
from nearfield.sources.tables import LISTING_LINES, stream_path, table_path
from nearfield.streaming.common import batch_path, read_batches, run_to_end

LISTING_SCHEMA = ("id bigint, feed string, received_at timestamp, price double, year double, condition int, "
                  "cylinders int, fuel int, odometer double, title int, transmission int")
QUARANTINE_SCHEMA = "line_id bigint, feed string, received_at timestamp, line string, reason string"


def start_listing_ingest(spark: SparkSession, source: str, vocab: Vocabulary, out_dir: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingestion stream from the feed files at ``source``.

    Writes ``out_dir/listings`` and ``out_dir/quarantine``; progress is kept
    in ``checkpoint`` so a restarted stream resumes where it stopped.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        triaged = triage_feed(batch, vocab).persist(StorageLevel.MEMORY_AND_DISK)
        listing_rows(triaged).write.parquet(batch_path(f"{out_dir}/listings", batch_id))
        quarantine_rows(triaged).write.parquet(batch_path(f"{out_dir}/quarantine", batch_id))
        triaged.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def listing_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/listings", LISTING_SCHEMA)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def listing_ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed ingested as a stream to its end; returns the listing table."""
    out = output_dir(spark, "listing_ingest_stream")
    query = start_listing_ingest(spark, stream_path(data_dir, LISTING_LINES), vocabulary(spark, data_dir),
                                 out, f"{out}/_checkpoint")
    run_to_end(query)
    return listing_table(spark, out)
