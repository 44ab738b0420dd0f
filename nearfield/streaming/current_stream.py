"""A stored table of current listings that follows the feed as it streams in.

The latest copy of every listing is kept in the stream's state.  Each
micro-batch writes the listings that it changed, and readers take the last
change of each.  After a stop the stream goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearfield.operators.cleaning import Vocabulary
from nearfield.operators.current import fold_copies, identified_listings, last_changes
from nearfield.plans.common import vocabulary
from nearfield.session import output_dir
from nearfield.sources.tables import LISTING_LINES, stream_path
from nearfield.streaming.common import batch_path, run_to_end, written_table


def start_current_listings(spark: SparkSession, source: str, vocab: Vocabulary, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Fold the feed files at ``source`` that ``checkpoint`` has not seen yet into ``out_dir``."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.parquet(batch_path(out_dir, batch_id))

    return (fold_copies(identified_listings(reader.parquet(source), vocab)).writeStream.outputMode("update")
            .foreachBatch(write_changes).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_listings(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One record per listing from the changes stored in ``out_dir``; None before the first."""
    changes = written_table(spark, out_dir)
    return None if changes is None else last_changes(changes.drop("batch_id"))


def current_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed streamed to its end; one up-to-date record per vehicle listing."""
    out = output_dir(spark, "current_listings")
    run_to_end(start_current_listings(spark, stream_path(data_dir, LISTING_LINES), vocabulary(spark, data_dir),
                                      f"{out}/changes", f"{out}/progress"))
    return current_listings(spark, f"{out}/changes")
