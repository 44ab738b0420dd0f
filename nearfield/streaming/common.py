"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearfield.sources.versions import new_version, read_latest


def batch_path(root: str, batch_id: int) -> str:
    """Folder for a micro-batch; a replayed batch gets a new version, which replaces the earlier one."""
    return new_version(f"{root}/batch_id={batch_id}")


def written_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at ``root``, or None when nothing was written there yet; other read errors surface."""
    try:
        return read_latest(spark, root)
    except FileNotFoundError:
        return None
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batch folders under ``root`` as one table, without the batch column.

    Returns an empty frame with ``schema`` when nothing was written yet.
    """
    table = written_table(spark, root)
    if table is not None:
        return table.drop("batch_id")
    if schema is None:
        raise FileNotFoundError(f"no batches under {root}")
    return spark.createDataFrame([], schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
