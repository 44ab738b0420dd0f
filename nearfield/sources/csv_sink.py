"""CSV sink for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Folders that this process wrote: only those may be written again.
_written: set[str] = set()


def write_results_csv(df: DataFrame, headers: list[str], path: str) -> None:
    """Write ``df`` as a CSV folder at ``path`` with ``headers`` as its header row.

    Writing again replaces what this process wrote there before, so the folder
    always holds one copy.  A folder that holds anything else is left as it is,
    and the write fails.  When the number of headers differs from the number of
    columns nothing is written and ``ValueError`` is raised.
    """
    if len(headers) != len(df.columns):
        raise ValueError(f"{len(headers)} headers for {len(df.columns)} columns; nothing written")
    mode = "overwrite" if path in _written else "errorifexists"
    df.toDF(*headers).write.mode(mode).option("header", True).csv(path)
    _written.add(path)


def read_results_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_results_csv` with an explicit schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
