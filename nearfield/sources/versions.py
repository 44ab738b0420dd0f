"""Written tables that a new run replaces without deleting anything.

Each write goes to a ``version=<time>`` folder of its own, and readers take
the latest one.  A folder may hold several tables, such as one per
micro-batch; each then has its own versions.
"""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def new_version(path: str) -> str:
    """Folder for a new version of the table at ``path``."""
    return f"{path}/version={time.time_ns()}"


def read_latest(spark: SparkSession, path: str, file_format: str = "parquet", schema: str | None = None,
                **options) -> DataFrame:
    """The latest version of every table below ``path``, as one table."""
    newest: dict[str, int] = {}
    for file in spark.read.text(path).inputFiles():
        table, found, rest = unquote(file).rpartition("/version=")
        if found:
            newest[table] = max(newest.get(table, 0), int(rest.split("/")[0]))
    if not newest:
        raise FileNotFoundError(f"no finished version of a table at {path}")
    reader = spark.read.format(file_format).options(basePath=path, **options)
    if schema:
        reader = reader.schema(schema)
    return reader.load([f"{table}/version={version}" for table, version in newest.items()]).drop("version")
