"""Readers for the Parquet tables a data folder holds.

Each table is one Parquet file or folder named ``<table>.parquet`` inside a
data folder.  Readers return lazy DataFrames, so Catalyst prunes columns and
pushes filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LISTING_LINES = "listing_lines"
LISTING_EXPORTS = "listing_exports"
PRICE_REQUESTS = "price_requests"
CATEGORY_CODES = "category_codes"
ORDERS = "orders"
EMBEDDINGS = "embeddings"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of table ``name``, read from its Parquet footer."""
    return read_table(spark, data_dir, name).schema


def stream_path(data_dir: str, name: str) -> str:
    """Path pattern for streaming the files of table ``name``.

    A file stream needs a folder or a glob; the one-character class makes a
    glob that matches the table whether it is a single file or a folder.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
