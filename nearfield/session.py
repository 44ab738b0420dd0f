"""Helpers that depend on the running SparkSession.

Materialisation follows one rule: when the cluster names a shared
checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``), lineage is cut with a reliable
``checkpoint()`` so that a lost executor never forces a recomputation from
the raw feed.  Without such a folder the frame is persisted to memory and
disk, which keeps results correct (Spark recomputes lost blocks from
lineage) but does not cut the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


RUNS_AT_ONCE = 4


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Shared checkpoint folder configured for this session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a frame that reads the stored result.

    Uses a reliable checkpoint in the shared checkpoint folder when one is
    configured, otherwise ``persist(MEMORY_AND_DISK)`` followed by a count.
    A checkpointed frame also hides its size from the planner, so Spark does
    not choose on its own to broadcast a large intermediate result; every
    broadcast in this package is an explicit, size-checked hint.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is not None:
        return df.checkpoint(eager=True)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored


def small_enough(df: DataFrame, max_rows: int) -> tuple[bool, int]:
    """Count ``df`` and report whether it has at most ``max_rows`` rows.

    Used before every explicit broadcast so that the broadcast side has a
    checked size; callers fall back to a shuffle join beyond the limit.
    """
    n = df.count()
    return n <= max_rows, n


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint on ``df`` when its checked row count is within ``max_rows``."""
    ok, _ = small_enough(df, max_rows)
    return F.broadcast(df) if ok else df


def run_together(runs: list[Callable[[], list]]) -> list:
    """Joined results of several small runs, a few at a time: each is too small to fill the cluster alone."""
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        return [row for rows in pool.map(lambda run: run(), runs) for row in rows]


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder for results of this application: the same in every call, and new in the next application."""
    return output_dir(spark, f"{name}/{spark.sparkContext.applicationId}", fresh=False)


def output_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for a job's written tables.

    It lies under the shared checkpoint folder when one is configured,
    otherwise under the SQL warehouse folder.  It is new in every call unless
    ``fresh`` is false: a job that resumes or replaces earlier results finds
    them there.
    """
    import uuid

    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base.rstrip('/')}/nearfield-output/{name}" + (f"-{uuid.uuid4().hex[:12]}" if fresh else "")
