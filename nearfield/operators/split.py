"""Reproducible hold-out splits.

A row is held out when ``h * N < n_test * 2^32``, where ``h`` is the first
eight hex digits of ``md5('<seed>:<id>')`` read as an unsigned integer and
``N`` the number of rows.  The test set is then about ``n_test`` rows; the
hash makes the split independent of partitioning and row order.  The largest
``h`` held out is worked out once, exactly for any ``N``; rows only compare
their hex digits with it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.session import broadcast_if_small, materialize

TWO_POW_32 = 4294967296
# Largest held-out side broadcast when looking for training twins.
MAX_BROADCAST_HELD_OUT = 2_000_000


def split_hash(id_col: Column, seed: int) -> Column:
    """First eight hex digits of ``md5('<seed>:<id>')``."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string"))), 1, 8)


def held_out_expr(id_col: Column, seed: int, n_test: int, n_rows: int) -> Column:
    """True when the row with ``id_col`` is held out of ``n_rows`` rows."""
    bound = -(-n_test * TWO_POW_32 // max(n_rows, 1))
    # Hex digits of the same number of places sort by value, and "g" comes after them all.
    return split_hash(id_col, seed) < F.lit(f"{bound:08x}" if bound < TWO_POW_32 else "g")


def check_split_size(n_rows: int, n_test: int) -> None:
    if n_rows <= n_test:
        raise ValueError(f"cannot hold out about {n_test} of only {n_rows} rows")


def holdout_sample(df: DataFrame, seed: int, n_test: int, n_rows: int | None = None,
                   id_col: str = "id") -> DataFrame:
    """``df`` with a boolean ``held_out`` column.

    ``n_rows`` is the row count of ``df``; it is counted when not given.
    Fails when there are not more rows than ``n_test``.
    """
    n = df.count() if n_rows is None else n_rows
    check_split_size(n, n_test)
    return df.withColumn("held_out", held_out_expr(F.col(id_col), seed, n_test, n))


def training_twins(split: DataFrame, value_cols: list[str], held_rows: int | None = None) -> DataFrame:
    """Distinct held-out values that also occur among the training rows.

    The held-out side is small (about ``n_test`` rows); after a size check
    it is broadcast, so the training side is scanned once without a
    shuffle.  ``held_rows`` is the held-out row count when already known.
    """
    held_values = split.filter("held_out").select(*value_cols).distinct()
    train_values = split.filter(~F.col("held_out")).select(*value_cols)
    n = split.filter("held_out").count() if held_rows is None else held_rows
    held_side = F.broadcast(held_values) if n <= MAX_BROADCAST_HELD_OUT else held_values
    return train_values.join(held_side, value_cols, "left_semi").distinct()


def without_training_twins(split: DataFrame, value_cols: list[str]) -> DataFrame:
    """Held-out rows whose full value equals no training row's value.

    Twins are at most as many as the held-out rows, so one count bounds
    both broadcast sides.
    """
    held = split.filter("held_out")
    n = held.count()
    twins = training_twins(split, value_cols, n)
    twins = F.broadcast(twins) if n <= MAX_BROADCAST_HELD_OUT else twins
    return held.join(twins, value_cols, "left_anti")


def rows_like(table: DataFrame, wanted: Column, value_cols: list[str]) -> DataFrame:
    """The ``wanted`` rows of ``table`` and all rows equal to one of them in ``value_cols``."""
    values = table.filter(wanted).select(*[F.col(c).alias(f"wanted_{c}") for c in value_cols]).distinct()
    values = broadcast_if_small(materialize(values), MAX_BROADCAST_HELD_OUT)
    alike = reduce(and_, [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in value_cols])
    return table.join(values, alike, "left_semi")


def training_rows(split: DataFrame) -> DataFrame:
    return split.filter(~F.col("held_out"))
