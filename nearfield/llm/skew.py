"""Joins in which a few keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is hot, so there are at most a thousand.
HOT_SHARE = 1 / 1000


SALTS = 64


def join_salted(rows: DataFrame, table: DataFrame, key: str, spread: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each ``key`` once and says in ``count`` how many rows hold it.

    Rows of hot keys are dealt over ``SALTS`` tasks by their column ``spread``,
    and meet a copy of the key's row there.  ``rows`` is read once, and
    ``table``, which should be stored, three times.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    hot = [r[0] for r in table.filter((F.col(count) > total * HOT_SHARE) & (F.col(count) > SALTS))
           .select(F.xxhash64(key)).collect()]
    if not hot:
        return rows.join(table, key)
    # Another key with the hash of a hot one is dealt like it on both sides.
    is_hot = F.xxhash64(key).isin(hot)
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salt = F.when(is_hot, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")).otherwise(0)
    return rows.withColumn("__salt", salt).join(table.withColumn("__salt", F.explode(salts)), [key, "__salt"]).drop("__salt")


def join_hot_keys(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has each ``key`` once.

    Rows of hot keys stay where they are and meet a broadcast of those few rows
    of ``table``; all others are joined as usual.  ``rows`` is read twice, so
    it should be stored or cheap.
    """
    counts = rows.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot = [r[0] for r in counts.filter((F.col("count") > total * HOT_SHARE) & (F.col("count") > 1) & F.col(key).isNotNull())
           .select(key).collect()]
    if not hot:
        return rows.join(table, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return (rows.filter(is_hot).join(F.broadcast(table.filter(is_hot)), key, how)
            .unionByName(rows.filter(~is_hot).join(table.filter(~is_hot), key, how)))
