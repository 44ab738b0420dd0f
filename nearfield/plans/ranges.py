"""Price ranges for requests, as wide as held-out listings show that they have to be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators.neighbors import search_cells
from nearfield.plans.common import LISTING_SPACE, REGRESSION_K, REGRESSION_TEST_ROWS, PreparedListings, prepare_listings, split_listings
from nearfield.plans.regression import RegressionRun, neighbors
from nearfield.plans.requests import request_queries
from nearfield.session import output_dir
from nearfield.sources.versions import new_version

COVERAGE = 0.9


def choose_cut(nb: DataFrame, asked: DataFrame, coverage: float = COVERAGE) -> tuple[int, float | None]:
    """The largest cut whose ranges hold their own listing's price in ``coverage`` of all cases, and the share they hold.

    ``nb`` lists neighbours with their ``price``, ``asked`` has the ``id`` and
    ``price`` of each test row.  With cut ``c``, a price is inside if at least
    ``c`` neighbours ask no more and at least ``c`` ask no less.  A cut of 1 is
    taken where none holds enough.
    """
    own = asked.select(F.col("id").alias("query_id"), F.col("price").alias("own"))
    inside = (nb.join(own, "query_id").groupBy("query_id")
              .agg(F.least(F.count_if(F.col("price") <= F.col("own")), F.count_if(F.col("price") >= F.col("own"))).alias("widest"),
                   F.count(F.lit(1)).alias("n")))
    # No more rows than a test row has neighbours.
    rows = inside.groupBy("widest").agg(F.count(F.lit(1)).alias("rows"), F.max("n").alias("n")).collect()
    total = sum(r["rows"] for r in rows)
    if not total:
        return 1, None
    held = {c: sum(r["rows"] for r in rows if r["widest"] >= c) / total for c in range(1, (max(r["n"] for r in rows) + 1) // 2 + 1)}
    cut = max((c for c, share in held.items() if share >= coverage), default=1)
    return cut, held[cut]


def price_ranges(nb: DataFrame, cut: int) -> DataFrame:
    """``query_id, price_low, price_high``: the ``cut``-th lowest and highest price of each query's neighbours."""
    prices = nb.groupBy("query_id").agg(F.sort_array(F.collect_list("price")).alias("prices"))
    return prices.select("query_id", F.element_at("prices", cut).alias("price_low"), F.element_at("prices", -cut).alias("price_high"))


def request_price_ranges(spark: SparkSession, data_dir: str, prepared: PreparedListings, out_dir: str) -> DataFrame:
    """A price range for every valid request; the cut and the share it holds are written to ``out_dir/cut``."""
    cut, share = 1, None
    if prepared.rows > REGRESSION_TEST_ROWS:
        run = RegressionRun(prepared, split_listings(prepared))
        cut, share = choose_cut(neighbors(run, REGRESSION_K), run.test)
    spark.createDataFrame([(cut, share)], "cut int, share_inside double").write.parquet(new_version(f"{out_dir}/cut"))
    queries, _ = request_queries(spark, data_dir, prepared)
    found = price_ranges(search_cells(prepared.index, queries, LISTING_SPACE, REGRESSION_K), cut)
    return found.select(F.col("query_id").alias("request_id"), "price_low", "price_high")


def request_price_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price ranges that hold nine asking prices in ten."""
    return request_price_ranges(spark, data_dir, prepare_listings(spark, data_dir), output_dir(spark, "request_price_ranges"))
