"""Scaling bounds, bands and hold-out splits."""

from dataclasses import replace

from pyspark.sql import functions as F

from nearfield.operators.cleaning import Vocabulary
from nearfield.operators.features import Bounds, band_expr, bounds_frame, minmax_scale, observed_band_bounds
from nearfield.operators.split import held_out_expr, holdout_sample, without_training_twins
from nearfield.plans.common import prepare_from_clean, split_listings, split_repeatedly

VOCAB = Vocabulary({"condition": {"new": 0, "salvage": 5}, "cylinders": {"4": 0, "8": 2},
                    "fuel": {"gas": 0, "diesel": 1}, "title_status": {"clean": 0, "salvage": 2},
                    "transmission": {"automatic": 0, "manual": 1}})


def _listings(spark, years, odos=None):
    odos = odos or [1000.0] * len(years)
    rows = [(i, 5000.0, float(y), 5, 2, 1, float(o), 2, 1) for i, (y, o) in enumerate(zip(years, odos))]
    return spark.createDataFrame(rows, "id long, price double, year double, condition int, cylinders int, "
                                       "fuel int, odometer double, title int, transmission int")


def test_bounds_are_exact_and_order_free(spark):
    df = _listings(spark, [2000, 2010, 2005]).repartition(3)
    b = Bounds(**bounds_frame(df).first().asDict())
    assert (b.year_min, b.year_max, b.rows) == (2000.0, 2010.0, 3)
    scaled = {r["id"]: r for r in minmax_scale(df, b, VOCAB).collect()}
    assert [scaled[i]["year"] for i in range(3)] == [0.0, 1.0, 0.5]
    # Categories scale by their vocabulary's largest code, not by values present.
    assert scaled[0]["condition"] == 1.0 and scaled[0]["cylinders"] == 1.0 and scaled[0]["title"] == 1.0


def test_empty_range_scales_to_zero(spark):
    df = _listings(spark, [2005, 2005], [7.0, 7.0])
    b = Bounds(**bounds_frame(df).first().asDict())
    got = minmax_scale(df, b, VOCAB).collect()
    assert [r["year"] for r in got] == [0.0, 0.0] and [r["odometer"] for r in got] == [0.0, 0.0]


def test_bands(spark):
    df = spark.createDataFrame([(p,) for p in [1001.0, 20899.0, 20900.0, 199999.0]], "price double")
    assert [r[0] for r in df.select(band_expr(F.col("price"))).collect()] == [0, 0, 1, 9]
    parsed = spark.createDataFrame([(p,) for p in [1001.0, 20899.0, 20900.0, 199999.0, 3000000.0]], "price double")
    lo, hi = observed_band_bounds(parsed)
    assert (lo, hi) == (1000.0, 3000000.0)
    assert [r[0] for r in df.select(band_expr(F.col("price"), lo, hi)).collect()] == [0, 0, 0, 0]


def test_holdout_is_reproducible_and_partition_free(spark):
    df = spark.range(5000).withColumnRenamed("id", "id")
    a = {r["id"] for r in holdout_sample(df, 42, 100).filter("held_out").collect()}
    b = {r["id"] for r in holdout_sample(df.repartition(7), 42, 100).filter("held_out").collect()}
    c = {r["id"] for r in holdout_sample(df, 43, 100).filter("held_out").collect()}
    assert a == b and a != c and 50 < len(a) < 160


def test_holdout_rejects_too_few_rows(spark):
    import pytest

    with pytest.raises(ValueError):
        holdout_sample(spark.range(10), 42, 10)


def test_test_rows_drop_training_twins_only(spark):
    # Values 1, 1, 2, 2, 3 held out against training value 1 leave 2, 2, 3.
    rows = [(1, 1.0, True), (2, 1.0, True), (3, 2.0, True), (4, 2.0, True), (5, 3.0, True), (6, 1.0, False)]
    split = spark.createDataFrame(rows, "id long, v double, held_out boolean")
    assert sorted(r["v"] for r in without_training_twins(split, ["v"]).collect()) == [2.0, 2.0, 3.0]


def test_held_out_rows_follow_the_hash_exactly(spark):
    import hashlib

    def held(i: int, n_test: int, n_rows: int) -> bool:
        return int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16) * n_rows < n_test * 2 ** 32

    ids = spark.range(3000)
    for n_test, n_rows in ((0, 3000), (1, 3000), (100, 3000), (2999, 3000), (3000, 3000), (100, 10 ** 12)):
        got = {r["id"] for r in ids.filter(held_out_expr(F.col("id"), 7, n_test, n_rows)).collect()}
        assert got == {i for i in range(3000) if held(i, n_test, n_rows)}


def test_repeated_splits_equal_single_ones(spark):
    # Every third listing has a twin, and one has no id.
    listings = _listings(spark, [2000 + i % 20 for i in range(600)], [float(i - i % 3 // 2) for i in range(600)])
    listings = listings.withColumn("id", F.when(F.col("id") != 5, F.col("id")))
    prepared = prepare_from_clean(listings, VOCAB)
    seeds = [1, 2, 3]
    for seed, split in zip(seeds, split_repeatedly(prepared, seeds, 200)):
        single = split_listings(prepared, seed, 200)
        assert sorted(split.test.collect()) == sorted(single.test.collect()) and single.test.count() > 0
        assert split.training_rows() == single.training_rows()


def test_repeated_splits_read_the_listings_a_fixed_number_of_times(spark):
    listings = _listings(spark, [2000 + i % 20 for i in range(300)], [float(i) for i in range(300)])
    prepared = prepare_from_clean(listings, VOCAB)

    def read(seeds: list[int]) -> int:
        rows = spark.sparkContext.accumulator(0)

        def counted(batches):
            for batch in batches:
                rows.add(len(batch))
                yield batch

        scaled = prepared.scaled.mapInPandas(counted, prepared.scaled.schema)
        split_repeatedly(replace(prepared, scaled=scaled), seeds, 50)
        return rows.value

    assert read([1]) == read([1, 2, 3, 4])
