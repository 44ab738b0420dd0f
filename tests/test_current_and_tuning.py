"""Current listings over many micro-batches and restarts, and the trained price model."""

import os

import pytest
from pyspark.sql import functions as F

from nearfield.operators.current import fold_copies, identified_listings, price_guide
from nearfield.plans import regression, tuning
from nearfield.plans.common import feed_lines, vocabulary
from nearfield.streaming.common import run_to_end
from nearfield.streaming.current_stream import current_listings, start_current_listings


def test_current_listings_follow_the_feed_over_restarts(spark, scratch, odd):
    vocab = vocabulary(spark, odd)
    lines = feed_lines(spark, odd)
    source, out, progress = (os.path.join(scratch, name) for name in ("feed", "runs", "progress"))
    assert current_listings(spark, out) is None
    for part in (0, 1):
        arriving = lines.filter(F.pmod(F.xxhash64("line_id"), F.lit(2)) == part)
        arriving.repartition(3).write.mode("append").parquet(source)
        run_to_end(start_current_listings(spark, source, vocab, out, progress, max_files_per_trigger=1))
    got = current_listings(spark, out)
    clean = identified_listings(lines, vocab)
    want = fold_copies(clean)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("copies")).first()[0] == clean.count()


def test_price_guide_quartiles(spark):
    prices = [("Kia ", 2000.0), (" kia", 1000.5), ("KIA", 5000.0), ("kia", 3000.0), ("  ", 7000.0), ("bmw", 9000.0)]
    current = spark.createDataFrame([(make, 2010.0, price) for make, price in prices],
                                    "make string, year double, price double")
    assert sorted(map(tuple, price_guide(current).collect())) == [
        ("bmw", 2010.0, 1, 9000.0, 9000.0, 9000.0), ("kia", 2010.0, 4, 1750.125, 2500.0, 3500.0)]


def test_saved_model_is_about_as_good_as_neighbours(spark, sf001):
    error = F.avg(F.abs(F.col("actual") - F.col("predicted")))
    priced = tuning.trained_price_model_job(spark, sf001)
    by_neighbours = regression.price_regression_job(spark, sf001)
    assert priced.select("id").exceptAll(by_neighbours.select("id")).count() == 0
    assert priced.count() == by_neighbours.count()
    assert priced.agg(error).first()[0] <= 1.1 * by_neighbours.agg(error).first()[0]


def test_model_of_few_rows(spark, scratch):
    rows = [(i, 5000.0 + i, *[i / 10] * 7) for i in range(10)]
    listings = spark.createDataFrame(rows, "id long, price double, year double, condition double, cylinders double, "
                                           "fuel double, odometer double, title double, transmission double")
    path = os.path.join(scratch, "model")
    tuning.train_price_model(listings, path)
    predicted = [r["predicted"] for r in tuning.model_prices(listings, path).collect()]
    assert len(predicted) == 10 and all(p == pytest.approx(5004.5, abs=5) for p in predicted)


def test_model_learns_from_alike_listings_once(spark):
    names = "id long, price double, year double, condition double, cylinders double, fuel double, odometer_range double, " \
            "title double, transmission double"
    rows = [(i, 1000.0 * (i % 7), float(i % 3), 0.5, 0.5, 1.0, float(i % 2), 0.0, 1.0) for i in range(4200)]
    alike = tuning.alike_listings(spark.createDataFrame(rows, names)).collect()
    assert len(alike) == 6
    assert all((r["price"], r["listings"]) == (3000.0, 700.0) for r in alike)
