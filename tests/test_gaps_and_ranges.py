"""Partial records, price ranges and overlooked details against their reference SQL."""

import pytest

from compare import assert_same
from nearfield.plans import current, gaps, gaps_sql, ranges

JOBS = [
    (gaps.filled_listings_job, gaps_sql.FILLED_LISTINGS_SQL),
    (gaps.partial_request_estimates_job, gaps_sql.PARTIAL_REQUEST_ESTIMATES_SQL),
    (ranges.request_price_ranges_job, gaps_sql.REQUEST_PRICE_RANGES_SQL),
    (current.overlooked_details_job, gaps_sql.OVERLOOKED_DETAILS_SQL),
]


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_jobs(spark, sf001, case):
    job, sql = case
    assert assert_same(job(spark, sf001), sql, sf001) > 20


def test_cut_holds_nine_in_ten(spark):
    nb = spark.createDataFrame([(q, float(p)) for q in range(10) for p in range(1, 8)], "query_id long, price double")
    asked = spark.createDataFrame([(q, 4.0 if q < 8 else 2.0 if q == 8 else 9.0) for q in range(10)], "id long, price double")
    assert ranges.choose_cut(nb, asked) == (2, 0.9)
    assert set(map(tuple, ranges.price_ranges(nb, 2).select("price_low", "price_high").collect())) == {(2.0, 6.0)}
    assert ranges.choose_cut(nb.limit(0), asked) == (1, None)
