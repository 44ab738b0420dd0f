"""Exact kNN joins: hand-worked cases, strategy agreement and plan shape."""

from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearfield.operators import neighbors, predict
from nearfield.operators.neighbors import FeatureSpace, cell_index, knn_approx, knn_blocks, knn_join, search_cells

SPACE2 = FeatureSpace(("x", "y"))


def _points(spark, rows, cols=("x", "y")):
    schema = "id long, " + ", ".join(f"{c} double" for c in cols) + ", price double"
    return spark.createDataFrame(rows, schema)


TRAIN = [(1, 0.3, 0.4, 10000.0), (2, 0.0, 0.1, 20000.0), (3, 0.6, 0.8, 40000.0), (4, 0.4, 0.3, 30000.0)]


@pytest.mark.parametrize("k,mean,ranked", [(2, 15000.0, 16666.666667), (3, 20000.0, 18333.333333),
                                           (5, 25000.0, 22142.857143)])
def test_hand_worked_neighbours(spark, k, mean, ranked):
    q = _points(spark, [(100, 0.0, 0.0, 0.0)])
    c = _points(spark, TRAIN)
    nb = knn_join(q, c, SPACE2, k, payload=("price",), strategy="broadcast")
    order = [r["neighbor_id"] for r in nb.orderBy("rank").collect()]
    assert order == [2, 1, 4, 3][:k]
    assert predict.regress_mean(nb).first()["predicted"] == pytest.approx(mean)
    assert predict.regress_rank(nb, k).first()["predicted"] == pytest.approx(ranked, rel=1e-9)


def test_signed_weights_rank_nan_last(spark):
    q = _points(spark, [(100, 0.0, 0.0, 0.0)])
    c = _points(spark, TRAIN)
    nb = knn_join(q, c, SPACE2.with_weights((1.0, -1.0)), 4, payload=("price",))
    rows = nb.orderBy("rank").collect()
    assert rows[0]["neighbor_id"] == 4 and rows[0]["distance"] == pytest.approx(0.2645751, rel=1e-6)
    assert [r["neighbor_id"] for r in rows[1:]] == [1, 2, 3]
    assert all(np.isnan(r["distance"]) for r in rows[1:])


def _brute(qs, cs, k, w=None, exclude_self=False):
    out = {}
    w = np.ones(qs.shape[1] - 1) if w is None else np.asarray(w)
    for row in qs:
        diff = cs[:, 1:] - row[1:]
        d2 = np.zeros(len(cs))
        for j in range(diff.shape[1]):
            d2 = d2 + w[j] * (diff[:, j] * diff[:, j])
        order = sorted(range(len(cs)), key=lambda i: (d2[i], cs[i, 0]))
        ids = [int(cs[i, 0]) for i in order if not (exclude_self and cs[i, 0] == row[0])]
        out[int(row[0])] = ids[:k]
    return out


LISTING_LIKE = FeatureSpace(("year", "cond", "fuel", "odo"), discrete=("cond", "fuel"))


def _listing_like(rng, n, start_id=0, hot=True):
    year = rng.integers(0, 27, n) / 26.0
    cond = rng.integers(0, 6, n) / 5.0
    fuel = rng.integers(0, 2, n) / 1.0
    odo = rng.random(n) * 0.05
    if hot:
        # A third of the rows share one discrete combination and nearly one
        # place, and a few are exact copies; two far outliers stretch the range.
        h = n // 3
        cond[:h], fuel[:h], year[:h] = 0.6, 0.0, 20 / 26.0
        odo[:h] = 0.01 + rng.random(h) * 1e-4
        odo[h:h + 20] = odo[0]
        odo[-2:] = [1.0, 0.9]
    ids = np.arange(start_id, start_id + n, dtype=float)
    return np.column_stack([ids, year, cond, fuel, odo])


def _frame(spark, arr):
    rows = [(int(r[0]), *map(float, r[1:]), float(r[0] % 97) * 100.0) for r in arr]
    return spark.createDataFrame(rows, "id long, year double, cond double, fuel double, odo double, price double")


@pytest.mark.parametrize("weights", [None, (0.9, 0.1, 0.0, 0.4)])
def test_cells_match_brute_force(spark, weights):
    rng = np.random.default_rng(7)
    cands = _listing_like(rng, 1500)
    queries = _listing_like(rng, 120, start_id=10_000, hot=False)
    queries[:5, 4] = [2.0, -0.5, 0.01, 0.0105, 0.3]  # out-of-range and hot-spot queries
    space = LISTING_LIKE if weights is None else LISTING_LIKE.with_weights(weights)
    k = 25
    got = knn_join(_frame(spark, queries), _frame(spark, cands), space, k, strategy="cells")
    by_q = {}
    for r in got.orderBy("query_id", "rank").collect():
        by_q.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert by_q == _brute(queries, cands, k, weights)


def test_cells_leave_one_out_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = _listing_like(rng, 600)
    df = _frame(spark, pts)
    got = knn_join(df, df, LISTING_LIKE, 15, exclude_self=True, strategy="cells")
    by_q = {}
    for r in got.orderBy("query_id", "rank").collect():
        by_q.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert by_q == _brute(pts, pts, 15, exclude_self=True)


def test_fewer_candidates_than_k(spark):
    q = _points(spark, [(100, 0.0, 0.0, 0.0)])
    c = _points(spark, TRAIN)
    for strategy in ("broadcast", "cells"):
        space = FeatureSpace(("x", "y"), discrete=("x",)) if strategy == "cells" else SPACE2
        assert knn_join(q, c, space, 10, strategy=strategy).count() == 4


def test_approx_returns_k_distinct_neighbours(spark):
    rng = np.random.default_rng(3)
    cands = _listing_like(rng, 800)
    queries = _listing_like(rng, 60, start_id=10_000, hot=False)
    got = knn_approx(_frame(spark, queries), _frame(spark, cands), LISTING_LIKE, 20)
    counts = got.groupBy("query_id").agg(F.count("*").alias("n"), F.countDistinct("neighbor_id").alias("d"))
    assert {(r["n"], r["d"]) for r in counts.collect()} == {(20, 20)}
    exact = _brute(queries, cands, 20)
    got_rows = got.collect()
    kth = {}
    for q, ids in exact.items():
        qi = queries[queries[:, 0] == q][0]
        ci = cands[np.isin(cands[:, 0], ids)]
        kth[q] = max(((ci[:, 1:] - qi[1:]) ** 2).sum(axis=1))
    within = np.mean([r["d2"] <= kth[r["query_id"]] + 1e-12 for r in got_rows])
    assert within >= 0.9


def test_broadcast_plan_limits_before_shuffle(spark):
    q = _points(spark, [(100, 0.0, 0.0, 0.0)])
    c = _points(spark, TRAIN)
    plan = knn_join(q, c, SPACE2, 2, strategy="broadcast")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("signed,exclude_self", [(False, False), (True, False), (False, True)])
def test_blocks_match_broadcast(spark, signed, exclude_self):
    rng = np.random.default_rng(5)
    dims = [f"e{i}" for i in range(6)]
    # Coarse values make many exact ties, and some rows repeat.
    pts = np.round(rng.random((700, 6)) * 4) / 4
    pts[100:140] = pts[0]
    rows = [(i, *map(float, r), int(i % 10)) for i, r in enumerate(pts)]
    schema = "id long, " + ", ".join(f"{d} double" for d in dims) + ", label int"
    cands = spark.createDataFrame(rows, schema).repartition(3)
    queries = cands.filter("id % 7 = 0") if exclude_self else spark.createDataFrame(rows[:60], schema)
    weights = (1.0, -0.5, 0.3, 1.0, -1.0, 0.2) if signed else None
    space = FeatureSpace(tuple(dims), weights=weights)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = knn_join(queries, cands, space, 15, payload=("label",), exclude_self=exclude_self,
                       strategy="blocks").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = knn_join(queries, cands, space, 15, payload=("label",), exclude_self=exclude_self,
                    strategy="broadcast").collect()

    def norm(rs):
        return sorted((r["query_id"], r["rank"], r["neighbor_id"], r["label"],
                       None if np.isnan(r["d2"]) else round(r["d2"], 12)) for r in rs)
    assert norm(got) == norm(want)


def test_blocks_plan_has_no_pair_join(spark):
    q = _points(spark, [(100, 0.0, 0.0, 0.0)])
    c = _points(spark, TRAIN)
    plan = knn_join(q, c, SPACE2, 2, payload=("price",), strategy="blocks")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "MapInPandas" in plan and "NestedLoopJoin" not in plan and "WindowGroupLimit" in plan


def test_blocks_slice_large_query_sides(spark):
    rng = np.random.default_rng(9)
    rows = [(i, *map(float, np.round(rng.random(3) * 8) / 8)) for i in range(400)]
    schema = "id long, x double, y double, z double"
    cands = spark.createDataFrame(rows, schema).repartition(2)
    space = FeatureSpace(("x", "y", "z"))
    # 400 queries x 3 features against a limit of 300 values: several slices.
    got = knn_blocks(cands, cands, space, 5, exclude_self=True, max_query_values=300).collect()
    want = knn_join(cands, cands, space, 5, exclude_self=True, strategy="broadcast").collect()
    assert len(got) == 400 * 5
    key = lambda r: (r["query_id"], r["rank"], r["neighbor_id"], round(r["d2"], 12))
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_blocks_match_brute_force_on_listing_like_rows(spark):
    rng = np.random.default_rng(13)
    pts = _listing_like(rng, 600)
    df = _frame(spark, pts).repartition(4)
    got = knn_join(df, df, LISTING_LIKE, 15, exclude_self=True, strategy="blocks").collect()
    want = _brute(pts, pts, 15, exclude_self=True)
    by_query = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert by_query == want


def test_auto_goes_by_the_kind_of_space(spark):
    rng = np.random.default_rng(17)
    c = _frame(spark, _listing_like(rng, 300))
    q = _frame(spark, _listing_like(rng, 20, start_id=5_000, hot=False))

    def plan(space):
        return knn_join(q, c, space, 5)._jdf.queryExecution().executedPlan().toString()

    assert "FlatMapCoGroupsInPandas" in plan(LISTING_LIKE)
    assert "FlatMapCoGroupsInPandas" not in plan(FeatureSpace(LISTING_LIKE.features))
    assert "FlatMapCoGroupsInPandas" in plan(LISTING_LIKE.with_weights((1.0, -1.0, 1.0, 1.0)))


def test_one_index_serves_all_searches(spark, monkeypatch):
    """Cells laid out once, searched with other weights, parts of the rows and queries that lack features."""
    monkeypatch.setattr(neighbors, "MIN_CELL_ROWS", 30)
    rng = np.random.default_rng(23)
    cands, queries = _listing_like(rng, 500), _listing_like(rng, 30, start_id=9_000, hot=False)
    index = cell_index(_frame(spark, cands), LISTING_LIKE, 8)
    assert len(index.boxes) > 4
    kept = cands[cands[:, 0] % 3 != 0]

    def found(space, rows=queries, keep=lambda i: i % 3 != 0):
        got = search_cells(index, _frame(spark, rows), space, 8, keep=keep)
        return {q: [r["neighbor_id"] for r in sorted(own, key=lambda r: r["rank"])]
                for q, own in groupby(sorted(got.collect(), key=lambda r: r["query_id"]), key=lambda r: r["query_id"])}

    assert found(LISTING_LIKE) == _brute(queries, kept, 8)
    assert found(LISTING_LIKE, keep=None) == _brute(queries, cands, 8)
    for weights in ((0.5, 2.0, 0.0, 3.0), (1.0, -0.4, 0.7, -1.5), (-1.0, -1.0, 0.0, -1.0)):
        def distance(q, c):
            total = 0.0
            for w, x, y in zip(weights, q[1:], c[1:]):
                total = total + w * ((x - y) * (x - y))
            return total if total >= 0 else np.inf
        want = {int(q[0]): [int(c[0]) for c in sorted(kept, key=lambda c: (distance(q, c), c[0]))[:8]] for q in queries}
        assert found(LISTING_LIKE.with_weights(weights)) == want
    partial = queries.copy()
    for i in range(len(partial)):
        partial[i, 1 + i % 4] = np.nan
    want = {int(q[0]): [int(c[0]) for c in sorted(kept, key=lambda c: (
        round(float(np.sqrt(np.nansum((q[1:] - c[1:]) ** 2))), 12), c[0]))[:8]] for q in partial}
    assert found(replace(LISTING_LIKE, digits=12), partial) == want


def test_blocks_coalesce_many_candidate_partitions(spark):
    # Ids 1 and 4 tie at distance 0.25; the smaller id ranks first.
    c = _points(spark, TRAIN).repartition(spark.sparkContext.defaultParallelism * 3)
    q = _points(spark, [(100, 0.0, 0.0, 0.0)])
    nb = knn_join(q, c, SPACE2, 2, payload=("price",), strategy="blocks")
    assert nb._jdf.queryExecution().executedPlan().toString().count("Coalesce") >= 1
    assert [r["neighbor_id"] for r in sorted(nb.collect(), key=lambda r: r["rank"])] == [2, 1]


def test_cells_searched_in_parts(spark, monkeypatch):
    """Many cells, each searched in several parts, with outliers far from all else."""
    for name, value in (("MIN_CELL_ROWS", 40), ("MAX_TASK_NEIGHBORS", 50), ("MAX_TASK_CANDIDATES", 20)):
        monkeypatch.setattr(neighbors, name, value)
    rng = np.random.default_rng(19)
    cands = _listing_like(rng, 500)
    cands[-3:, 4] = [1e12, -1e12, 1e300 ** 0.5]
    queries = _listing_like(rng, 40, start_id=9_000, hot=False)
    got = knn_join(_frame(spark, queries), _frame(spark, cands), LISTING_LIKE, 10, strategy="cells").collect()
    by_query = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert by_query == _brute(queries, cands, 10)


def test_cells_without_rows(spark):
    some, none = _points(spark, TRAIN), _points(spark, [])
    space = FeatureSpace(("x", "y"), discrete=("x",))
    assert knn_join(none, some, space, 2).count() == 0
    assert knn_join(some, none, space, 2).count() == 0


def test_hot_value_beyond_the_window_limit(spark):
    """A third of the rows share one value, and k is past what Spark limits before a shuffle."""
    rng = np.random.default_rng(13)
    cands = _listing_like(rng, 3600)
    cands[:1200, 1:] = cands[0, 1:]
    queries = _listing_like(rng, 6, start_id=10_000, hot=False)
    queries[0, 1:] = cands[0, 1:]
    got = knn_join(_frame(spark, queries), _frame(spark, cands), LISTING_LIKE, 1001, strategy="cells")
    by_q = {}
    for r in got.orderBy("query_id", "rank").collect():
        by_q.setdefault(r["query_id"], []).append(r["neighbor_id"])
    assert by_q == _brute(queries, cands, 1001)


def test_many_queries_against_few_candidates(spark):
    rng = np.random.default_rng(17)
    queries, cands = _listing_like(rng, 50, start_id=100), _listing_like(rng, 5, hot=False)
    got = knn_join(_frame(spark, queries), _frame(spark, cands), LISTING_LIKE, 9, strategy="cells")
    assert got.count() == 250


def test_neighbours_are_ranked_where_they_are_found(spark):
    """No neighbour rows are shuffled and sorted to rank them, also for queries that lack features."""
    rng = np.random.default_rng(29)
    queries = _listing_like(rng, 40, start_id=9_000, hot=False)
    queries[::2, 2] = np.nan
    index = cell_index(_frame(spark, _listing_like(rng, 900)), LISTING_LIKE, 10)
    found = search_cells(index, _frame(spark, queries), LISTING_LIKE, 10)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 400


def test_negative_weights_return_no_rows_per_cell(spark, monkeypatch):
    """Any cell may hold neighbours then; a task still returns each query's k nearest of all its candidates only."""
    monkeypatch.setattr(neighbors, "MIN_CELL_ROWS", 30)
    met, meet = [], neighbors._meet
    monkeypatch.setattr(neighbors, "_meet", lambda *args: met.append(meet(*args)) or met[-1])
    rng = np.random.default_rng(31)
    index = cell_index(_frame(spark, _listing_like(rng, 900)), LISTING_LIKE, 7)
    queries = _frame(spark, _listing_like(rng, 40, start_id=9_000, hot=False))
    assert len(index.boxes) > 10
    assert search_cells(index, queries, LISTING_LIKE.with_weights((1.0, -1.0, 0.5, -0.5)), 7).count() == 280
    assert sum(rows.count() for rows in met) == 280


def test_far_points_do_not_widen_the_search_of_others(spark, monkeypatch):
    """The outermost cell reaches out to a far point; its other points still meet few candidates."""
    monkeypatch.setattr(neighbors, "MIN_CELL_ROWS", 50)
    met, meet = [], neighbors._meet
    monkeypatch.setattr(neighbors, "_meet", lambda *args: met.append(args[1]) or meet(*args))
    rows = [(i, 0.0, i / 2000) for i in range(2000)] + [(2000, 0.0, 1000.0)]
    listings = spark.createDataFrame(rows, "id long, x double, y double")
    space = FeatureSpace(("x", "y"), discrete=("x",))
    index = cell_index(listings, space, 5)
    found = search_cells(index, listings.filter("id > 1995"), space, 5).collect()
    assert {r["neighbor_id"] for r in found if r["query_id"] == 2000} == {2000, 1999, 1998, 1997, 1996}
    assert sum(sent.count() for sent in met) < 1000
