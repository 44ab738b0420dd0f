"""CSV sink behaviour and restartable streams."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from nearfield.plans import regression
from nearfield.plans.common import prepare_listings, split_listings, vocabulary
from nearfield.plans.ingest import listing_rows, triage_feed
from nearfield.sources.csv_sink import read_results_csv, write_results_csv
from nearfield.sources.versions import read_latest
from nearfield.streaming.common import run_to_end
from nearfield.streaming.ingest_stream import listing_table, quarantine_table, start_listing_ingest


def test_csv_round_trip_and_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, 10000.5, 1 / 3), (2, 2e5, 12345.678901234567)],
                               "id long, actual double, predicted double")
    path = os.path.join(scratch, "out")
    write_results_csv(df, ["id", "actual", "predicted"], path)
    write_results_csv(df, ["id", "actual", "predicted"], path)
    back = read_results_csv(spark, path, "id bigint, actual double, predicted double")
    assert spark.read.option("header", True).csv(path).count() == 2
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with open(glob.glob(f"{path}/*.csv")[0]) as fh:
        assert fh.readline().strip() == "id,actual,predicted"


def test_csv_leaves_other_folders_alone(spark, scratch):
    path = os.path.join(scratch, "theirs")
    spark.range(3).write.csv(path)
    with pytest.raises(AnalysisException):
        write_results_csv(spark.range(1), ["id"], path)
    assert spark.read.csv(path).count() == 3


def test_csv_refuses_header_mismatch(spark, scratch):
    df = spark.createDataFrame([(1, 2.0)], "a long, b double")
    path = os.path.join(scratch, "refused")
    with pytest.raises(ValueError):
        write_results_csv(df, ["only_one"], path)
    assert not os.path.exists(path)


def test_ingest_stream_restarts_without_loss_or_repeats(spark, scratch, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "listing_lines.parquet"))
    src = os.path.join(scratch, "feed")
    # Three arrival files, the last one delivered after a restart.
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[0].coalesce(1).write.parquet(os.path.join(scratch, "stage0"))
    parts[1].coalesce(1).write.parquet(os.path.join(scratch, "stage1"))
    os.makedirs(src)
    for i in (0, 1):
        stage = os.path.join(scratch, f"stage{i}")
        for f in os.listdir(stage):
            if f.endswith(".parquet"):
                os.replace(os.path.join(stage, f), os.path.join(src, f"{i}-{f}"))
    vocab = vocabulary(spark, sf001)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(start_listing_ingest(spark, src, vocab, out, ckpt, max_files_per_trigger=1))
    parts[2].coalesce(1).write.parquet(os.path.join(scratch, "stage2"))
    stage = os.path.join(scratch, "stage2")
    for f in os.listdir(stage):
        if f.endswith(".parquet"):
            os.replace(os.path.join(stage, f), os.path.join(src, f"2-{f}"))
    run_to_end(start_listing_ingest(spark, src, vocab, out, ckpt, max_files_per_trigger=1))
    got = listing_table(spark, out)
    want = listing_rows(triage_feed(lines, vocab))
    assert got.count() == want.count()
    assert got.select("id").distinct().count() == got.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() + quarantine_table(spark, out).count() == lines.count()
    assert quarantine_table(spark, out).filter(F.col("reason").isNull()).count() == 0


def _sweep(prepared, out, ks):
    return sorted(map(tuple, regression.k_sweep(prepared, out, f"{out}-csv", ks=ks, n_test=40).collect()))


def test_k_sweep_resumes_with_missing_rows_only(spark, scratch, odd, monkeypatch):
    prepared = prepare_listings(spark, odd)
    out = os.path.join(scratch, "sweep")
    first = _sweep(prepared, out, [3, 9])
    searched = []
    search = regression.neighbors
    monkeypatch.setattr(regression, "neighbors", lambda run, k: searched.append(k) or search(run, k))
    both = _sweep(prepared, out, [3, 5, 9])
    assert searched == [5]
    assert [r for r in both if r[0] != 5] == first and [r[0] for r in both] == [3, 5, 9]
    assert both == _sweep(prepared, os.path.join(scratch, "other"), [3, 5, 9])
    csv = read_results_csv(spark, f"{out}-csv", "k int, mae double, mape double")
    assert sorted(r["k"] for r in csv.collect()) == [3, 5, 9]
    # Another seed has rows of its own.
    assert regression.k_sweep(prepared, out, f"{out}-csv", ks=[3], n_test=40, seed=7).count() == 1
    assert searched[-1] == 3


def test_predictions_come_with_scores(spark, scratch, odd):
    run = regression.RegressionRun(prepared := prepare_listings(spark, odd), split_listings(prepared, n_test=40))
    for _ in range(2):
        rows = regression.report_prices(run, scratch, k=5).collect()
    scores = read_latest(spark, f"{scratch}/scores").collect()
    assert len(scores) == 1 and scores[0]["test_rows"] == len(rows)
    assert scores[0]["mae"] == pytest.approx(sum(abs(r["actual"] - r["predicted"]) for r in rows) / len(rows))
