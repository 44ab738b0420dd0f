"""Price regression jobs: neighbours, predictions, scores and experiments.

The job behind all of them: clean the feed, scale the seven features with
bounds over all clean listings, hold out about ``n_test`` listings, find
each test listing's nearest training listings with the exact kNN join, and
predict its price from theirs.  Experiments repeat the job over several
splits, neighbour counts or weighting schemes; each repetition is a Spark
plan of its own, and their results are combined with ``unionByName``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import metrics, predict, stats
from nearfield.operators.features import FEATURES
from nearfield.operators.neighbors import APPROX_STRETCH, FeatureSpace, default_k, pair_distance, search_cells
from nearfield.plans.common import (DEFAULT_SEED, LISTING_SPACE, REGRESSION_K, REGRESSION_TEST_ROWS,
                                    PreparedListings, Split, prepare_listings, split_listings,
                                    split_repeatedly)
from nearfield.session import materialize, output_dir, run_dir, run_together
from nearfield.sources.csv_sink import read_results_csv, write_results_csv
from nearfield.sources.versions import new_version
from nearfield.streaming.common import written_table

K_SWEEP = list(range(50, 601, 55))
TRIALS = 3
VARIANTS = ("No Weights", "Positional Weight", "Correlation Weight", "Correlation & Positional Weight")
K_SWEEP_HEADERS = ["K", "Average Error", "Average Percent Error"]
WEIGHTING_HEADERS = ["Test", "Average Error", "Average Percent Error"]
PREDICTION_HEADERS = ["id", "actual", "predicted"]


@dataclass
class RegressionRun:
    """One split of prepared listings, ready for neighbour searches."""

    prepared: PreparedListings
    split: Split

    @property
    def training(self) -> DataFrame:
        return self.split.training

    @property
    def test(self) -> DataFrame:
        return self.split.test


def regression_run(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   n_test: int = REGRESSION_TEST_ROWS, keep: tuple[str, ...] = ()) -> RegressionRun:
    prepared = prepare_listings(spark, data_dir, keep=keep)
    return RegressionRun(prepared, split_listings(prepared, seed, n_test))


def neighbors(run: RegressionRun, k: int, space: FeatureSpace = LISTING_SPACE) -> DataFrame:
    """Exact ``k`` nearest training rows of every test row, with their price."""
    return search_cells(run.prepared.index, run.test, space, k, keep=run.split.in_training)


def approximate_neighbors(run: RegressionRun, k: int) -> DataFrame:
    """As ``neighbors``, but without cells near the edge of a query's reach."""
    return search_cells(run.prepared.index, run.test, LISTING_SPACE, k, stretch=APPROX_STRETCH, keep=run.split.in_training)


def with_actual(predicted: DataFrame, test: DataFrame) -> DataFrame:
    """``id, actual, predicted`` from per-query predictions and the test rows."""
    return (test.select("id", F.col("price").alias("actual"))
            .join(predicted.withColumnRenamed("query_id", "id"), "id")
            .select("id", "actual", F.col("predicted").cast("double")))


def training_weights(run: RegressionRun, signed: bool = False) -> list[float]:
    """Correlation of each feature with price on the training rows, as weights."""
    return stats.collect_weights(stats.feature_correlations(run.training, FEATURES), FEATURES, signed)


def predict_prices(run: RegressionRun, k: int, ranked: bool, space: FeatureSpace = LISTING_SPACE) -> DataFrame:
    nb = neighbors(run, k, space)
    pred = predict.regress_rank(nb, k) if ranked else predict.regress_mean(nb)
    return with_actual(pred, run.test)


# Jobs -----------------------------------------------------------------------

def pair_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every (test, training) listing pair."""
    run = regression_run(spark, data_dir)
    return pair_distance(run.test, run.training, LISTING_SPACE)


def pair_distance_weighted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every (test, training) pair with absolute-correlation feature weights."""
    run = regression_run(spark, data_dir)
    return pair_distance(run.test, run.training, LISTING_SPACE.with_weights(training_weights(run)))


def knn_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 105 nearest training listings of every test listing, exactly."""
    run = regression_run(spark, data_dir)
    return neighbors(run, REGRESSION_K).select("query_id", "neighbor_id", "rank", "distance", "price")


def approx_knn_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 105 nearest training listings of every test listing."""
    run = regression_run(spark, data_dir)
    nb = approximate_neighbors(run, REGRESSION_K)
    return nb.select("query_id", "neighbor_id", "rank", "distance", "price")


def approx_knn_regress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted price predictions from approximate neighbours."""
    run = regression_run(spark, data_dir)
    nb = approximate_neighbors(run, REGRESSION_K)
    return with_actual(predict.regress_rank(nb, REGRESSION_K), run.test)


def _default_k_run(spark: SparkSession, data_dir: str) -> tuple[RegressionRun, int]:
    run = regression_run(spark, data_dir)
    return run, default_k(run.split.training_rows())


def knn_regress_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain neighbour-mean price of every test listing at the default k."""
    run, k = _default_k_run(spark, data_dir)
    return predict_prices(run, k, ranked=False)


def knn_regress_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted neighbour price of every test listing at the default k."""
    run, k = _default_k_run(spark, data_dir)
    return predict_prices(run, k, ranked=True)


def knn_regress_corr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-mean price with neighbours by absolute-correlation weighted distance."""
    run, k = _default_k_run(spark, data_dir)
    return predict_prices(run, k, ranked=False, space=LISTING_SPACE.with_weights(training_weights(run)))


def knn_regress_corr_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted price with neighbours by absolute-correlation weighted distance."""
    run, k = _default_k_run(spark, data_dir)
    return predict_prices(run, k, ranked=True, space=LISTING_SPACE.with_weights(training_weights(run)))


def knn_regress_corr_signed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour-mean price with signed correlation weights.

    Negative weights make the weighted sum of squares possibly negative;
    such pairs get a NaN distance that ranks after every number.
    """
    run, k = _default_k_run(spark, data_dir)
    space = LISTING_SPACE.with_weights(training_weights(run, signed=True))
    return predict_prices(run, k, ranked=False, space=space)


def price_regression(run: RegressionRun, k: int = REGRESSION_K) -> DataFrame:
    return predict_prices(run, k, ranked=True)


def price_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole regression job: raw lines to rank-weighted predictions from 105 neighbours, with their scores."""
    return report_prices(regression_run(spark, data_dir), output_dir(spark, "price_regression", fresh=False))


def regression_scores(run: RegressionRun, predictions: DataFrame, k: int) -> DataFrame:
    """``training_rows, test_rows, k, mae, mape`` of one run."""
    n_train = run.split.training_rows()
    return metrics.regression_scores(predictions).select(
        F.lit(n_train).cast("long").alias("training_rows"), F.col("test_rows").cast("long"),
        F.lit(k).cast("int").alias("k"), "mae", "mape")


def report_prices(run: RegressionRun, out_dir: str, k: int = REGRESSION_K) -> DataFrame:
    """Predictions of the run; its sizes, MAE and MAPE are written to ``out_dir/scores``."""
    predictions = materialize(price_regression(run, k))
    regression_scores(run, predictions, k).write.parquet(new_version(f"{out_dir}/scores"))
    return predictions


def price_regression_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, k, MAE and MAPE of the whole regression job."""
    run = regression_run(spark, data_dir)
    return regression_scores(run, materialize(price_regression(run)), REGRESSION_K)


def _by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    run = regression_run(spark, data_dir, keep=("feed",))
    preds = price_regression(run)
    return preds.join(run.test.select("id", "feed"), "id")


def mean_abs_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the default price predictions per feed."""
    return _by_feed(spark, data_dir).groupBy("feed").agg(
        F.count(F.lit(1)).alias("test_rows"), metrics.mae().alias("mae"))


def mean_abs_pct_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of the default price predictions per feed."""
    return _by_feed(spark, data_dir).groupBy("feed").agg(
        F.count(F.lit(1)).alias("test_rows"), metrics.mape().alias("mape"))


def holdout_trials(prepared: PreparedListings, trials: int = TRIALS, k: int = REGRESSION_K,
                   n_test: int = REGRESSION_TEST_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``trial, test_rows, mae, mape`` of the regression job over independent splits."""
    def scored(t: int) -> list:
        run = RegressionRun(prepared, splits[t])
        return [(t, *metrics.regression_scores(price_regression(run, k)).select("test_rows", "mae", "mape").first())]

    splits = split_repeatedly(prepared, [seed + t for t in range(trials)], n_test)
    prepared.index  # laid out once, before the trials that share it
    rows = run_together([partial(scored, t) for t in range(trials)])
    return prepared.clean.sparkSession.createDataFrame(rows, "trial int, test_rows bigint, mae double, mape double")


def holdout_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression scores over three independent splits (seeds 42, 43, 44)."""
    return holdout_trials(prepare_listings(spark, data_dir))


def _fingerprint(listings: DataFrame) -> str:
    """A short name for the content of ``listings``, whatever the order of rows."""
    row = listings.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.xxhash64(*listings.columns).cast("decimal(20,0)")).alias("h")).first()
    return f"{row['n']}_{row['h'] or 0}"


def k_sweep(prepared: PreparedListings, out_dir: str, csv_dir: str, ks: list[int] = K_SWEEP, trials: int = 1,
            n_test: int = REGRESSION_TEST_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Regression error for every ``k`` in ``ks`` and trial; resumable.

    Each trial runs one neighbour search at its largest ``k`` and scores
    every ``k`` from that one list.  Scores are stored below
    ``out_dir/scores`` as soon as a trial has them, under the listings, seed
    and test size that they hold for, so a restarted sweep with the same
    ``out_dir`` computes only the (k, trial) rows that are missing.  The
    combined results are written as the CSV folder ``csv_dir`` with the header
    ``K,Average Error,Average Percent Error``, replacing earlier
    output.  Returns ``k, trial, mae, mape``.
    """
    spark = prepared.scaled.sparkSession
    data = _fingerprint(prepared.scaled)
    parts = []
    for t in range(trials):
        path = f"{out_dir}/scores/listings={data}/test_rows={n_test}/seed={seed + t}"
        done = written_table(spark, path)
        finished = set() if done is None else {r["k"] for r in done.select("k").collect()}
        missing = [k for k in ks if k not in finished]
        if missing:
            run = RegressionRun(prepared, split_listings(prepared, seed + t, n_test))
            preds = predict.regress_rank_grid(neighbors(run, max(missing)), missing).withColumnRenamed("query_id", "id")
            preds = preds.join(run.test.select("id", F.col("price").alias("actual")), "id")
            scores = preds.groupBy("k").agg(metrics.mae().alias("mae"), metrics.mape().alias("mape"))
            scores = scores.select(F.col("k").cast("int"), "mae", "mape")
            scores.write.parquet(new_version(f"{path}/ks={'_'.join(map(str, missing))}"))
        parts.append(written_table(spark, path).filter(F.col("k").isin(ks))
                     .select("k", F.lit(t).cast("int").alias("trial"), "mae", "mape"))
    result = materialize(reduce(DataFrame.unionByName, parts))
    write_results_csv(result.select("k", "mae", "mape"), K_SWEEP_HEADERS, csv_dir)
    return result


def k_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression error for k = 50, 105, ..., 600 on the default split; resumes where an earlier call stopped."""
    return k_sweep(prepare_listings(spark, data_dir), output_dir(spark, "k_sweep", fresh=False), run_dir(spark, "k_sweep-csv"))


def error_summary(results: DataFrame, key: str) -> DataFrame:
    """Mean and median MAE and MAPE per ``key`` across trials (nulls left out)."""
    return results.groupBy(key).agg(
        F.count(F.lit(1)).alias("trials"),
        F.avg("mae").alias("mae_mean"), F.median("mae").alias("mae_median"),
        F.avg("mape").alias("mape_mean"), F.median("mape").alias("mape_median"))


def k_sweep_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median error per k across the sweep's trials."""
    return error_summary(k_sweep_job(spark, data_dir), "k")


def k_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k with the lowest mean MAE in the sweep, ties to the smaller k."""
    summary = k_sweep_summary_job(spark, data_dir)
    best = summary.filter(F.col("mae_mean").isNotNull()).agg(
        F.min(F.struct("mae_mean", "k", "mape_mean")).alias("b"))
    return best.select(F.col("b.k").alias("k"), F.col("b.mae_mean").alias("mae_mean"),
                       F.col("b.mape_mean").alias("mape_mean")).filter(F.col("k").isNotNull())


def weighting_comparison(prepared: PreparedListings, csv_dir: str, trials: int = TRIALS,
                         n_test: int = REGRESSION_TEST_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """MAE and MAPE of the four weighting schemes over ``trials`` shared splits.

    Per trial one split serves all variants, with ``k = round(sqrt(training
    rows))``.  One unweighted and one correlation-weighted neighbour search
    each feed a plain-mean and a rank-weighted prediction.  Results are
    also written as the CSV folder ``csv_dir`` with the header
    ``Test,Average Error,Average Percent Error``.
    """
    def scored(t: int, weighted: bool) -> list:
        run = RegressionRun(prepared, splits[t])
        k = default_k(run.split.training_rows())
        space = LISTING_SPACE.with_weights(training_weights(run)) if weighted else LISTING_SPACE
        both = predict.regress_rank_grid(neighbors(run, k, space), [k])
        both = materialize(both.join(run.test.select(F.col("id").alias("query_id"), F.col("price").alias("actual")), "query_id"))
        return [(VARIANTS[2 * weighted + ranked], t, *metrics.regression_scores(
            both.select("actual", F.col(column).alias("predicted"))).select("mae", "mape").first())
            for ranked, column in enumerate(("predicted_plain", "predicted"))]

    splits = split_repeatedly(prepared, [seed + t for t in range(trials)], n_test)
    prepared.index  # laid out once, before the trials that share it
    rows = run_together([partial(scored, t, weighted) for t in range(trials) for weighted in (False, True)])
    out = prepared.clean.sparkSession.createDataFrame(rows, "variant string, trial int, mae double, mape double")
    write_results_csv(out.select("variant", "mae", "mape"), WEIGHTING_HEADERS, csv_dir)
    return out


def weighting_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four neighbour weighting schemes compared over three trials."""
    return weighting_comparison(prepare_listings(spark, data_dir), run_dir(spark, "weighting_comparison-csv"))


def weighting_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median error per weighting scheme across trials."""
    return error_summary(weighting_comparison_job(spark, data_dir), "variant")


def write_results_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression predictions written as a CSV folder with a header and read back."""
    preds = price_regression(regression_run(spark, data_dir))
    path = run_dir(spark, "predictions-csv")
    write_results_csv(preds, PREDICTION_HEADERS, path)
    return materialize(read_results_csv(spark, path, "id bigint, actual double, predicted double"))


def leave_one_out_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean listing appraised from its 105 nearest other clean listings."""
    prepared = prepare_listings(spark, data_dir)
    nb = search_cells(prepared.index, prepared.scaled, LISTING_SPACE, REGRESSION_K, exclude_self=True)
    return with_actual(predict.regress_rank(nb, REGRESSION_K), prepared.scaled)


def price_regression_from_listings(listings: DataFrame, vocab, seed: int = DEFAULT_SEED,
                                   n_test: int = REGRESSION_TEST_ROWS, k: int = REGRESSION_K) -> DataFrame:
    """The regression job on already-clean listing records (``id, price`` and raw features)."""
    from nearfield.plans.common import prepare_from_clean

    prepared = prepare_from_clean(listings, vocab)
    return price_regression(RegressionRun(prepared, split_listings(prepared, seed, n_test)), k)
