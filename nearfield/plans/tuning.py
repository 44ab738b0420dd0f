"""Choosing how to price: fresh splits per experiment, tuned estimates and a trained model."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import metrics, predict, stats
from nearfield.operators.features import FEATURES
from nearfield.operators.neighbors import default_k, search_cells
from nearfield.plans.common import (DEFAULT_SEED, LISTING_SPACE, REGRESSION_TEST_ROWS, PreparedListings,
                                    prepare_listings, split_repeatedly)
from nearfield.plans.regression import (K_SWEEP, TRIALS, VARIANTS, RegressionRun, neighbors, predict_prices,
                                        regression_run, training_weights)
from nearfield.plans.requests import request_queries
from nearfield.session import materialize, output_dir, run_together
from nearfield.sources.versions import new_version, read_latest

# Whether each variant weights features by correlation, and neighbours by rank.
VARIANT_TRAITS = dict(zip(VARIANTS, ((False, False), (False, True), (True, False), (True, True))))
# The price model tells apart this many ranges of a feature's values at most.
MODEL_BINS = 128
MODEL_FEATURES = [f if f != "odometer" else "odometer_range" for f in FEATURES]
# Listings that a leaf of the price model holds at least.
LEAF_LISTINGS = 5


def independent_split_tests(prepared: PreparedListings, ks: list[int] = K_SWEEP, trials: int = TRIALS,
                            n_test: int = REGRESSION_TEST_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """The neighbour-count and weighting experiments with a split of its own for every run.

    First come rank-weighted runs for each ``k`` in ``ks``, then each variant at
    the default k, ``trials`` times over.  Run ``r`` splits with ``seed + r``.
    Returns ``run, variant, k, trial, test_rows, mae, mape``.
    """
    plan = [("Positional Weight", k, 0) for k in ks] + [(v, None, t) for t in range(trials) for v in VARIANTS]

    def scored(r: int) -> list:
        variant, k, trial = plan[r]
        run = RegressionRun(prepared, splits[r])
        k = k or default_k(run.split.training_rows())
        weighted, ranked = VARIANT_TRAITS[variant]
        space = LISTING_SPACE.with_weights(training_weights(run)) if weighted else LISTING_SPACE
        return [(r, variant, k, trial, *metrics.regression_scores(predict_prices(run, k, ranked, space)).first())]

    splits = split_repeatedly(prepared, [seed + r for r in range(len(plan))], n_test)
    prepared.index  # laid out once, before the runs that share it
    rows = run_together([partial(scored, r) for r in range(len(plan))])
    return prepared.clean.sparkSession.createDataFrame(
        rows, "run int, variant string, k int, trial int, test_rows bigint, mae double, mape double")


def independent_split_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """23 experiments on the listing feed, each with a fresh split."""
    return independent_split_tests(prepare_listings(spark, data_dir))


def setting_scores(run: RegressionRun, ks: list[int] = K_SWEEP) -> DataFrame:
    """``k, variant, position, mae`` of every ``k`` with every variant, from one neighbour search per distance."""
    parts = []
    for weighted in (False, True):
        space = LISTING_SPACE.with_weights(training_weights(run)) if weighted else LISTING_SPACE
        preds = predict.regress_rank_grid(neighbors(run, max(ks), space), ks).withColumnRenamed("query_id", "id")
        errors = preds.join(run.test.select("id", F.col("price").alias("actual")), "id").groupBy("k").agg(
            F.avg(F.abs(F.col("actual") - F.col("predicted_plain"))).alias("plain"), metrics.mae().alias("ranked"))
        for ranked, column in enumerate(("plain", "ranked")):
            position = 2 * weighted + ranked
            parts.append(errors.select("k", F.lit(VARIANTS[position]).alias("variant"),
                                       F.lit(position).alias("position"), F.col(column).alias("mae")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def tuned_price_estimates(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Every valid request priced with the setting of lowest hold-out error.

    The errors of all settings are written to ``out_dir/settings``.  Ties go to
    the smaller k, then to the variant named first.  Returns ``request_id,
    variant, k, predicted``.
    """
    run = regression_run(spark, data_dir)
    setting_scores(run).write.parquet(new_version(f"{out_dir}/settings"))
    best = read_latest(spark, f"{out_dir}/settings").orderBy("mae", "k", "position").first()
    weighted, ranked = VARIANT_TRAITS[best["variant"]]
    listings, space = run.prepared.scaled, LISTING_SPACE
    if weighted:
        space = space.with_weights(stats.collect_weights(stats.feature_correlations(listings, FEATURES), FEATURES))
    queries, _ = request_queries(spark, data_dir, run.prepared)
    nb = search_cells(run.prepared.index, queries, space, best["k"])
    priced = predict.regress_rank(nb, best["k"]) if ranked else predict.regress_mean(nb)
    return priced.select(F.col("query_id").alias("request_id"), F.lit(best["variant"]).alias("variant"),
                         F.lit(best["k"]).cast("int").alias("k"), "predicted")


def tuned_price_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price estimates of all valid requests with the best of 44 settings."""
    return tuned_price_estimates(spark, data_dir, output_dir(spark, "tuned_price_estimates", fresh=False))


def alike_listings(training: DataFrame) -> DataFrame:
    """Listings equal in all features the model sees, as one row with their mean ``price`` and number (``listings``).

    A forest finds the same best splits on these rows, as the spread of prices
    within one of them is the same for every split.  Rows keep a fixed order,
    since the forest draws from them by position.
    """
    alike = training.groupBy(*MODEL_FEATURES).agg(F.avg("price").alias("price"), F.count(F.lit(1)).cast("double").alias("listings"))
    tasks = training.sparkSession.sparkContext.defaultParallelism
    return alike.repartition(tasks, *MODEL_FEATURES).sortWithinPartitions(*MODEL_FEATURES)


def train_price_model(training: DataFrame, path: str) -> None:
    """Learn price from the seven scaled features and save the model at ``path``.

    Odometers are cut into as many ranges as the forest tells apart.  The rows
    it learns from are then bounded by the values of the features, not by the
    number of listings.
    """
    ranges = QuantileDiscretizer(numBuckets=MODEL_BINS, inputCol="odometer", outputCol="odometer_range").fit(training)
    # Without its metadata the column counts as a number; else the forest takes ranges for categories without order.
    ranged = ranges.transform(training).withMetadata("odometer_range", {})
    points = materialize(alike_listings(ranged))
    listings = points.agg(F.sum("listings")).first()[0]
    forest = RandomForestRegressor(labelCol="price", weightCol="listings", numTrees=60, maxDepth=12, maxBins=MODEL_BINS,
                                   minWeightFractionPerNode=min(LEAF_LISTINGS / listings, 0.49),
                                   featureSubsetStrategy="0.7", subsamplingRate=0.7, seed=DEFAULT_SEED)
    vector = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    PipelineModel([ranges, vector, forest.fit(vector.transform(points))]).save(path)


def model_prices(listings: DataFrame, path: str) -> DataFrame:
    """``id, actual, predicted`` of scaled listings from the model saved at ``path`` alone."""
    return PipelineModel.load(path).transform(listings).select("id", F.col("price").alias("actual"),
                                                               F.col("prediction").alias("predicted"))


def trained_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out listings priced by a saved model; the model, MAE and MAPE are written beside each other."""
    run = regression_run(spark, data_dir)
    out = output_dir(spark, "trained_price_model", fresh=False)
    path = new_version(f"{out}/model")
    train_price_model(run.training, path)
    predictions = materialize(model_prices(run.test, path))
    metrics.regression_scores(predictions).write.parquet(new_version(f"{out}/scores"))
    return predictions
