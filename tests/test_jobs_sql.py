"""Jobs compared with their reference SQL in an in-process DuckDB."""

import pytest

from compare import assert_same
from nearfield.plans import (classification, classification_sql, current, current_sql, feed_health, feed_health_sql,
                             ingest, ingest_sql, listing_stats, listing_stats_sql, regression, regression_sql, requests,
                             requests_sql, tuning)
from nearfield.streaming import current_stream

CLEANING = [
    (ingest.scan_delimited_job, ingest_sql.SCAN_DELIMITED_SQL),
    (ingest.project_positions_job, ingest_sql.PROJECT_POSITIONS_SQL),
    (ingest.parse_numeric_job, ingest_sql.PARSE_NUMERIC_SQL),
    (ingest.encode_ordinal_job, ingest_sql.ENCODE_ORDINAL_SQL),
    (ingest.drop_invalid_job, ingest_sql.DROP_INVALID_SQL),
    (ingest.clean_listings_job, ingest_sql.CLEAN_LISTINGS_SQL),
    (ingest.clean_listings_plain_job, ingest_sql.CLEAN_LISTINGS_PLAIN_SQL),
    (ingest.reject_reasons_job, ingest_sql.REJECT_REASONS_SQL),
    (ingest.column_mean_job, ingest_sql.COLUMN_MEAN_SQL),
    (feed_health.feed_quality_daily_job, feed_health_sql.FEED_QUALITY_DAILY_SQL),
    (feed_health.repost_price_drops_job, feed_health_sql.REPOST_PRICE_DROPS_SQL),
    (feed_health.export_listing_matches_job, feed_health_sql.EXPORT_LISTING_MATCHES_SQL),
    (feed_health.feed_arrival_lag_job, feed_health_sql.FEED_ARRIVAL_LAG_SQL),
    (requests.filter_outliers_job, requests_sql.FILTER_OUTLIERS_SQL),
    (requests.export_ingest_job, requests_sql.EXPORT_INGEST_SQL),
    (requests.combined_listings_job, requests_sql.COMBINED_LISTINGS_SQL),
    (listing_stats.column_bounds_job, regression_sql.COLUMN_BOUNDS_SQL),
    (listing_stats.bucket_label_job, listing_stats_sql.BUCKET_LABEL_SQL),
    (listing_stats.bucket_label_observed_job, listing_stats_sql.BUCKET_LABEL_OBSERVED_SQL),
    (listing_stats.group_mode_job, listing_stats_sql.GROUP_MODE_SQL),
    (listing_stats.class_counts_job, listing_stats_sql.CLASS_COUNTS_SQL),
    (listing_stats.pearson_corr_job, listing_stats_sql.PEARSON_CORR_SQL),
    (listing_stats.feed_correlations_job, listing_stats_sql.FEED_CORRELATIONS_SQL),
    (current_stream.current_listings_job, current_sql.CURRENT_LISTINGS_SQL),
    (current.price_guide_job, current_sql.PRICE_GUIDE_SQL),
]

SCALED = [
    (ingest.listing_ingest_job, ingest_sql.LISTING_INGEST_SQL),
    (listing_stats.holdout_complement_job, regression_sql.HOLDOUT_COMPLEMENT_SQL),
    (listing_stats.minmax_scale_job, regression_sql.MINMAX_SCALE_SQL),
    (listing_stats.prepare_classes_job, listing_stats_sql.PREPARE_CLASSES_SQL),
    (listing_stats.assemble_features_job, listing_stats_sql.ASSEMBLE_FEATURES_SQL),
    (listing_stats.holdout_sample_job, regression_sql.HOLDOUT_SAMPLE_SQL),
    (listing_stats.holdout_subtract_job, regression_sql.HOLDOUT_SUBTRACT_SQL),
    (listing_stats.row_count_job, regression_sql.ROW_COUNT_SQL),
    (listing_stats.default_k_job, regression_sql.DEFAULT_K_SQL),
    (listing_stats.value_twins_job, regression_sql.VALUE_TWINS_SQL),
    (listing_stats.feature_correlations_job, regression_sql.FEATURE_CORRELATIONS_SQL),
    (listing_stats.correlation_weights_job, regression_sql.CORRELATION_WEIGHTS_SQL),
]

NEIGHBOURS = [
    (regression.pair_distance_job, regression_sql.PAIR_DISTANCE_SQL),
    (regression.pair_distance_weighted_job, regression_sql.PAIR_DISTANCE_WEIGHTED_SQL),
    (regression.knn_regress_mean_job, regression_sql.KNN_REGRESS_MEAN_SQL),
    (regression.knn_regress_rank_job, regression_sql.KNN_REGRESS_RANK_SQL),
    (regression.knn_regress_corr_job, regression_sql.KNN_REGRESS_CORR_SQL),
    (regression.mean_abs_pct_error_job, regression_sql.MEAN_ABS_PCT_ERROR_SQL),
    (regression.holdout_trial_job, regression_sql.HOLDOUT_TRIAL_SQL),
    (regression.weighting_comparison_job, regression_sql.WEIGHTING_COMPARISON_SQL),
    (regression.weighting_summary_job, regression_sql.WEIGHTING_SUMMARY_SQL),
    (regression.k_sweep_summary_job, regression_sql.K_SWEEP_SUMMARY_SQL),
    (regression.k_selection_job, regression_sql.K_SELECTION_SQL),
    (regression.write_results_csv_job, regression_sql.WRITE_RESULTS_CSV_SQL),
    (classification.price_classification_observed_job, classification_sql.PRICE_CLASSIFICATION_OBSERVED_SQL),
    (classification.band_confusion_job, classification_sql.BAND_CONFUSION_SQL),
    (classification.embedding_class_scores_job, classification_sql.EMBEDDING_CLASS_SCORES_SQL),
    (requests.align_predictions_job, requests_sql.ALIGN_PREDICTIONS_SQL),
    (requests.request_neighbors_job, requests_sql.REQUEST_NEIGHBORS_SQL),
    (regression.knn_join_job, regression_sql.KNN_JOIN_SQL),
    (regression.price_regression_job, regression_sql.PRICE_REGRESSION_SQL),
    (regression.knn_regress_corr_rank_job, regression_sql.KNN_REGRESS_CORR_RANK_SQL),
    (regression.knn_regress_corr_signed_job, regression_sql.KNN_REGRESS_CORR_SIGNED_SQL),
    (regression.mean_abs_error_job, regression_sql.MEAN_ABS_ERROR_SQL),
    (regression.leave_one_out_regression_job, regression_sql.LEAVE_ONE_OUT_SQL),
    (classification.price_classification_job, classification_sql.PRICE_CLASSIFICATION_SQL),
    (classification.price_classification_scores_job, classification_sql.PRICE_CLASSIFICATION_SCORES_SQL),
    (classification.knn_classify_job, classification_sql.KNN_CLASSIFY_SQL),
    (requests.request_price_estimates_job, requests_sql.REQUEST_PRICE_ESTIMATES_SQL),
    (requests.request_price_estimates_weighted_job, requests_sql.REQUEST_PRICE_ESTIMATES_WEIGHTED_SQL),
    (requests.request_price_bands_job, requests_sql.REQUEST_PRICE_BANDS_SQL),
    (requests.export_price_estimates_job, requests_sql.EXPORT_PRICE_ESTIMATES_SQL),
    (current.bargain_listings_job, current_sql.BARGAIN_LISTINGS_SQL),
    (tuning.independent_split_tests_job, regression_sql.INDEPENDENT_SPLIT_TESTS_SQL),
    (tuning.tuned_price_estimates_job, requests_sql.TUNED_PRICE_ESTIMATES_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", CLEANING, ids=_id)
def test_cleaning_jobs_on_odd_tables(spark, odd, case):
    job, sql = case
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("case", CLEANING + SCALED, ids=_id)
def test_listing_jobs(spark, sf001, case):
    job, sql = case
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("case", NEIGHBOURS, ids=_id)
def test_neighbour_jobs(spark, sf001, case):
    job, sql = case
    assert_same(job(spark, sf001), sql, sf001)


def test_holdout_on_too_few_rows_fails(spark, sf0001):
    with pytest.raises(ValueError):
        listing_stats.holdout_sample_job(spark, sf0001)
