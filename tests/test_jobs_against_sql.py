"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

from operator import attrgetter

import pytest

from flatgauge.plans import (
    cleaning,
    cleaning_sql,
    csv_files,
    csv_files_sql,
    diagnostics,
    diagnostics_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    prices,
    prices_sql,
    serving,
    serving_sql,
    splits,
    splits_sql,
)
from flatgauge.streaming import feed, feed_sql, requests, requests_sql
from tests.builders import make_listing, write_tables
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    cleaning.clean_listings: cleaning_sql.CLEANED_LISTINGS,
    cleaning.cleaning_report: cleaning_sql.CLEANING_REPORT,
    cleaning.clean_listings_strict: cleaning_sql.STRICT_OUTCOMES,
    cleaning.duplicate_listing_groups: cleaning_sql.DUPLICATE_LISTING_GROUPS,
    cleaning.linked_listing_groups: cleaning_sql.LINKED_LISTING_GROUPS,
    cleaning.droppable_columns: cleaning_sql.DROPPABLE_COLUMNS,
    cleaning.normalize_missing_tokens: cleaning_sql.NORMALIZED_FEED,
    cleaning.merge_feed_keep_first: cleaning_sql.FIRST_CAPTURES,
    cleaning.upsert_latest_captures: cleaning_sql.LATEST_CAPTURES,
    exploration.null_analysis_report: exploration_sql.NULL_ANALYSIS,
    exploration.eda_report: exploration_sql.EDA_REPORT,
    exploration.column_overview: exploration_sql.COLUMN_OVERVIEW,
    exploration.dataset_summary: exploration_sql.DATASET_SUMMARY,
    exploration.describe_numeric: exploration_sql.NUMERIC_DESCRIPTION,
    exploration.numeric_percentiles: exploration_sql.NUMERIC_PERCENTILES,
    exploration.iqr_outlier_summary: exploration_sql.IQR_OUTLIERS,
    exploration.category_value_counts: exploration_sql.CATEGORY_VALUE_COUNTS,
    exploration.category_price_impact: exploration_sql.CATEGORY_PRICE_IMPACT,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    prices.model_eda_report: prices_sql.PRICE_REPORT,
    prices.price_log_evaluation: prices_sql.PRICE_LOG_EVALUATION,
    prices.price_correlation_signal: prices_sql.PRICE_CORRELATION_SIGNAL,
    prices.dummy_price_impact: prices_sql.DUMMY_PRICE_IMPACT,
    prices.dummy_price_spread: prices_sql.DUMMY_PRICE_SPREAD,
    prices.price_outlier_impact: prices_sql.PRICE_OUTLIER_IMPACT,
    prices.neighbourhood_price_profile: prices_sql.NEIGHBOURHOOD_PRICE_PROFILE,
    prices.rent_changes_since_scrape: prices_sql.RENT_CHANGES,
    prices.repeated_outlier_trim: prices_sql.TRIMMED_PRICE_RANGES,
    features.transform_listings: features_sql.TRANSFORMED_LISTINGS,
    features.engineer_features: features_sql.ENGINEERED_LISTINGS,
    features.fit_one_hot_categories: features_sql.ONE_HOT_CATEGORIES,
    features.unmapped_values: features_sql.UNMAPPED_VALUES,
    features.label_spelling_variants: features_sql.SPELLING_VARIANTS,
    features.parse_room_notation: features_sql.ROOM_NOTATION,
    features.documented_floor_features: features_sql.CORRECTED_FLOOR_FEATURES,
    features.new_feature_stats: features_sql.NEW_FEATURE_STATS,
    features.feature_correlation_matrix: features_sql.FEATURE_CORRELATIONS,
    features.union_encoded_scrapes: features_sql.STACKED_ONE_HOT_COUNTS,
    splits.split_balance: splits_sql.SPLIT_BALANCE,
    csv_files.export_cleaned_csv: csv_files_sql.EXPORTED_LISTINGS,
    diagnostics.fold_metrics: diagnostics_sql.FOLD_METRICS,
    diagnostics.cv_model_ranking: diagnostics_sql.MODEL_RANKING,
    diagnostics.pooled_prediction_metrics: diagnostics_sql.POOLED_METRICS,
    diagnostics.generalisation_check: diagnostics_sql.GENERALISATION,
    diagnostics.oof_residuals_by_neighbourhood: diagnostics_sql.RESIDUALS_BY_NEIGHBOURHOOD,
    diagnostics.worst_oof_residuals: diagnostics_sql.WORST_RESIDUALS,
    diagnostics.rent_interval_coverage: diagnostics_sql.INTERVAL_COVERAGE,
    diagnostics.trial_running_best: diagnostics_sql.RUNNING_BEST,
    diagnostics.best_trial_parameters: diagnostics_sql.BEST_TRIALS,
    serving.parse_requests: serving_sql.PARSED_REQUESTS,
    serving.validate_requests: serving_sql.REQUEST_VERDICTS,
    serving.request_features: serving_sql.REQUEST_FEATURES,
    serving.train_serve_parity: serving_sql.TRAIN_SERVE_PARITY,
    serving.form_option_coverage: serving_sql.FORM_OPTION_COVERAGE,
    serving.request_feature_shift: serving_sql.REQUEST_FEATURE_SHIFT,
    feed.stream_clean_listings: feed_sql.CLEANED_FEED,
    feed.stream_dedup_within_horizon: feed_sql.FRESH_CAPTURES,
    feed.stream_feed_features: feed_sql.FEED_FEATURES,
    feed.stream_daily_prices: feed_sql.DAILY_PRICES,
    feed.stream_null_monitor: feed_sql.DAILY_MISSING_VALUES,
    feed.stream_price_outliers: feed_sql.PRICE_ALERTS,
    requests.stream_request_outcomes: requests_sql.HOURLY_REQUEST_OUTCOMES,
}


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=attrgetter("__name__"))


@parametrize_jobs(*SQL_BY_JOB)
def test_matches_sql_on_edge_cases_and_hot_keys(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@pytest.mark.usefixtures("small_tasks")
@parametrize_jobs(
    cleaning.clean_listings_strict,
    exploration.category_value_counts,
    prices.neighbourhood_price_profile,
    prices.repeated_outlier_trim,
    diagnostics.best_trial_parameters,
)
def test_matches_sql_when_groups_span_multiple_tasks(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


@parametrize_jobs(
    cleaning.cleaning_report,
    exploration.null_analysis_report,
    exploration.numeric_percentiles,
    exploration.eda_report,
    prices.model_eda_report,
    features.union_encoded_scrapes,
    splits.split_balance,
    feed.stream_price_outliers,
)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, SQL_BY_JOB[job])


@parametrize_jobs(
    exploration.describe_numeric,
    exploration.correlation_matrix,
    prices.price_log_evaluation,
)
def test_matches_sql_on_constant_columns(spark, sample_dir, tmp_path, job):
    data_dir = write_tables(
        sample_dir,
        tmp_path,
        listings=[make_listing(seq, banyo_sayisi=0.1) for seq in range(7)],
    )
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
