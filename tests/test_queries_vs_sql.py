"""Each published query against its DuckDB restatement over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from tickweave.plans import jobs
from tickweave.plans import expected_sql as sql

CASES = {
    "silver_prices": (jobs.silver_prices, sql.SILVER_PRICES_SQL),
    "silver_interest": (jobs.silver_interest, sql.SILVER_INTEREST_SQL),
    "gold_price_interest": (jobs.gold_price_interest, sql.GOLD_PRICE_INTEREST_SQL),
    "price_quarantine": (jobs.price_quarantine, sql.PRICE_QUARANTINE_SQL),
    "interest_quarantine": (jobs.interest_quarantine, sql.INTEREST_QUARANTINE_SQL),
    "join_nearest_week": (jobs.join_nearest_week, sql.JOIN_NEAREST_WEEK_SQL),
    "weekly_resample": (jobs.weekly_resample, sql.WEEKLY_RESAMPLE_SQL),
    "moving_avg_days": (jobs.moving_avg_days, sql.MOVING_AVG_DAYS_SQL),
    "gold_nearest_week": (jobs.gold_nearest_week, sql.GOLD_NEAREST_WEEK_SQL),
    "gold_weekly_resampled": (jobs.gold_weekly_resampled, sql.GOLD_WEEKLY_RESAMPLED_SQL),
    "densify_daily_calendar": (jobs.densify_daily_calendar, sql.DENSIFY_DAILY_CALENDAR_SQL),
    "impute_calendar_days": (jobs.impute_calendar_days, sql.IMPUTE_CALENDAR_DAYS_SQL),
    "weekly_ohlc": (jobs.weekly_ohlc, sql.WEEKLY_OHLC_SQL),
    "monthly_resample": (jobs.monthly_resample, sql.MONTHLY_RESAMPLE_SQL),
    "price_validation_report": (jobs.price_validation_report, sql.PRICE_VALIDATION_REPORT_SQL),
    "interest_validation_report": (jobs.interest_validation_report,
                                   sql.INTEREST_VALIDATION_REPORT_SQL),
    "series_coverage": (jobs.series_coverage, sql.SERIES_COVERAGE_SQL),
    "price_calendar_gaps": (jobs.price_calendar_gaps, sql.PRICE_CALENDAR_GAPS_SQL),
    "price_revisions": (jobs.price_revisions, sql.PRICE_REVISIONS_SQL),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "repeated_price_lines": (jobs.repeated_price_lines, sql.REPEATED_PRICE_LINES_SQL),
    "gold_unmatched_weeks": (jobs.gold_unmatched_weeks, sql.GOLD_UNMATCHED_WEEKS_SQL),
    "price_format_profile": (jobs.price_format_profile, sql.PRICE_FORMAT_PROFILE_SQL),
    "asset_reference_check": (jobs.asset_reference_check, sql.ASSET_REFERENCE_CHECK_SQL),
    "silver_prices_as_of": (jobs.silver_prices_as_of, sql.SILVER_PRICES_SQL),
    "price_interest_correlation": (jobs.price_interest_correlation,
                                   sql.PRICE_INTEREST_CORRELATION_SQL),
    "lagged_interest_correlation": (jobs.lagged_interest_correlation,
                                    sql.LAGGED_INTEREST_CORRELATION_SQL),
    "interest_peak_weeks": (jobs.interest_peak_weeks, sql.INTEREST_PEAK_WEEKS_SQL),
    "interest_yearly_profile": (jobs.interest_yearly_profile, sql.INTEREST_YEARLY_PROFILE_SQL),
    "gold_rollup_asset_year": (jobs.gold_rollup_asset_year, sql.GOLD_ROLLUP_ASSET_YEAR_SQL),
    "gold_week_over_week": (jobs.gold_week_over_week, sql.GOLD_WEEK_OVER_WEEK_SQL),
    "venue_consensus_price": (jobs.venue_consensus_price, sql.VENUE_CONSENSUS_PRICE_SQL),
    "price_spike_outliers": (jobs.price_spike_outliers, sql.PRICE_SPIKE_OUTLIERS_SQL),
    "smoothed_prices": (jobs.smoothed_prices, sql.SMOOTHED_PRICES_SQL),
    "price_interest_regression": (jobs.price_interest_regression,
                                  sql.PRICE_INTEREST_REGRESSION_SQL),
    "raw_ingest": (jobs.raw_ingest, sql.RAW_INGEST_SQL),
    "warehouse_load": (jobs.warehouse_load, sql.GOLD_PRICE_INTEREST_SQL),
    "warehouse_split": (jobs.warehouse_split, sql.WAREHOUSE_SPLIT_SQL),
    "warehouse_upsert": (jobs.warehouse_upsert, sql.GOLD_PRICE_INTEREST_SQL),
    "raw_to_warehouse": (jobs.raw_to_warehouse, sql.RAW_TO_WAREHOUSE_SQL),
    "silver_prices_incremental": (jobs.silver_prices_incremental, sql.SILVER_PRICES_SQL),
    "silver_interest_incremental": (jobs.silver_interest_incremental, sql.SILVER_INTEREST_SQL),
    "gold_incremental_refresh": (jobs.gold_incremental_refresh, sql.GOLD_PRICE_INTEREST_SQL),
    "asset_interest_similarity": (jobs.asset_interest_similarity,
                                  sql.ASSET_INTEREST_SIMILARITY_SQL),
    "price_typed": (jobs.price_typed, sql.PRICE_LINES_TYPED_SQL),
    "sentinel_to_null": (jobs.sentinel_to_null, sql.PRICE_LINES_SENTINEL_NULL_SQL),
    "interest_typed": (jobs.interest_typed, sql.INTEREST_LINES_TYPED_SQL),
    "drop_incomplete": (jobs.drop_incomplete, sql.INTEREST_LINES_COMPLETE_SQL),
    "join_exact_date": (jobs.join_exact_date, sql.SMOOTHED_PRICES_ON_INTEREST_WEEKS_SQL),
    "silver_candles": (jobs.silver_candles, sql.SILVER_CANDLES_SQL),
    "withdraw_deliveries": (jobs.withdraw_deliveries, sql.GOLD_WITHOUT_WITHDRAWN_FILES_SQL),
    "asset_class_index": (jobs.asset_class_index, sql.ASSET_CLASS_INDEX_SQL),
    "interest_strategy_backtest": (jobs.interest_strategy_backtest, sql.INTEREST_STRATEGY_BACKTEST_SQL),
    "interest_surge_prices": (jobs.interest_surge_prices, sql.INTEREST_SURGE_PRICES_SQL),
    "gold_lineage": (jobs.gold_lineage, sql.GOLD_LINEAGE_SQL),
    "price_delivery_check": (jobs.price_delivery_check, sql.PRICE_DELIVERY_CHECK_SQL),
}

KEYS = {
    "gold_lineage": ("asset", "venue", "date", "feed", "file_id", "line_no"), "price_delivery_check": ("file_id",),
    "interest_surge_prices": ("asset", "venue", "offset_weeks"),
    "price_quarantine": ("file_id", "line_no"), "interest_quarantine": ("file_id", "line_no"),
    "raw_ingest": ("file_id",), "price_validation_report": ("file_id",),
    "interest_validation_report": ("file_id",), "late_arrivals": ("file_id",),
    "price_format_profile": ("file_id", "date_format"), "asset_reference_check": ("asset",),
    "raw_to_warehouse": ("stage",),
    "price_typed": ("file_id", "line_no"), "sentinel_to_null": ("file_id", "line_no"),
    "interest_typed": ("file_id", "line_no"), "drop_incomplete": ("file_id", "line_no"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, scale):
    func, statement = CASES[name]
    root = f"{data_dir}/{scale}"
    got = func(spark, root)
    expected = duckdb_result(statement, root)
    columns = got.columns
    keys = KEYS.get(name, tuple(columns))
    assert_same_rows(got, expected, columns, keys)
