"""Physical plans: keyed windows, pruned scans, no Python on the hot path."""

from __future__ import annotations

import pytest

from tickweave.plans import analytics
from tickweave.plans import gold as gold_plans
from tickweave.plans import silver as silver_plans
from tickweave.sources.landing import Landing


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    return Landing(spark, f"{data_dir}/sf0.01")


def test_silver_and_gold_plans_are_keyed_and_jvm_only(landing):
    gold = gold_plans.gold_from_silver(silver_plans.silver_prices(landing),
                                       silver_plans.silver_interest(landing))
    text = plan_text(gold)
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_price_scan_reads_only_needed_columns(landing):
    text = plan_text(silver_plans.silver_prices(landing))
    scan = [line for line in text.splitlines() if "price_lines" in line and "ReadSchema" in line]
    assert scan, text
    assert "open" not in scan[0] and "volume" not in scan[0] and "change_pct" not in scan[0]


def test_venue_lookup_is_broadcast_after_size_check(landing):
    text = plan_text(silver_plans.silver_prices(landing))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_gold_shuffles_only_for_its_series_window_and_its_week_join(spark, data_dir, scratch):
    from tickweave.sinks.parquet import write_layer
    landing = Landing(spark, f"{data_dir}/sf0.001")
    prices = write_layer(silver_plans.silver_prices(landing), f"{scratch}/prices")
    interest = write_layer(silver_plans.silver_interest(landing), f"{scratch}/interest")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(gold_plans.gold_from_silver(prices, interest))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # One for the moving average and one for each side of the join.
    assert text.count("Exchange hashpartitioning") == 3
    assert text.count("Window [") == 1


def test_panel_groups_its_rows_by_day_only(landing):
    silver = landing.spark.createDataFrame(
        [("XYZ", "AAA", 1, 10.0), ("XYZ", "BBB", 1, 11.0), ("XYZ", "AAA", 2, None)],  # made-up prices
        "asset string, venue string, date int, price double")
    panel = analytics.cross_asset_daily_panel(silver, ["AAA", "BBB"])
    assert plan_text(panel).count("HashAggregate(") == 2  # within the tasks, and after one exchange
    assert sorted(map(tuple, panel.collect())) == [("XYZ", 1, 10.0, 11.0), ("XYZ", 2, None, None)]
