"""Golden cases for the window, join, resample and calendar operators.

Series below are made up for the tests; days are in January 2024 unless
stated otherwise.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickweave.operators.align import join_exact_date, join_nearest_week
from tickweave.operators.cleaning import impute_centered_mean, sentinel_to_null
from tickweave.operators.fill import fill_rounds, iterative_fill
from tickweave.operators.rolling import moving_avg_days, moving_avg_rows, resample, weekly_ohlc

KEYS = ("asset", "venue")


def day(d: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, d)


def series(spark, values, days=None):
    days = days or list(range(1, len(values) + 1))
    rows = [("XYZ", "AAA", day(d), None if v is None else float(v)) for d, v in zip(days, values)]
    return spark.createDataFrame(rows, "asset string, venue string, date date, price double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


@pytest.mark.parametrize("raw,expected", [
    ([-1, 20, 40], [30, 20, 40]),
    ([10, -1, -1, -1, -1, -1, 70], [10, 10, 10, None, 70, 70, 70]),
    ([-1, None], [None, None]),
    ([0, -2, 8], [0, -2, 8]),
])
def test_sentinel_then_centered_fill(spark, raw, expected):
    df = sentinel_to_null(series(spark, raw), "price", -1)
    got = ordered(impute_centered_mean(df, KEYS, "date", "price", 2), "price")
    assert got == expected


def test_end_to_end_golden_series(spark):
    raw = [30, 60, -1, 120, 150, 180, 210, 240, None, -1, 330, 360, 390, 420]
    filled = impute_centered_mean(sentinel_to_null(series(spark, raw), "price", -1),
                                  KEYS, "date", "price", 2)
    assert ordered(filled, "price") == [30, 60, 90, 120, 150, 180, 210, 240, 260, 310, 330,
                                        360, 390, 420]
    smoothed = moving_avg_rows(filled, KEYS, "date", "price", 10, "price_ma")
    weekly = spark.createDataFrame(
        [("XYZ", day(31, 12, 2023), 5), ("XYZ", day(7), 40), ("XYZ", day(14), 60),
         ("XYZ", day(21), None)], "asset string, week date, interest int").where(
        F.col("interest").isNotNull())
    gold = join_exact_date(smoothed, weekly, keys=("asset",))
    got = {r["date"]: (r["price_ma"], r["interest"]) for r in gold.collect()}
    assert got == {day(7): (120.0, 40), day(14): (285.0, 60)}
    weeks = {r["week"]: (r["price_avg"], r["n_obs"])
             for r in resample(filled, KEYS, "date", "price", "week").collect()}
    assert weeks == {day(31, 12, 2023): (105.0, 6), day(7): (300.0, 7), day(14): (420.0, 1)}


def test_row_frame_and_calendar_frame(spark):
    df = series(spark, [10, 20, 60], days=[1, 2, 11])
    assert ordered(moving_avg_rows(df, KEYS, "date", "price", 2, "m"), "m") == [10, 15, 40]
    assert ordered(moving_avg_rows(series(spark, [10, None, 30]), KEYS, "date", "price", 10, "m"),
                   "m") == [10, 10, 20]
    assert ordered(moving_avg_rows(df, KEYS, "date", "price", 10, "m"), "m") == [10, 15, 30]
    assert ordered(moving_avg_days(df, KEYS, "date", "price", 10, "m"), "m") == [10, 15, 40]


def test_rows_and_days_agree_on_gapless_series(spark):
    values = [float(v) for v in np.random.default_rng(3).integers(1, 100, 40)]
    days = list(range(1, 41))
    rows = [("XYZ", "AAA", day(1) + dt.timedelta(days=d - 1), v) for d, v in zip(days, values)]
    df = spark.createDataFrame(rows, "asset string, venue string, date date, price double")
    a = ordered(moving_avg_rows(df, KEYS, "date", "price", 10, "m"), "m")
    b = ordered(moving_avg_days(df, KEYS, "date", "price", 10, "m"), "m")
    assert a == pytest.approx(b)


def test_nearest_week_tolerance_and_ties(spark):
    daily = series(spark, [1, 2, 3], days=[10, 11, 18])
    weekly = spark.createDataFrame([("XYZ", day(7), 70), ("XYZ", day(14), 140)],
                                   "asset string, week date, interest int")
    got = {r["date"]: r["week"] for r in join_nearest_week(
        daily, weekly, ("asset",), 3).collect()}
    assert got == {day(10): day(7), day(11): day(14)}
    tie = series(spark, [1], days=[14])
    weekly2 = spark.createDataFrame([("XYZ", day(7), 70), ("XYZ", day(21), 210)],
                                    "asset string, week date, interest int")
    got2 = join_nearest_week(tie, weekly2, ("asset",), 7).collect()
    assert [(r["date"], r["week"]) for r in got2] == [(day(14), day(7))]


def test_nearest_week_with_zero_tolerance_is_exact_match(spark):
    daily = series(spark, [1, 2, 3, 4], days=[6, 7, 8, 14])
    weekly = spark.createDataFrame([("XYZ", day(7), 70), ("XYZ", day(14), 140)],
                                   "asset string, week date, interest int")
    near = join_nearest_week(daily, weekly, ("asset",), 0)
    exact = join_exact_date(daily, weekly, ("asset",))
    assert sorted((r["date"], r["interest"]) for r in near.collect()) == sorted(
        (r["date"], r["interest"]) for r in exact.collect())


def test_weekly_ohlc_ignores_missing_prices(spark):
    df = series(spark, [None, 5, 9, 2, None], days=[7, 8, 9, 10, 13])
    row = weekly_ohlc(df, KEYS, "date", "price").first()
    assert (row["first_price"], row["high"], row["low"], row["last_price"], row["n_days"]) == (
        5.0, 9.0, 2.0, 2.0, 5)


def brute_force_rounds(values, radius=2):
    """Plain-Python restatement of the repeated neighbour fill."""
    v = [None if x is None else float(x) for x in values]
    rounds = [0 if x is not None else None for x in v]
    k = 0
    while True:
        new = list(v)
        changed = False
        for i, x in enumerate(v):
            if x is not None:
                continue
            nb = [v[j] for j in range(max(0, i - radius), min(len(v), i + radius + 1))
                  if j != i and v[j] is not None]
            if nb:
                total = 0.0
                for y in nb:
                    total += y
                new[i] = total / len(nb)
                rounds[i] = k + 1
                changed = True
        if not changed:
            return v, rounds
        v = new
        k += 1


@pytest.mark.parametrize("values", [
    [10, None, None, None, None, None, None, None, None, 90],
    [None, None, None, 4, None],
    [None, None],
    [1, 2, 3],
    [None, 5, None, None, None, None, None, None, None, None, None, None, None, None, 7, None],
])
def test_fill_rounds_matches_brute_force(values):
    arr = np.array([np.nan if x is None else x for x in values], dtype=float)
    got, rounds = fill_rounds(arr)
    exp, exp_rounds = brute_force_rounds(values)
    assert [None if np.isnan(x) else x for x in got] == exp
    assert [None if r < 0 else int(r) for r in rounds] == exp_rounds


def test_iterative_fill_first_round_is_single_pass(spark):
    values = [10, None, None, None, None, None, None, 70, None, 5]
    df = series(spark, values)
    rounds = iterative_fill(df, KEYS, "date", "price")
    single = impute_centered_mean(df, KEYS, "date", "price", 2)
    r1 = {r["date"]: r["price"] for r in rounds.where(F.col("round_filled") <= 1).collect()}
    s1 = {r["date"]: r["price"] for r in single.where(F.col("price").isNotNull()).collect()}
    assert r1 == s1
    assert all(r["price"] is not None for r in rounds.collect())


def test_iterative_gap_fill_matches_brute_force_on_landing_tables(spark, data_dir):
    import pandas as pd
    from tickweave.plans import series as series_plans
    from tickweave.plans import silver as silver_plans
    from tickweave.sources.landing import Landing
    landing = Landing(spark, f"{data_dir}/sf0.001")
    got = {(r["asset"], r["venue"], r["date"]): (r["price"], r["round_filled"])
           for r in series_plans.iterative_gap_fill(landing).collect()}
    unfilled = silver_plans.silver_prices_unfilled(landing).toPandas()
    n = 0
    for (asset, venue), grp in unfilled.groupby(["asset", "venue"], dropna=False):
        grp = grp.sort_values("date")
        values = [None if pd.isna(x) else float(x) for x in grp["price"]]
        exp, rounds = brute_force_rounds(values)
        venue = None if pd.isna(venue) else venue
        for d, e, r in zip(grp["date"], exp, rounds):
            price, rnd = got[(asset, venue, d)]
            assert rnd == r
            assert (price is None and e is None) or price == pytest.approx(e, rel=1e-12)
            n += 1
    assert n == len(got)


def test_latest_per_key_sorts_only_after_the_shuffle(spark):
    """Splits of the scan are not sorted, so that their size does not decide the memory of a task."""
    from tickweave.operators.cleaning import latest_per_key
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("b", 1, "y")], "k string, n int, v string")
    kept = latest_per_key(rows, ("k",), ("n",), ("v",))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Sort")
    assert sorted(map(tuple, kept.collect())) == [("a", 2, None), ("b", 1, "y")]
