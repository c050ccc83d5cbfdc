"""Past states, changes and withdrawn deliveries, compared with rebuilds from fewer files."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from landing_fixtures import interest_file, price_file, ts, write_landing
from tickweave.operators.fill import fill_changes
from tickweave.plans import history, incremental
from tickweave.plans import gold as gold_plans
from tickweave.plans import silver as silver_plans
from tickweave.sources.landing import Landing

GOLD = ["asset", "venue", "date", "price_ma", "interest"]
SILVER = ["asset", "venue", "date", "price"]


def rebuilt_gold(landing, condition):
    files = landing.feed_files.where(condition)
    return gold_plans.gold_from_silver(silver_plans.silver_prices(landing, files=files),
                                       silver_plans.silver_interest(landing, files=files)).select(*GOLD)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up deliveries of few days with many missing prices, landed in any order."""
    random.seed(11)
    files, lines, weeks = [], [], []
    for k in range(1, 31):
        asset, landed = random.choice(["XYZ", "QQQ"]), ts(f"2024-03-{random.randint(1, 12):02d}")
        if k % 5 == 0:
            files.append(interest_file(k, asset, landed))
            weeks += [(k, n, asset, f"2024-01-{7 * n:02d}", str(random.randint(1, 9))) for n in (1, 2, 3)]
            continue
        files.append(price_file(k, asset, "AAA", landed))
        for n in range(2, random.randint(3, 8)):
            day = random.choice([*range(1, 13), 20, 21, 28])
            lines.append((k, n, asset, f"2024-01-{day:02d}", random.choice(["-1", "-1", "n/a", "5", "8", "13"])))
    return Landing(spark, write_landing(spark, str(tmp_path_factory.mktemp("landing") / "t"), files, lines, weeks))


def assert_history(landing, moments):
    states = history.silver_prices_history(landing).toPandas()
    assert not states.duplicated(["asset", "venue", "date", "known_from"]).any()
    for moment in moments:
        held = states[(states.known_from <= moment) & ~(states.known_to <= moment)]
        frame = landing.spark.createDataFrame(
            [(a, v, d, None if pd.isna(p) else p) for a, v, d, p in held[SILVER].itertuples(index=False)],
            "asset string, venue string, date date, price double")
        assert_same_rows(frame, silver_plans.silver_prices_as_of(landing, moment).toPandas(), SILVER, SILVER[:3])
    after = states.sort_values(["asset", "venue", "date", "known_from"])
    again = after.groupby(["asset", "venue", "date"], dropna=False).price.shift().sub(after.price).abs()
    assert not (again < 1e-12).any()  # neighbouring states differ


def test_history_holds_every_past_state_of_made_up_deliveries(made_up):
    assert_history(made_up, [ts(f"2024-03-{day:02d}", hour) for day in range(1, 13) for hour in (11, 12)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_holds_past_states(spark, data_dir, scale):
    landing = Landing(spark, f"{data_dir}/{scale}")
    landed = sorted(r["landed_at"] for r in landing.feed_files.select("landed_at").distinct().collect())
    assert_history(landing, [landed[len(landed) * k // 5] for k in range(1, 5)] + [landed[-1]])


@pytest.mark.parametrize("source", ["made_up", "sf0.01", "odd"])
def test_change_feed_turns_old_gold_into_new(spark, data_dir, made_up, source):
    landing = made_up if source == "made_up" else Landing(spark, f"{data_dir}/{source}")
    since = "2024-03-06T12:00:00Z" if source == "made_up" else "2025-01-15T00:00:00Z"
    old = rebuilt_gold(landing, F.col("landed_at") <= F.lit(since).cast("timestamp"))
    feed = history.gold_change_feed(landing, since)
    changes = {tuple(r[:3]): r for r in feed.collect()}
    assert changes
    before = {tuple(r[:3]): r for r in old.collect()}
    now = {tuple(r[:3]): r for r in rebuilt_gold(landing, F.lit(True)).collect()}
    for key, row in now.items():
        was = before.get(key)
        same = was and was.interest == row.interest and was.price_ma == pytest.approx(row.price_ma, rel=1e-9)
        assert (key in changes) == (not same)
        if not same:
            got = changes[key]
            assert got.change == ("update" if was else "insert") and got.interest == row.interest
            assert got.price_ma == pytest.approx(row.price_ma)
            assert got.old_price_ma == (pytest.approx(was.price_ma) if was else None)
            assert got.old_interest == (was.interest if was else None)
    assert set(changes) <= set(now)
    assert history.gold_change_feed(landing, "2100-01-01T00:00:00Z").count() == 0


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_withdrawn_files_leave_no_trace(spark, data_dir, scratch, made_up, source):
    landing = made_up if source == "made_up" else Landing(spark, f"{data_dir}/{source}")
    cuts = incremental.landing_cutoffs(landing, 2)
    job = incremental.GoldIncrementalRefresh(landing, f"{scratch}/gold")
    job.run(cuts[0])  # some of the withdrawn files have not been processed yet
    chosen = F.col("file_id") % 3 == 0
    withdrawn = landing.feed_files.where(chosen)
    job.withdraw(withdrawn)
    job.run()
    expected = rebuilt_gold(landing, ~chosen).toPandas()
    assert_same_rows(job.table(), expected, GOLD, GOLD[:3])
    job.withdraw(withdrawn)
    job.withdraw(withdrawn.where("false"))
    assert_same_rows(job.table(), expected, GOLD, GOLD[:3])
    prices = silver_plans.silver_prices(landing, files=landing.feed_files.where(~chosen)).toPandas()
    assert_same_rows(job.prices.table(), prices, SILVER, SILVER[:3])


def test_an_asset_whose_files_are_all_withdrawn_is_gone(made_up, scratch):
    job = incremental.GoldIncrementalRefresh(made_up, f"{scratch}/gold")
    job.run()
    other = {tuple(r) for r in job.table().where("asset = 'QQQ'").collect()}
    job.withdraw(made_up.feed_files.where("asset = 'XYZ'"))
    assert {tuple(r) for r in job.table().collect()} == other and other
    assert job.prices.table().where("asset = 'XYZ'").isEmpty()


def test_fill_changes_follow_every_delivery():
    """Made-up changes of one series, compared with a fill of all its rows after each moment."""
    rng = np.random.default_rng(5)
    changes = {(int(d), int(m)): float(rng.choice([np.nan, np.nan, 3.0, 5.0, 9.0]))
               for d, m in zip(rng.integers(0, 60, 400), rng.integers(0, 80, 400))}
    day, moment = (np.array(column) for column in zip(*changes))
    told = {}
    for d, m, fill in zip(*fill_changes(day, moment, np.array(list(changes.values())))):
        told.setdefault(int(m), {})[int(d)] = fill
    held, fills = {}, {}
    for m in range(80):
        held |= {d: value for (d, at), value in changes.items() if at == m}
        fills |= told.get(m, {})
        days = sorted(held)
        for k, d in enumerate(days):
            if np.isnan(held[d]):
                near = [held[x] for x in days[max(k - 2, 0):k + 3] if not np.isnan(held[x])]
                assert fills[d] == pytest.approx(np.mean(near) if near else np.nan, nan_ok=True)


def test_history_of_a_series_delivered_day_by_day(spark, tmp_path):
    """Made-up files that each bring one day, far apart first: no gap may be paired with all days."""
    days = [str(np.datetime64("2010-01-01") + (k * 373) % 1000) for k in range(1000)]
    files = [price_file(k, "XYZ", "AAA", ts("2024-01-01", k)) for k in range(1000)]
    lines = [(k, 1, "XYZ", day, "-1" if k % 3 else "5") for k, day in enumerate(days)]
    landing = Landing(spark, write_landing(spark, str(tmp_path / "t"), files, lines, [(1, 1, "XYZ", None, None)]))
    states = history.silver_prices_history(landing)
    assert_same_rows(states.where("known_to IS NULL").select(*SILVER), silver_plans.silver_prices(landing).toPandas(),
                     SILVER, SILVER[:3])
