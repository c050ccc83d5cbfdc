"""Checks of delivered files, sources of gold values and tests of cause, on made-up and given rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from landing_fixtures import interest_file, price_file, ts, write_landing
from tickweave.plans import causality, deliveries, lineage
from tickweave.plans import series as series_plans
from tickweave.plans import silver as silver_plans
from tickweave.sources.landing import Landing

SUNDAY = dt.date(2020, 1, 5)


def test_delivery_check_finds_made_up_files_in_other_units(spark, scratch):
    files = [price_file(1, "XYZ", "AAA", ts("2024-02-01")), price_file(2, "XYZ", "AAA", ts("2024-02-02")),
             price_file(3, "XYZ", "AAA", ts("2024-02-02")), price_file(4, "XYZ", "AAA", ts("2024-02-03")),
             price_file(5, "XYZ", None, ts("2024-02-04")), price_file(6, "QQQ", "AAA", ts("2024-02-05"))]
    lines = [(1, n, "XYZ", f"2024-01-{n:02d}", "10") for n in range(2, 6)]
    lines += [(2, 2, "XYZ", "2024-01-05", "7"), (2, 3, "XYZ", "2024-01-05", "1000"),  # the later line counts
              (2, 4, "XYZ", "2024-01-04", "10"), (2, 5, "XYZ", "2024-01-03", "-1")]
    lines += [(3, 2, "XYZ", "2024-01-03", "5"), (3, 3, "XYZ", "2024-01-08", "30")]  # the 3rd has lost its price
    lines += [(4, 2, "XYZ", "2024-01-06", "50"), (4, 3, "XYZ", "2024-01-07", "60"), (4, 4, "XYZ", "2024-01-20", "0")]
    lines += [(5, 2, "XYZ", "2024-01-02", "10")]
    got = deliveries.price_delivery_check(Landing(spark, write_landing(spark, f"{scratch}/t", files, lines, [])))
    rows = {r.file_id: tuple(r)[3:] for r in got.collect()}
    assert rows == {1: (4, 0, 0, None, None), 2: (2, 2, 1, 0, pytest.approx(50.5)),
                    3: (2, 0, 0, 1, pytest.approx(0.5)),  # beside the 2nd and the 4th, both at 10
                    4: (2, 0, 0, 1, pytest.approx((0.05 + 2) / 2)),
                    5: (0, 0, 0, None, None), 6: (0, 0, 0, None, None)}


def test_lineage_splits_the_share_of_made_up_filled_prices(spark, scratch):
    files = [price_file(1, "XYZ", "AAA", ts("2024-02-01")), interest_file(2, "XYZ", ts("2024-02-01"))]
    prices = [(1, 2, "XYZ", "2024-01-05", "10"), (1, 3, "XYZ", "2024-01-06", "-1"), (1, 4, "XYZ", "2024-01-07", "20"),
              (1, 5, "XYZ", "2024-01-08", "40")]
    landing = Landing(spark, write_landing(spark, f"{scratch}/t", files, prices, [(2, 9, "XYZ", "2024-01-07", "3")]))
    got = {(r.feed, r.file_id, r.line_no): r.weight for r in lineage.gold_lineage(landing).collect()}
    assert got == {("interest", 2, 9): 1.0, ("price", 1, 2): pytest.approx(4 / 9), ("price", 1, 4): pytest.approx(4 / 9),
                   ("price", 1, 5): pytest.approx(1 / 9)}


def plain_causality(weekly, interest):
    """The same tests by loops over dictionaries and normal equations."""
    level = {(r.asset, r.venue, r.week): np.log(r.last_price) for r in weekly if (r.last_price or 0) > 0}
    value = {(r.asset, r.week): float(r.interest) for r in interest}
    week = dt.timedelta(days=7)
    found = {}
    for asset, venue in {k[:2] for k in level}:
        def move(w):
            return level.get((asset, venue, w), np.nan) - level.get((asset, venue, w - week), np.nan)

        def change(w):
            return value.get((asset, w), np.nan) - value.get((asset, w - week), np.nan)
        for direction, own, other in (("interest_to_price", move, change), ("price_to_interest", change, move)):
            weeks = {k[2] + d * week for k in level if k[:2] == (asset, venue) for d in range(4)}
            rows = np.array([[own(w), 1, own(w - week), own(w - 2 * week), other(w - week), other(w - 2 * week)]
                             for w in weeks]).reshape(-1, 6)
            rows = rows[~np.isnan(rows).any(axis=1)]
            if len(rows) < 52:
                continue
            y, x = rows[:, 0], rows[:, 1:] / np.abs(rows[:, 1:]).max(axis=0)
            left = [np.sum((y - a @ np.linalg.solve(a.T @ a, a.T @ y)) ** 2) for a in (x[:, :3], x)]
            found[asset, venue, direction] = len(rows), (left[0] - left[1]) / 2 / (left[1] / (len(rows) - 5))
    return found


def test_causality_equals_plain_loops(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/sf0.01")
    weekly, interest = series_plans.weekly_ohlc_prices(landing), silver_plans.silver_interest(landing)
    got = causality.interest_causality_test(weekly, interest).collect()
    expected = plain_causality(weekly.collect(), interest.collect())
    assert expected and {tuple(r[:3]): (r.n, pytest.approx(r.f, rel=1e-6, abs=1e-9)) for r in got} == expected
    for r in got:  # the density of the F distribution beyond f, in small steps of u = 1 / (1 + x)
        free, u = r.n - 5, (np.arange(200_000) + 0.5) / 200_000 / (1 + r.f)
        density = (1 + 2 * (1 / u - 1) / free) ** (-(free + 2) / 2)
        assert r.p_value == pytest.approx(np.mean(density / u ** 2) / (1 + r.f), rel=1e-4)


def test_causality_on_made_up_series(spark):
    rng = np.random.default_rng(3)
    steps = rng.integers(-9, 10, 200)
    interest = 500 + np.cumsum(steps)
    level = np.cumsum(np.r_[0, steps[:-1]] * 0.01 + rng.normal(scale=0.01, size=200))  # follows a week later
    days = [SUNDAY + dt.timedelta(days=7 * n) for n in range(200)]
    weekly = [("LED", None, d, float(np.exp(p))) for d, p in zip(days, level)]
    weekly += [("FLAT", "AAA", d, 2.0) for d in days] + [("NEW", "AAA", d, 2.0 + d.day) for d in days[:54]]
    weeks = [(a, d, int(i)) for a in ("LED", "FLAT", "NEW") for d, i in zip(days, interest)]
    got = {(r.asset, r.direction): r for r in causality.interest_causality_test(
        spark.createDataFrame(weekly, "asset string, venue string, week date, last_price double"),
        spark.createDataFrame(weeks, "asset string, week date, interest int")).collect()}
    assert got["LED", "interest_to_price"].p_value < 1e-9 < 0.001 < got["LED", "price_to_interest"].p_value
    assert got["LED", "interest_to_price"].n == 197
    for direction in ("interest_to_price", "price_to_interest"):  # prices that never move allow no fit
        assert got["FLAT", direction].f is None and got["FLAT", direction].p_value is None
    # 54 weeks: 51 moves with two before them, but one more week of interest after the last price
    assert ("NEW", "interest_to_price") not in got and got["NEW", "price_to_interest"].n == 52
