"""Estimates, samples and models, checked against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickweave.functions.text import names_term, normalise_text
from tickweave.operators.similarity import top_correlated
from tickweave.plans import analytics, models
from tickweave.plans import gold as gold_plans
from tickweave.plans import silver as silver_plans
from tickweave.sources.landing import Landing


@pytest.fixture(scope="module")
def landing01(spark, data_dir):
    return Landing(spark, f"{data_dir}/sf0.01")


def brute_top(df: pd.DataFrame, k=5, min_shared=52):
    wide = df.pivot(index="week", columns="asset", values="interest")
    out = {}
    for a in wide.columns:
        cands = []
        for b in wide.columns:
            if a == b:
                continue
            both = wide[[a, b]].dropna()
            if len(both) < min_shared or both[a].var() == 0 or both[b].var() == 0:
                continue
            cands.append((-both[a].corr(both[b]), b, len(both)))
        out[a] = [(b, -nr, n) for nr, b, n in sorted(cands)[:k]]
    return out


def test_similarity_exact_across_blocks(spark):
    rng = np.random.default_rng(11)
    weeks = [dt.date(2020, 1, 5) + dt.timedelta(days=7 * i) for i in range(80)]
    base = rng.normal(size=80).cumsum()
    rows = []
    # Made-up weekly curves: shared trend plus noise, with some weeks missing.
    for a in range(9):
        noise = rng.normal(scale=0.3 + a * 0.2, size=80)
        vals = np.round((base * (1 if a % 3 else -1) + noise) * 10 + 50)
        for w, v in zip(weeks, vals):
            if rng.random() > 0.1:
                rows.append((f"A{a}", w, int(v)))
    rows += [("FLAT", w, 5) for w in weeks]
    df = spark.createDataFrame(rows, "asset string, week date, interest int")
    got = top_correlated(df, "asset", "week", "interest", k=5, min_shared=52, n_blocks=4,
                         chunk_rows=2)
    got_map = {}
    for r in got.orderBy("key", "rank").collect():
        got_map.setdefault(r["key"], []).append((r["other"], r["r"], r["n_shared"]))
    exp = brute_top(pd.DataFrame(rows, columns=["asset", "week", "interest"]))
    assert set(got_map) == {a for a, v in exp.items() if v}
    for a, partners in exp.items():
        if not partners:
            continue
        assert [p[0] for p in got_map[a]] == [p[0] for p in partners]
        assert [p[2] for p in got_map[a]] == [p[2] for p in partners]
        assert [p[1] for p in got_map[a]] == pytest.approx([p[1] for p in partners], abs=1e-9)


def _rank_ok(values, q, got, slack=0.01):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = max(1, slack * n)
    positions = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(p - target) <= tol for p in positions)


def test_approx_quantiles_within_rank_error(landing01):
    silver = silver_plans.silver_prices(landing01).cache()
    est = analytics.approx_price_quantiles(silver).toPandas()
    exact = silver.where(F.col("price").isNotNull()).toPandas()
    for row in est.itertuples():
        vals = exact[(exact.asset == row.asset) & (exact.venue == row.venue)].price.tolist()
        assert row.n_prices == len(vals)
        for q, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert _rank_ok(vals, q, got)
        assert row.p05 <= row.p50 <= row.p95
    silver.unpersist()


def test_approx_interest_quartiles_within_rank_error(landing01):
    interest = silver_plans.silver_interest(landing01)
    est = analytics.approx_interest_quantiles(interest).toPandas()
    exact = interest.toPandas()
    for row in est.itertuples():
        vals = exact[exact.asset == row.asset].interest.tolist()
        assert row.n_weeks == len(vals)
        for q, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(vals, q, got)


def test_approx_distinct_days_close_to_exact(landing01):
    silver = silver_plans.silver_prices(landing01)
    est = {r["asset"]: r["n_days_est"] for r in analytics.approx_distinct_days(silver).collect()}
    exact = {r["asset"]: r["n"] for r in silver.groupBy("asset").agg(
        F.countDistinct("date").alias("n")).collect()}
    assert set(est) == set(exact)
    errs = [abs(est[a] - exact[a]) / exact[a] for a in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_audit_sample_is_repeatable_and_sized(spark, data_dir):
    silver = silver_plans.silver_prices(Landing(spark, f"{data_dir}/sf0.1")).cache()
    a = analytics.audit_sample_prices(silver, 0.01, seed=5)
    b = analytics.audit_sample_prices(silver.repartition(13), 0.01, seed=5)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    n = silver.count()
    f = 0.01
    assert abs(len(rows_a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    other_seed = sorted(map(tuple, analytics.audit_sample_prices(silver, 0.01, seed=6).collect()))
    assert other_seed != rows_a
    silver.unpersist()


def test_forecast_beats_persistence_with_one_row_per_asset_and_week(landing01):
    interest = silver_plans.silver_interest(landing01)
    gold = gold_plans.gold_from_silver(silver_plans.silver_prices(landing01), interest)
    pred = models.interest_forecast_next_week(gold, interest).toPandas()
    assert len(pred) == interest.count() and not pred.duplicated(["asset", "week"]).any()
    assert pred.prediction.notna().all()
    test = pred[pred.split == "test"]
    assert len(test) > 50
    mae_model = (test.prediction - test.next_interest).abs().mean()
    mae_naive = (test.interest - test.next_interest).abs().mean()
    assert mae_model < mae_naive


def test_clusters_separate_made_up_shapes(spark):
    weeks = [dt.date(2021, 1, 3) + dt.timedelta(days=7 * i) for i in range(60)]
    rows = []
    # Made-up curves: rising assets and seasonal assets.
    for a in range(4):
        rows += [(f"UP{a}", w, int(10 + i + a)) for i, w in enumerate(weeks)]
        rows += [(f"WAVE{a}", w, int(50 + 40 * math.sin(i / 3) + a)) for i, w in enumerate(weeks)]
    df = spark.createDataFrame(rows, "asset string, week date, interest int")
    got = {r["asset"]: r["cluster"] for r in models.asset_interest_clusters(df, k=2).collect()}
    assert len({got[f"UP{a}"] for a in range(4)}) == 1
    assert len({got[f"WAVE{a}"] for a in range(4)}) == 1
    assert got["UP0"] != got["WAVE0"]


def test_anomaly_model_flags_made_up_spike(spark):
    rng = np.random.default_rng(2)
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    prices = 100 * np.exp(np.cumsum(rng.normal(scale=0.01, size=200)))
    prices[120] *= 3  # a made-up bad tick
    rows = [("XYZ", "AAA", d, float(p)) for d, p in zip(days, prices)]
    df = spark.createDataFrame(rows, "asset string, venue string, date date, price double")
    flagged = {r["date"] for r in models.price_anomaly_model(df).where("is_anomaly").collect()}
    assert days[120] in flagged
    assert len(flagged) <= 4


def test_anomaly_model_scores_zero_and_negative_prices(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    noise = np.random.default_rng(4).normal(scale=0.01, size=60)
    prices = [float(p) for p in 100 * np.exp(np.cumsum(noise))]  # made-up series with bad ticks
    prices[0], prices[30], prices[31], prices[45] = -5.0, 0.0, None, -100.0
    df = spark.createDataFrame([("XYZ", "AAA", *row) for row in zip(days, prices)],
                               "asset string, venue string, date date, price double")
    got = {r["date"]: r for r in models.price_anomaly_model(df).collect()}
    assert [d for d in days if got[d]["score"] is None] == [days[31]]
    assert [d for d in days if got[d]["is_anomaly"]] == [days[0], days[30], days[45]]
    assert got[days[32]]["score"] < 6 and got[days[46]]["score"] < 6


def test_rescale_overlap_follows_whole_chains(spark):
    weeks = [dt.date(2022, 1, 2) + dt.timedelta(days=7 * i) for i in range(60)]
    landed = dt.datetime(2024, 1, 1)
    # Made-up downloads of one curve, each overlapping only the one before it.
    rows = [(f, i + 2, "XYZ", landed, weeks[i], (10 + i) * (f + 1))
            for f in range(5) for i in range(f * 10, f * 10 + (15 if f else 16))]
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, asset string, "
                                     "landed_at timestamp, week date, interest int")
    got = models.interest_rescale_overlap(df).orderBy("week").toPandas()
    assert got.interest.tolist() == pytest.approx([100 * (10 + i) / 64 for i in range(55)])
    assert got.n_unscaled.sum() == 0


def test_rescale_overlap_recovers_one_scale(spark):
    weeks = [dt.date(2022, 1, 2) + dt.timedelta(days=7 * i) for i in range(30)]
    truth = [10 + i for i in range(30)]
    landed = dt.datetime(2024, 1, 1)
    # Two made-up downloads of one curve on different scales, overlapping in weeks 10-19.
    rows = [(1, i + 2, "XYZ", landed, weeks[i], truth[i] * 2) for i in range(0, 20)]
    rows += [(2, i + 2, "XYZ", landed, weeks[i], truth[i] * 3) for i in range(10, 30)]
    df = spark.createDataFrame(rows, "file_id bigint, line_no int, asset string, "
                                     "landed_at timestamp, week date, interest int")
    got = models.interest_rescale_overlap(df).orderBy("week").toPandas()
    expected = [100 * t / max(truth) for t in truth]
    assert got.interest.tolist() == pytest.approx(expected)
    assert got.n_unscaled.sum() == 0


def test_file_factors_equal_plain_rounds(spark, data_dir):
    """Factors and rounds of all files, by loops over plain dictionaries."""
    landing = Landing(spark, f"{data_dir}/odd")
    lines = silver_plans.interest_lines_classified(landing).where("reason IS NULL").toPandas()
    manifest = landing.feed_files.where("feed = 'interest'").toPandas()
    values = {f: {} for f in manifest.file_id}
    for row in lines.sort_values("line_no").itertuples():
        values[row.file_id][row.week] = row.interest
    factor = {}
    for _, own in manifest.groupby("asset"):
        files = {r.file_id: (len(values[r.file_id]), r.landed_at, r.file_id) for r in own.itertuples() if values[r.file_id]}
        if files:
            factor[max(files, key=files.get)] = (1.0, 0)
        for number in range(1, len(files) + 1):
            scaled = {f: factor[f][0] for f in files if f in factor}
            for f in [f for f in files if f not in scaled]:
                total = target = 0
                for week, value in values[f].items():
                    known = [values[g][week] * scaled[g] for g in scaled if week in values[g]]
                    if known:
                        total, target = total + value, target + sum(known) / len(known)
                if total > 0 and target > 0:
                    factor[f] = (target / total, number)
    got = models.interest_file_scales(
        silver_plans.interest_lines_classified(landing).where("reason IS NULL"), landing.feed_files).collect()
    assert sorted(r.file_id for r in got) == sorted(manifest.file_id)
    for r in got:
        assert r.n_weeks == len(values[r.file_id])
        assert (r.factor, r.round) == (pytest.approx(factor[r.file_id][0]), factor[r.file_id][1]) if (
            r.file_id in factor) else (r.factor, r.round) == (None, None)


@pytest.mark.parametrize("header,term,expected", [
    ('"Week","drokor coin: (Worldwide)"', "drokor coin", True),
    ("Week,Lulukor_interest", "lulukor", True),
    ('"Week", "interest  SAQUIRA "', " saquira", True),
    ("Week,Lulukorx_interest", "lulukor", False),
    ("Week,Éclair interest", "eclair", False),
    ("Week,ｅｃｌａｉｒ interest", "eclair", True),
    ("Week,x", None, None),
])
def test_header_term_matching(header, term, expected):
    assert names_term(header, term) is expected if expected is not None else (
        names_term(header, term) is None)
    assert normalise_text("  A_b\tC  ") == "a b c"


def test_cross_asset_panel_round_trips_to_silver(landing01):
    silver = silver_plans.silver_prices(landing01)
    venues = sorted(r["venue"] for r in landing01.venues.collect())
    panel = analytics.cross_asset_daily_panel(silver, venues)
    assert panel.columns == ["asset", "date", *venues]
    stacked = panel.unpivot(["asset", "date"], venues, "venue", "price")
    got = sorted(map(tuple, stacked.where("price IS NOT NULL").collect()))
    assert got == sorted(map(tuple, silver.where("price IS NOT NULL")
                             .select("asset", "date", "venue", "price").collect()))


def test_cross_asset_panel_takes_any_number_of_series(spark):
    silver = spark.range(2500).selectExpr(  # made-up prices
        "concat('A', id) AS asset", "'X' AS venue", "DATE'2024-01-01' AS date", "1.0D AS price")
    assert analytics.cross_asset_daily_panel(silver, ["X"]).count() == 2500


@pytest.fixture(scope="module")
def steady_gold(spark):
    """Made-up gold rows: a series that varies, one with a constant price, one with constant interest, one short."""
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(6)]
    rows = [(asset, "AAA", week, price, interest) for i, week in enumerate(weeks)
            for asset, price, interest in (("UP", 2.0 + i, 10 + 3 * i), ("PEG", 1.0, 10 + 3 * i), ("CALM", 2.0 + i, 7))]
    return spark.createDataFrame([*rows, ("NEW", "AAA", weeks[0], 5.0, 5)],
                                 "asset string, venue string, date date, price_ma double, interest int")


def test_lagged_correlation_of_constant_series_is_null(steady_gold):
    interest = steady_gold.select("asset", F.col("date").alias("week"), "interest")
    got = {r["asset"]: (r["n_pairs"], r["r"]) for r in analytics.lagged_interest_correlation(
        steady_gold, interest).where("lag_weeks = 1").collect()}
    assert got == {"UP": (5, pytest.approx(1.0)), "PEG": (5, None), "CALM": (5, None), "NEW": (0, None)}


def test_correlation_of_constant_series_is_null(steady_gold):
    got = {r["asset"]: (r["n_pairs"], r["r"]) for r in analytics.price_interest_correlation(steady_gold).collect()}
    assert got == {"UP": (6, pytest.approx(1.0)), "PEG": (6, None), "CALM": (6, None), "NEW": (1, None)}


def test_regression_skips_constant_prices_and_fits_constant_interest(steady_gold):
    got = {r["asset"]: tuple(r)[2:] for r in analytics.price_interest_regression(steady_gold).collect()}
    assert got == {"UP": (6, pytest.approx(4.0), pytest.approx(3.0), pytest.approx(1.0)),
                   "CALM": (6, pytest.approx(7.0), pytest.approx(0.0), None)}
