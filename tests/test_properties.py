"""Properties: results do not depend on partitioning, and one asset never affects another."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickweave.functions.parsing import price_value
from tickweave.plans import gold as gold_plans
from tickweave.plans import silver as silver_plans
from tickweave.sources.landing import Landing


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_does_not_depend_on_shuffle_partitions(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set(key, n)
            results.append(_rows(silver_plans.silver_prices(landing)))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]


def test_one_asset_never_affects_another(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    full = gold_plans.gold_from_silver(silver_plans.silver_prices(landing),
                                       silver_plans.silver_interest(landing))
    assets = [r["asset"] for r in full.select("asset").distinct().orderBy("asset").limit(2)
              .collect()]
    keep = F.col("asset").isin(assets)
    alone = gold_plans.gold_from_silver(
        silver_plans.silver_prices(landing, lines=landing.price_lines.where(keep)),
        silver_plans.silver_interest(landing, lines=landing.interest_lines.where(keep)))
    assert _rows(alone) == _rows(full.where(keep))


@pytest.mark.parametrize("sep,mark", [(",", "."), (".", ","), ("'", "."), (" ", ","), ("", ".")])
def test_formatted_numbers_read_back_at_float_precision(spark, sep, mark):
    rng = np.random.default_rng(len(sep) + ord(mark))
    values = np.round(rng.uniform(-2e6, 2e6, 300), 4)

    def fmt(v: float) -> str:
        whole, frac = f"{abs(v):.4f}".split(".")
        groups = []
        while whole:
            groups.insert(0, whole[-3:])
            whole = whole[:-3]
        return ("-" if v < 0 else "") + sep.join(groups) + mark + frac

    rows = [(fmt(float(v)),) for v in values]
    df = spark.createDataFrame(rows, "t string").select(
        price_value(F.col("t"), F.lit(sep), F.lit(mark)).alias("p"))
    got = [r["p"] for r in df.collect()]
    expected = [float(np.float32(v)) if float(np.float32(v)) != -1.0 else None for v in values]
    assert got == expected


def test_fused_and_staged_gold_agree(spark, data_dir):
    from tickweave.plans import jobs
    root = f"{data_dir}/sf0.001"
    landing = Landing(spark, root)
    fused = gold_plans.gold_from_silver(silver_plans.silver_prices(landing),
                                        silver_plans.silver_interest(landing))
    staged = jobs.gold_price_interest(spark, root)
    assert _rows(fused) == _rows(staged.select(*fused.columns))


def test_centred_fill_leaves_valid_prices_alone(spark, data_dir):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    both = silver_plans.silver_prices_with_raw(landing)
    changed = both.where(F.col("price_raw").isNotNull()
                         & ~F.col("price_raw").eqNullSafe(F.col("price")))
    assert changed.count() == 0
    assert both.where(F.col("price_raw").isNull()).count() > 0


def test_wrong_header_is_refused(spark, scratch):
    from tickweave.sources.raw import scan_csv_text, unify_columns
    path = f"{scratch}/wrong.csv"
    # A made-up download whose value column is not the expected one.
    with open(path, "w") as fh:
        fh.write('"Week","something else"\n2024-01-07,4\n')
    with pytest.raises(ValueError, match="not found in the file header"):
        unify_columns(scan_csv_text(spark, path), {"Week": "week", "interest xyz": "value"})


def test_scaled_conf_sizes_partitions_from_input():
    from tickweave.session import scaled_conf
    small = scaled_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scaled_conf(100 * 2 ** 40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (256 << 20)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
