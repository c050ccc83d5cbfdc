"""Analytics over silver and gold: correlations, profiles, roll-ups and estimates.

Statistics are built-in aggregate expressions (``covar_pop``, ``var_pop``,
``percentile_approx``, ``approx_count_distinct``) so they run with partial
aggregation inside whole-stage code generation; per-series or per-asset groups
are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.plans.silver import PRICE_KEYS, SERIES_KEYS

#: Pairs needed before a correlation or a fitted line is reported.
MIN_PAIRS = 3


def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation of the pairs of a group; NULL for few pairs or when one side never varies.

    ``corr`` divides by the spread whatever guards it, which is an error in ANSI mode for a
    constant series. Here the division takes place only once both spreads are known not to be zero.
    """
    varied = (F.count(x) >= MIN_PAIRS) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return F.when(varied, F.covar_pop(x, y) / F.stddev_pop(x) / F.stddev_pop(y))


def price_interest_correlation(gold: DataFrame) -> DataFrame:
    """Per series: pairs with a smoothed price, and the correlation with interest."""
    pair = F.col("price_ma").isNotNull() & F.col("interest").isNotNull()
    x = F.when(pair, F.col("price_ma"))
    y = F.when(pair, F.col("interest"))
    return (gold.groupBy(*SERIES_KEYS)
            .agg(F.count(x).alias("n_pairs"), _correlation(x, y).alias("r"))
            .select(*SERIES_KEYS, F.col("n_pairs").cast("long"), "r"))


def lagged_interest_correlation(gold: DataFrame, interest: DataFrame,
                                lags: Sequence[int] = tuple(range(-4, 5))) -> DataFrame:
    """Correlation of smoothed price with interest ``lag`` weeks later, per series.

    Every gold row is repeated once per lag (a fixed, small list) and matched
    to the interest of week ``date + 7 * lag`` with an equi-join, so no pair
    outside the lag list is ever formed.
    """
    lag_array = F.array(*[F.lit(int(k)) for k in lags])
    shifted = (gold.select(*SERIES_KEYS, "date", "price_ma",
                           F.explode(lag_array).alias("lag_weeks"))
               .withColumn("week", F.date_add(F.col("date"), F.col("lag_weeks") * 7)))
    matched = shifted.join(interest.select("asset", "week", F.col("interest").alias("_i")),
                           ["asset", "week"], "left")
    pair = F.col("price_ma").isNotNull() & F.col("_i").isNotNull()
    x = F.when(pair, F.col("price_ma"))
    y = F.when(pair, F.col("_i"))
    return (matched.groupBy(*SERIES_KEYS, "lag_weeks")
            .agg(F.count(x).alias("n_pairs"), _correlation(x, y).alias("r"))
            .select(*SERIES_KEYS, F.col("lag_weeks").cast("int"),
                    F.col("n_pairs").cast("long"), "r"))


def interest_peak_weeks(interest: DataFrame) -> DataFrame:
    """The week or weeks of each asset's highest interest, with the tie count."""
    per_asset = Window.partitionBy("asset")
    top = F.max("interest").over(per_asset)
    marked = interest.withColumn("_top", top)
    ties = F.count(F.when(F.col("interest") == F.col("_top"), F.lit(1))).over(per_asset)
    return (marked.withColumn("n_peaks", ties)
            .where(F.col("interest") == F.col("_top"))
            .select("asset", "week", "interest", F.col("n_peaks").cast("long")))


def interest_yearly_profile(interest: DataFrame) -> DataFrame:
    """Weeks, mean, minimum and maximum interest per asset and calendar year."""
    return (interest.groupBy("asset", F.year("week").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_weeks"),
                 F.avg("interest").alias("mean_interest"),
                 F.min("interest").alias("min_interest"),
                 F.max("interest").alias("max_interest"))
            .select("asset", F.col("year").cast("int"), "n_weeks", "mean_interest",
                    F.col("min_interest").cast("int"), F.col("max_interest").cast("int")))


def gold_rollup_asset_year(gold: DataFrame) -> DataFrame:
    """Gold summarised per series and year, per series, and overall, in one pass.

    Grouping sets share one aggregation; the level comes from
    ``grouping_id`` rather than from NULLs, because a venue can itself be NULL.
    """
    with_year = gold.withColumn("year", F.year("date").cast("int"))
    agg = with_year.groupingSets(
        [["asset", "venue", "year"], ["asset", "venue"], []], "asset", "venue", "year"
    ).agg(F.grouping_id("asset", "venue", "year").alias("_gid"),
          F.count(F.lit(1)).alias("n_rows"),
          F.avg("price_ma").alias("avg_price_ma"),
          F.avg("interest").alias("avg_interest"))
    level = (F.when(F.col("_gid") == 0, F.lit("year"))
             .when(F.col("_gid") == 1, F.lit("series")).otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "asset", "venue", "year", "n_rows",
                      "avg_price_ma", F.col("avg_interest").cast("double"))


def gold_week_over_week(gold: DataFrame) -> DataFrame:
    """Each gold row with its change since the series' previous gold row."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    prev_ma = F.lag("price_ma").over(w)
    prev_interest = F.lag("interest").over(w)
    price_change = F.when(prev_ma.isNotNull() & F.col("price_ma").isNotNull() & (prev_ma != 0),
                          F.col("price_ma") / prev_ma - 1)
    return gold.select(*PRICE_KEYS, F.lag("date").over(w).alias("prev_date"),
                       price_change.alias("price_change"),
                       (F.col("interest") - prev_interest).cast("int").alias("interest_change"))


def venue_consensus_price(silver: DataFrame) -> DataFrame:
    """Per asset and day: venues with a price, their median, range and spread.

    A day has at most one row per venue, so each exact median works on a
    group bounded by the number of venues.
    """
    agg = silver.groupBy("asset", "date").agg(
        F.count("price").alias("n_venues"),
        F.median("price").alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    spread = F.when(F.col("median_price") != 0,
                    (F.col("max_price") - F.col("min_price")) / F.col("median_price"))
    return agg.select("asset", "date", "n_venues", "median_price", "min_price", "max_price",
                      spread.alias("spread"))


def _array_median(values: Column) -> Column:
    """Median of a sorted array without NULLs; mean of the two middle ones when even."""
    n = F.size(values)
    lower = F.try_element_at(values, F.greatest(((n + 1) / 2).cast("int"), F.lit(1)))
    upper = F.try_element_at(values, F.greatest((n / 2 + 1).cast("int"), F.lit(1)))
    return F.when(n % 2 == 1, lower).otherwise((lower + upper) / 2)


def price_spike_outliers(silver: DataFrame, radius: int = 3, min_neighbours: int = 4,
                         threshold: float = 0.5) -> DataFrame:
    """Prices more than ``threshold`` times away from their neighbours' median.

    Neighbours are the non-NULL prices among ``radius`` rows either side; they
    are gathered with two bounded row frames, so each row holds at most
    ``2 * radius`` values.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    before = F.collect_list("price").over(w.rowsBetween(-radius, -1))
    after = F.collect_list("price").over(w.rowsBetween(1, radius))
    with_nb = silver.select(*PRICE_KEYS, "price",
                            F.array_sort(F.concat(before, after)).alias("_nb"))
    m = _array_median(F.col("_nb"))
    flagged = (with_nb.where(F.col("price").isNotNull() & (F.size("_nb") >= min_neighbours))
               .withColumn("neighbour_median", m)
               .where((F.col("neighbour_median") > 0)
                      & (F.abs(F.col("price") - F.col("neighbour_median"))
                         > F.lit(threshold) * F.col("neighbour_median"))))
    return flagged.select(*PRICE_KEYS, "price", "neighbour_median",
                          (F.col("price") / F.col("neighbour_median")).alias("ratio"))


#: ``percentile_approx`` accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per series: exact price count and approximate 5th, 50th and 95th percentiles."""
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (silver.where(F.col("price").isNotNull()).groupBy(*SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("_q"))
            .select(*SERIES_KEYS, "n_prices", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def approx_distinct_days(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per asset: HyperLogLog++ estimate of distinct days with a silver row."""
    return (silver.groupBy("asset")
            .agg(F.approx_count_distinct("date", rsd).alias("n_days_est"))
            .select("asset", F.col("n_days_est").cast("long")))


def approx_interest_quantiles(interest: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per asset: exact week count and approximate interest quartiles."""
    q = F.percentile_approx("interest", [0.25, 0.5, 0.75], accuracy)
    return (interest.groupBy("asset")
            .agg(F.count(F.lit(1)).alias("n_weeks"), q.alias("_q"))
            .select("asset", "n_weeks", F.col("_q")[0].cast("int").alias("q25"),
                    F.col("_q")[1].cast("int").alias("q50"),
                    F.col("_q")[2].cast("int").alias("q75")))


def audit_sample_prices(silver: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample of silver rows.

    Each row is kept when a 64-bit hash of the seed and its key, read as a
    uniform number in [0, 1), falls below ``fraction``. The choice depends on
    the row alone, never on partitioning or task order, so the same seed and
    input always give the same sample.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in PRICE_KEYS])
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))
    return silver.where(u < F.lit(fraction)).select(*PRICE_KEYS, "price")


def price_interest_regression(gold: DataFrame) -> DataFrame:
    """Per series: least-squares line of interest on smoothed price, with its r2."""
    rows = gold.where(F.col("price_ma").isNotNull() & F.col("interest").isNotNull())
    x, y = F.col("price_ma"), F.col("interest").cast("double")
    agg = rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"), _correlation(x, y).alias("_r"))
    slope = F.col("_cxy") / F.col("_vx")
    return (agg.where((F.col("n") >= MIN_PAIRS) & (F.col("_vx") > 0))
            .select(*SERIES_KEYS, "n",
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                    slope.alias("slope"),
                    (F.col("_r") * F.col("_r")).alias("r2")))


def cross_asset_daily_panel(silver: DataFrame, venues: list[str]) -> DataFrame:
    """One row per asset and day, one price column per venue.

    The columns follow the venue table, so their number stays small however many
    assets there are. A venue without a row on a day has NULL there. Silver has one price
    per venue and day, so a single aggregation lays them out; a pivot would first group
    all rows by venue too and hold three tables of groups in each task.
    """
    prices = [F.max(F.when(F.col("venue") == v, F.col("price"))).alias(v) for v in venues]
    return silver.groupBy("asset", "date").agg(*prices) if prices else silver.select("asset", "date").distinct()


# ---------------------------------------------------------------- markets and strategies

def asset_class_index(weekly: DataFrame, assets: DataFrame) -> DataFrame:
    """A weekly index per asset class, chained from the price ratios of its series.

    ``weekly`` has the last price of each series and week. A series counts in a week if it
    has a positive price there and in the week before, each with the same weight. The
    index starts from 100 before its first week and moves by the geometric mean of the
    ratios, so neither currencies nor price levels matter.
    """
    before = Window.partitionBy(*SERIES_KEYS).orderBy("week")
    last = F.when(F.lag("week").over(before) == F.date_sub("week", 7), F.lag("last_price").over(before))
    moves = (weekly.withColumn("last", last).where("last > 0 AND last_price > 0")
             .join(assets.select("asset", "asset_class"), "asset")
             .groupBy("asset_class", "week")
             .agg(F.count("*").alias("n_series"), F.avg(F.ln(F.col("last_price") / F.col("last"))).alias("move")))
    so_far = Window.partitionBy("asset_class").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return moves.select("asset_class", "week", "n_series", (100 * F.exp(F.sum("move").over(so_far))).alias("index_value"))


def interest_strategy_backtest(weekly: DataFrame, interest: DataFrame) -> DataFrame:
    """Growth of money that shorts a series after rising interest, and of money that holds it.

    A week is traded if the price is positive in it and in the next, and interest is known
    for it and the three weeks before. Above the mean of these three, the series is sold
    short for the week; otherwise it is held. Only past interest decides.
    """
    after = Window.partitionBy(*SERIES_KEYS).orderBy("week")
    following = F.when(F.lead("week").over(after) == F.date_add("week", 7), F.lead("last_price").over(after))
    day = Window.partitionBy("asset").orderBy(F.unix_date("week"))
    earlier = [F.max("interest").over(day.rangeBetween(-d, -d)) for d in (7, 14, 21)]
    decided = interest.select("asset", "week", (3 * F.col("interest") > earlier[0] + earlier[1] + earlier[2]).alias("short"))
    move = F.ln(F.col("following") / F.col("last_price"))
    return (weekly.withColumn("following", following).where("following > 0 AND last_price > 0")
            .join(decided.where("short IS NOT NULL"), ["asset", "week"]).groupBy(*SERIES_KEYS)
            .agg(F.count("*").alias("n_weeks"), F.count_if("short").alias("n_short"),
                 F.exp(F.sum(F.when(F.col("short"), -move).otherwise(move))).alias("strategy_growth"),
                 F.exp(F.sum(move)).alias("hold_growth")))


def interest_surge_prices(weekly: DataFrame, interest: DataFrame,
                          offsets: Sequence[int] = tuple(range(-4, 9))) -> DataFrame:
    """How the price of a series moves around weeks in which search interest surges.

    Interest surges in a week if it is at least twice its mean of the four weeks before.
    For each offset in weeks, ``surge_ratio`` is the geometric mean of the price then to the
    price in the week of the surge; ``usual_ratio`` is the same over all weeks, to compare with.
    """
    day = Window.partitionBy("asset").orderBy(F.unix_date("week"))
    before = reduce(add, [F.max("interest").over(day.rangeBetween(-d, -d)) for d in (7, 14, 21, 28)])
    judged = interest.select("asset", "week", ((F.col("interest") > 0) & (2 * F.col("interest") >= before)).alias("surge"),
                             before.alias("before")).where("before IS NOT NULL")
    at = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("week"))
    moves = F.array(*[F.max("level").over(at.rangeBetween(7 * k, 7 * k)) - F.col("level") for k in offsets])
    return (weekly.select(*SERIES_KEYS, "week", F.when(F.col("last_price") > 0, F.ln("last_price")).alias("level"))
            .withColumn("moves", moves).where("level IS NOT NULL").join(judged, ["asset", "week"])
            .select(*SERIES_KEYS, "surge", F.posexplode("moves").alias("place", "move")).where("move IS NOT NULL")
            .groupBy(*SERIES_KEYS, F.get(F.array(*map(F.lit, offsets)), F.col("place")).alias("offset_weeks"))
            .agg(F.count_if("surge").alias("n_surges"), F.exp(F.avg(F.when(F.col("surge"), F.col("move")))).alias("surge_ratio"),
                 F.count("*").alias("n_weeks"), F.exp(F.avg("move")).alias("usual_ratio"))
            .where("n_surges > 0"))
