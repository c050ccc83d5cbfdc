"""Published queries: one function per query, taking a session and the landing root.

Each function reads the landing tables under ``root`` and returns a lazy
DataFrame. Stages that publish a layer write it under a fresh folder of the
session's shared root (see ``tickweave.session``) and return it read back, so
the result reflects what was stored and the lineage is cut at the layer.
Queries that only report build their plan from the landing tables directly;
Catalyst fuses the silver stages into them, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.plans import analytics
from tickweave.plans import causality
from tickweave.plans import deliveries
from tickweave.plans import gold as gold_plans
from tickweave.plans import history
from tickweave.plans import incremental
from tickweave.plans import lineage
from tickweave.plans import models
from tickweave.plans import quality
from tickweave.plans import series as series_plans
from tickweave.plans import silver as silver_plans
from tickweave.plans import warehouse as wh
from tickweave.session import run_folder
from tickweave.sinks.parquet import write_layer
from tickweave.sinks.warehouse import create_schema
from tickweave.sources.landing import Landing
from tickweave.sources.raw import ingest_raw


# ---------------------------------------------------------------- layers

def silver_prices(spark: SparkSession, root: str, out: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Write the silver price layer and return it."""
    landing = Landing(spark, root)
    path = out or run_folder(spark, "silver-prices")
    return write_layer(silver_plans.silver_prices(landing), path, mode)


def silver_interest(spark: SparkSession, root: str, out: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Write the silver interest layer and return it."""
    landing = Landing(spark, root)
    path = out or run_folder(spark, "silver-interest")
    return write_layer(silver_plans.silver_interest(landing), path, mode)


def silver_candles(spark: SparkSession, root: str, out: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Write the layer of daily candles and return it."""
    return write_layer(silver_plans.silver_candles(Landing(spark, root)), out or run_folder(spark, "silver-candles"), mode)


def gold_price_interest(spark: SparkSession, root: str, out: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Write silver prices, silver interest and gold; return gold.

    Gold is computed from the silver layers as stored, like a staged pipeline.
    """
    prices = silver_prices(spark, root)
    interest = silver_interest(spark, root)
    path = out or run_folder(spark, "gold")
    return write_layer(gold_plans.gold_from_silver(prices, interest), path, mode)


def gold_nearest_week(spark: SparkSession, root: str, out: str | None = None,
                      mode: str = "errorifexists", tolerance_days: int = 3) -> DataFrame:
    """Write the prose variant of gold: ten-calendar-day mean, nearest week."""
    landing = Landing(spark, root)
    gold = gold_plans.gold_nearest_week(silver_plans.silver_prices(landing),
                                        silver_plans.silver_interest(landing),
                                        tolerance_days=tolerance_days)
    return write_layer(gold, out or run_folder(spark, "gold-nearest-week"), mode)


def price_quarantine(spark: SparkSession, root: str, out: str | None = None,
                     mode: str = "errorifexists", accepted: str | None = None) -> DataFrame:
    """Write quarantined price lines with their raw text; return their keys and reasons.

    All other lines are written unchanged to ``accepted``.
    """
    landing = Landing(spark, root)
    write_layer(quality.accepted_price_lines(landing),
                accepted or run_folder(spark, "price-accepted"), mode)
    stored = write_layer(quality.price_quarantine(landing),
                         out or run_folder(spark, "price-quarantine"), mode)
    return stored.select(*quality.QUARANTINE_COLUMNS)


def interest_quarantine(spark: SparkSession, root: str, out: str | None = None,
                        mode: str = "errorifexists", accepted: str | None = None) -> DataFrame:
    """Write quarantined interest lines with their raw text; return keys and reasons.

    All other lines are written unchanged to ``accepted``.
    """
    landing = Landing(spark, root)
    write_layer(quality.accepted_interest_lines(landing),
                accepted or run_folder(spark, "interest-accepted"), mode)
    stored = write_layer(quality.interest_quarantine(landing),
                         out or run_folder(spark, "interest-quarantine"), mode)
    return stored.select(*quality.QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- plans without a layer

def _gold(landing: Landing) -> DataFrame:
    return gold_plans.gold_from_silver(silver_plans.silver_prices(landing),
                                       silver_plans.silver_interest(landing))


def join_nearest_week(spark: SparkSession, root: str, tolerance_days: int = 3) -> DataFrame:
    """Each silver price with the interest of the nearest week within the tolerance."""
    landing = Landing(spark, root)
    return gold_plans.prices_nearest_week(silver_plans.silver_prices(landing),
                                          silver_plans.silver_interest(landing),
                                          tolerance_days)


def weekly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-started weekly mean and count of silver prices."""
    return series_plans.weekly_resample(Landing(spark, root))


def monthly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-month mean and count of silver prices."""
    return series_plans.monthly_resample(Landing(spark, root))


def weekly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """First, high, low and last silver price per week."""
    return series_plans.weekly_ohlc_prices(Landing(spark, root))


def moving_avg_days(spark: SparkSession, root: str, days: int = 10) -> DataFrame:
    """Silver prices with their ten-calendar-day mean."""
    return series_plans.moving_avg_calendar_days(Landing(spark, root), days)


def smoothed_prices(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Silver prices with their trailing ``n``-row mean."""
    return series_plans.smoothed_prices(Landing(spark, root), n)


def gold_weekly_resampled(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean prices matched to the interest of the same week."""
    landing = Landing(spark, root)
    return gold_plans.gold_weekly_resampled(silver_plans.silver_prices(landing),
                                            silver_plans.silver_interest(landing))


def densify_daily_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices on every trading day of each series' span."""
    return series_plans.densify_daily_calendar(Landing(spark, root))


def impute_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour-mean fill after absent trading days are made explicit."""
    return series_plans.impute_calendar_days(Landing(spark, root))


def iterative_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Neighbour-mean fill repeated until nothing more can be filled."""
    return series_plans.iterative_gap_fill(Landing(spark, root))


def silver_prices_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Silver prices from the files landed by ``as_of`` (default: all files)."""
    landing = Landing(spark, root)
    return (silver_plans.silver_prices(landing) if as_of is None
            else silver_plans.silver_prices_as_of(landing, as_of))


# ---------------------------------------------------------------- quality reports

def price_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per price file: kept, superseded, missing and rejected line counts."""
    return quality.price_validation_report(Landing(spark, root))


def interest_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per interest file: kept, superseded and rejected line counts."""
    return quality.interest_validation_report(Landing(spark, root))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per price series: span, absent days, missing and unfilled prices."""
    return quality.series_coverage(Landing(spark, root))


def price_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading days each price series lacks."""
    return quality.price_calendar_gaps(Landing(spark, root))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Series days delivered with different prices."""
    return quality.price_revisions(Landing(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per price file: lines older than what earlier files had reached."""
    return quality.late_arrivals(Landing(spark, root))


def repeated_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw price lines repeated verbatim within a series."""
    return quality.repeated_price_lines(Landing(spark, root))


def gold_unmatched_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Interest weeks inside a price series' span that gold's exact match drops."""
    return quality.gold_unmatched_weeks(Landing(spark, root))


def price_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per price file and known date pattern: how many date texts parse."""
    return quality.price_format_profile(Landing(spark, root))


def interest_header_match(spark: SparkSession, root: str) -> DataFrame:
    """Per interest file: whether its header names the asset's search term."""
    return quality.interest_header_match(Landing(spark, root))


def asset_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Asset codes compared across the asset list, the manifest and the lines."""
    return quality.asset_reference_check(Landing(spark, root))


def price_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Per price file: how its prices compare with those known before it landed."""
    return deliveries.price_delivery_check(Landing(spark, root))


def gold_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every gold row with the raw lines behind it and their weights."""
    return lineage.gold_lineage(Landing(spark, root))


# ---------------------------------------------------------------- analytics

def price_interest_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per series: correlation of smoothed price with search interest."""
    return analytics.price_interest_correlation(_gold(Landing(spark, root)))


def lagged_interest_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per series and lag of -4 to 4 weeks: correlation with shifted interest."""
    landing = Landing(spark, root)
    return analytics.lagged_interest_correlation(_gold(landing),
                                                 silver_plans.silver_interest(landing))


def interest_peak_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: the weeks of highest search interest."""
    return analytics.interest_peak_weeks(silver_plans.silver_interest(Landing(spark, root)))


def interest_yearly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and year: search-interest summary."""
    return analytics.interest_yearly_profile(silver_plans.silver_interest(Landing(spark, root)))


def gold_rollup_asset_year(spark: SparkSession, root: str) -> DataFrame:
    """Gold per series and year, per series and overall."""
    return analytics.gold_rollup_asset_year(_gold(Landing(spark, root)))


def gold_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows with the change since the series' previous gold row."""
    return analytics.gold_week_over_week(_gold(Landing(spark, root)))


def venue_consensus_price(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day: cross-venue median, range and spread."""
    return analytics.venue_consensus_price(silver_plans.silver_prices(Landing(spark, root)))


def price_spike_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Silver prices far from the median of their neighbouring rows."""
    return analytics.price_spike_outliers(silver_plans.silver_prices(Landing(spark, root)))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per series: approximate 5th, 50th and 95th price percentiles."""
    return analytics.approx_price_quantiles(silver_plans.silver_prices(Landing(spark, root)))


def approx_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: estimated number of distinct days with a silver price row."""
    return analytics.approx_distinct_days(silver_plans.silver_prices(Landing(spark, root)))


def approx_interest_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: approximate interest quartiles."""
    return analytics.approx_interest_quantiles(silver_plans.silver_interest(Landing(spark, root)))


def audit_sample_prices(spark: SparkSession, root: str, fraction: float = 0.01,
                        seed: int = 17) -> DataFrame:
    """A repeatable one-percent sample of silver price rows."""
    return analytics.audit_sample_prices(silver_plans.silver_prices(Landing(spark, root)),
                                         fraction, seed)


def price_interest_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per series: least-squares line of interest on smoothed price."""
    return analytics.price_interest_regression(_gold(Landing(spark, root)))


def cross_asset_daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily prices of every asset side by side, one column per venue."""
    landing = Landing(spark, root)
    venues = sorted(r["venue"] for r in landing.venues.select("venue").distinct().collect())
    return analytics.cross_asset_daily_panel(silver_plans.silver_prices(landing), venues)


def asset_class_index(spark: SparkSession, root: str) -> DataFrame:
    """A weekly market index per asset class."""
    landing = Landing(spark, root)
    return analytics.asset_class_index(series_plans.weekly_ohlc_prices(landing), landing.assets)


def interest_strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per series: growth by trading on search interest, and by holding."""
    landing = Landing(spark, root)
    return analytics.interest_strategy_backtest(series_plans.weekly_ohlc_prices(landing),
                                                silver_plans.silver_interest(landing))


def interest_surge_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices in the weeks around a surge of search interest, and in ordinary weeks."""
    landing = Landing(spark, root)
    return analytics.interest_surge_prices(series_plans.weekly_ohlc_prices(landing),
                                           silver_plans.silver_interest(landing))


def interest_causality_test(spark: SparkSession, root: str) -> DataFrame:
    """Per series: whether past interest helps to predict prices, and the reverse."""
    landing = Landing(spark, root)
    return causality.interest_causality_test(series_plans.weekly_ohlc_prices(landing),
                                             silver_plans.silver_interest(landing))


# ---------------------------------------------------------------- raw layer and warehouse

def raw_ingest(spark: SparkSession, root: str, out: str | None = None,
               mode: str = "errorifexists") -> DataFrame:
    """Land every line in the raw layer; report each manifest entry."""
    return ingest_raw(Landing(spark, root), out or run_folder(spark, "raw"), mode)


def _new_warehouse(spark: SparkSession) -> str:
    schema = wh.new_schema_name()
    create_schema(spark, schema, run_folder(spark, "warehouse"))
    return schema


def warehouse_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append gold to a warehouse table (a new empty one by default); return its rows."""
    gold = gold_price_interest(spark, root)
    if table is None:
        table = f"{_new_warehouse(spark)}.gold"
        wh.create_gold_table(spark, table)
    wh.load_gold(gold, table)
    return spark.table(table).select(*wh.GOLD_TABLE_SCHEMA.fieldNames())


def warehouse_split(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Hold gold in a price table and an interest table; return both as one set."""
    gold = gold_price_interest(spark, root)
    if schema is None:
        schema = wh.new_schema_name()
        location = run_folder(spark, "warehouse")
    else:
        location = None
    price_table, interest_table = wh.load_split(gold, schema, location)
    return wh.split_tables_as_one(spark, price_table, interest_table)


def warehouse_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge gold into a table keyed by (asset, venue, date); return the table."""
    gold = gold_price_interest(spark, root)
    if table is None:
        table = f"{_new_warehouse(spark)}.gold"
        wh.create_gold_table(spark, table, partitioned=True)
    wh.upsert_gold(gold, table)
    return spark.table(table).select(*wh.GOLD_TABLE_SCHEMA.fieldNames())


def raw_to_warehouse(spark: SparkSession, root: str, table: str | None = None, lake: str | None = None) -> DataFrame:
    """Run ingest, silver, gold and load as one job; report each stage.

    If a stage fails, the later ones are skipped and the call ends with ``StageFailed``, which
    names the error and holds the report.
    """
    if table is None:
        table = f"{_new_warehouse(spark)}.gold"
        wh.create_gold_table(spark, table)
    report = wh.run_pipeline(Landing(spark, root), lake or run_folder(spark, "lake"), table)
    report.raise_if_failed()
    return report.to_frame(spark)


# ---------------------------------------------------------------- incremental upkeep

def silver_prices_incremental(spark: SparkSession, root: str, runs: int = 4,
                              store: str | None = None) -> DataFrame:
    """Keep silver prices in a store over ``runs`` landing-time runs; return the store."""
    landing = Landing(spark, root)
    job = incremental.SilverPricesIncremental(
        landing, store or run_folder(spark, "silver-prices-incremental"))
    job.run_all(incremental.landing_cutoffs(landing, runs))
    return job.table()


def silver_interest_incremental(spark: SparkSession, root: str, runs: int = 4,
                                store: str | None = None) -> DataFrame:
    """Keep silver interest in a store over ``runs`` landing-time runs; return the store."""
    landing = Landing(spark, root)
    job = incremental.SilverInterestIncremental(
        landing, store or run_folder(spark, "silver-interest-incremental"))
    job.run_all(incremental.landing_cutoffs(landing, runs))
    return job.table()


def gold_incremental_refresh(spark: SparkSession, root: str, runs: int = 4,
                             store: str | None = None) -> DataFrame:
    """Refresh gold by touched asset over ``runs`` landing-time runs; return the store."""
    landing = Landing(spark, root)
    job = incremental.GoldIncrementalRefresh(landing, store or run_folder(spark, "gold-refresh"))
    job.run_all(incremental.landing_cutoffs(landing, runs))
    return job.table()


def withdraw_deliveries(spark: SparkSession, root: str, landed_from: str = "2025-01-15T00:00:00Z",
                        landed_before: str = "2025-02-15T00:00:00Z", store: str | None = None) -> DataFrame:
    """Build silver and gold from all files, take back those landed in a span, and return gold."""
    landing = Landing(spark, root)
    job = incremental.GoldIncrementalRefresh(landing, store or run_folder(spark, "gold-withdrawn"))
    job.run()
    job.withdraw(landing.feed_files.where(
        (F.col("landed_at") >= F.lit(landed_from).cast("timestamp"))
        & (F.col("landed_at") < F.lit(landed_before).cast("timestamp"))))
    return job.table()


def silver_prices_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each silver price with the time it held."""
    return history.silver_prices_history(Landing(spark, root))


def gold_change_feed(spark: SparkSession, root: str, since: str = "2025-01-15T00:00:00Z") -> DataFrame:
    """Gold rows that are new or changed by files landed after ``since``."""
    return history.gold_change_feed(Landing(spark, root), since)


# ---------------------------------------------------------------- models and derived series

def asset_interest_similarity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each asset's five most alike weekly interest curves."""
    return models.asset_interest_similarity(silver_plans.silver_interest(Landing(spark, root)), k)


def interest_rescale_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping interest downloads of each asset stitched onto one scale."""
    lines = silver_plans.interest_lines_classified(Landing(spark, root))
    return models.interest_rescale_overlap(lines.where(lines["reason"].isNull()))


def interest_file_scales(spark: SparkSession, root: str) -> DataFrame:
    """Per interest file: the factor that maps it onto its asset's stitched scale."""
    landing = Landing(spark, root)
    lines = silver_plans.interest_lines_classified(landing)
    return models.interest_file_scales(lines.where(lines["reason"].isNull()), landing.feed_files)


def interest_forecast_next_week(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's interest of the next week, from a model trained on past weeks."""
    landing = Landing(spark, root)
    return models.interest_forecast_next_week(_gold(landing), silver_plans.silver_interest(landing))


def asset_interest_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Clusters of assets by the shape of their normalised weekly interest."""
    return models.asset_interest_clusters(silver_plans.silver_interest(Landing(spark, root)), k)


def price_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Each silver price scored by how unusual its daily move is for its series."""
    return models.price_anomaly_model(silver_plans.silver_prices(Landing(spark, root)))


# ---------------------------------------------------------------- single steps of the flow

def price_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every price line with its parsed date and number; no line dropped, -1 kept."""
    lines = silver_plans.price_lines_classified(Landing(spark, root))
    return lines.select("file_id", "line_no", "asset", "venue", "date",
                        lines["price_number"].alias("price"))


def sentinel_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every price line with its parsed date and price, the -1 sentinel as NULL."""
    lines = silver_plans.price_lines_classified(Landing(spark, root))
    return lines.select("file_id", "line_no", "asset", "venue", "date", "price")


def interest_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every interest line with its parsed week and integer value; no line dropped."""
    lines = silver_plans.interest_lines_classified(Landing(spark, root))
    return lines.select("file_id", "line_no", "asset", "week", "interest")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Typed interest lines without those missing a week or a value."""
    from tickweave.operators.cleaning import drop_incomplete as drop
    return drop(interest_typed(spark, root), ["week", "interest"])


def join_exact_date(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed daily prices matched to the interest week of the same date, unprojected."""
    from tickweave.operators.align import join_exact_date as exact
    landing = Landing(spark, root)
    smoothed = series_plans.smoothed_prices(landing)
    interest = silver_plans.silver_interest(landing)
    return exact(smoothed, interest, keys=("asset",)).select(
        "asset", "venue", "date", "price", "price_ma", "interest")
