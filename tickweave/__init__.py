"""tickweave: Spark-native preparation and alignment of financial time series.

The library turns landed price and search-interest feeds into clean daily and
weekly series, smooths and aligns them, publishes layered Parquet datasets and
warehouse tables, and reports on the quality of every delivery.

Every transform is a lazy ``DataFrame -> DataFrame`` function keyed by series,
so one Spark plan handles any number of assets and venues at once.

Sub-packages:

- ``functions``: column expressions (text parsing, calendars, text matching).
- ``sources``: readers for the landing tables, CSV scans, the raw layer.
- ``operators``: cleaning and deduplication, gap fills, rolling windows and
  resamples, alignment joins, calendars, NULL-safe joins, top-k correlation.
- ``plans``: the composed silver, gold, quality, analytics, model, warehouse
  and incremental dataflows, one job function per query (``jobs``) and their
  DuckDB restatements (``expected_sql``).
- ``sinks``: Parquet layers, partitioned stores, warehouse tables.
- ``streaming``: Structured Streaming upkeep of silver, smoothed prices, gold
  and weekly closes.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
