"""Small landing tables built in the tests, with the shapes of the real ones.

All rows here are made up for the tests: venues, assets, files and lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

VENUES = [
    # venue, name, country, ccy, date_format, thousands_sep, decimal_mark, weekend_trading
    ("AAA", "Alpha", "XX", "USD", "yyyy-MM-dd", "", ".", True),
    ("BBB", "Beta", "YY", "EUR", "dd.MM.yyyy", ".", ",", False),
    ("CCC", "Gamma", "ZZ", "USD", "M/d/yyyy", ",", ".", True),
]

VENUES_DDL = ("venue string, venue_name string, country string, quote_ccy string, "
              "date_format string, thousands_sep string, decimal_mark string, "
              "weekend_trading boolean")
ASSETS_DDL = ("asset string, asset_name string, asset_class string, search_term string, "
              "launched_on date")
FILES_DDL = ("file_id bigint, feed string, asset string, venue string, file_name string, "
             "header_line string, landed_at timestamp")
PRICE_DDL = ("file_id bigint, line_no int, asset string, date string, price string, "
             "open string, high string, low string, volume string, change_pct string")
INTEREST_DDL = "file_id bigint, line_no int, asset string, week string, value string"


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def write_landing(spark: SparkSession, root: str, files, prices, interest, assets=None,
                  venues=None) -> str:
    """Write the five landing tables under ``root`` and return it."""
    assets = assets if assets is not None else [
        ("XYZ", "Xyz Coin", "coin", "xyz coin", None), ("QQQ", "Queue", "token", "queue", None)]
    tables = {
        "venues": (venues or VENUES, VENUES_DDL),
        "assets": (assets, ASSETS_DDL),
        "feed_files": (files, FILES_DDL),
        "price_lines": ([(*p, None, None, None, None, None) if len(p) == 5 else p
                         for p in prices], PRICE_DDL),
        "interest_lines": (interest, INTEREST_DDL),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def price_file(file_id, asset, venue, landed, header="Date,Price"):
    return (file_id, "price", asset, venue, f"landing/{file_id}.csv", header, landed)


def interest_file(file_id, asset, landed, header="Week,interest"):
    return (file_id, "interest", asset, None, f"landing/{file_id}.csv", header, landed)
