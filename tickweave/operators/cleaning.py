"""Cleaning operators: typing, sentinels, incomplete rows, deduplication, gap fills.

All functions are lazy ``DataFrame -> DataFrame`` transforms. Series are
identified by ``keys`` (for example ``["asset", "venue"]``) and ordered by a
time column, so any number of series share one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.parsing import (NUMBER_REGEX, interest_value, normalise_number_text,
                                         parse_date, parse_float_number, parse_iso_date)


def series_window(keys: Sequence[str], order: str | Sequence[str]):
    """Window over each series, ordered by time (and tie-breakers)."""
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def price_typed(raw: DataFrame, date_col: str = "Date", price_col: str = "Price",
                date_format: str | None = None, thousands_sep: str = "",
                decimal_mark: str = ".", value_type: str = "float",
                keep: Sequence[str] = ()) -> DataFrame:
    """Keep a date and a price column, typed; no row is dropped.

    Dates are read as ISO unless ``date_format`` is given. The price is read as
    a number after removing ``thousands_sep`` and reading ``decimal_mark`` as a
    point, held at float precision unless ``value_type='double'``.
    """
    text = F.trim(F.col(date_col).cast("string"))
    date = parse_date(text, date_format) if date_format else parse_iso_date(text)
    number = normalise_number_text(F.col(price_col).cast("string"), F.lit(thousands_sep),
                                   F.lit(decimal_mark))
    if value_type == "float":
        price = parse_float_number(number)
    elif value_type == "double":
        price = F.when(number.rlike(NUMBER_REGEX), number.try_cast("double"))
    else:
        raise ValueError(f"value_type must be 'float' or 'double', not {value_type!r}")
    return raw.select(*keep, date.alias("date"), price.alias("price"))


def interest_typed(raw: DataFrame, week_col: str = "week", value_col: str = "interest",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Keep a week and an interest column as date and int; no row is dropped.

    The source column names are parameters because every download names its
    value column differently.
    """
    week = parse_iso_date(F.trim(F.col(week_col).cast("string")))
    return raw.select(*keep, week.alias("week"),
                      interest_value(F.col(value_col).cast("string")).alias("interest"))


def sentinel_to_null(df: DataFrame, column: str, sentinel: float = -1) -> DataFrame:
    """Turn exactly ``sentinel`` into NULL; zero and other values stay."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel)))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.na.drop("any", subset=list(columns))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is largest in ``order`` (lexicographically).

    Written as ``max(struct(order..., values...))``, which Spark computes over sorted
    rows. They are dealt out by key first, so that they are sorted once, in partitions
    of the shuffle, and not also in each split of the scan.
    """
    winner = F.max(F.struct(*[F.col(c) for c in [*order, *values]])).alias("_w")
    return (df.repartition(*keys).groupBy(*keys).agg(winner)
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *values]]))


def impute_centered_mean(df: DataFrame, keys: Sequence[str], order: str, value: str,
                         radius: int = 2) -> DataFrame:
    """Replace each NULL by the mean of the valid values within ``radius`` rows.

    One pass: filled values do not feed their neighbours. The frame counts
    rows, not days, shrinks at the ends of a series and skips other NULLs; a
    NULL with no valid neighbour stays NULL.
    """
    frame = series_window(keys, order).rowsBetween(-radius, radius)
    return df.withColumn(value, F.coalesce(F.col(value), F.avg(value).over(frame)))
