"""Rolling windows and resampling of keyed daily series.

Windows are partitioned by the series key, so each series is sorted inside one
task and the work spreads over as many tasks as there are series. A daily
series spans at most a few thousand rows, which bounds each window buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.calendar import month_start, week_start_sunday
from tickweave.operators.cleaning import series_window


def moving_avg_rows(df: DataFrame, keys: Sequence[str], order: str, value: str,
                    n: int = 10, out: str = "price_ma") -> DataFrame:
    """Mean of the row and the ``n - 1`` rows before it, per series.

    No warm-up: early rows average what there is. NULLs take frame slots but
    not divisor places; an all-NULL frame gives NULL.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    frame = series_window(keys, order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.avg(value).over(frame))


def moving_avg_days(df: DataFrame, keys: Sequence[str], date: str, value: str,
                    days: int = 10, out: str = "price_ma_days") -> DataFrame:
    """Mean over the calendar days ``date - (days - 1)`` to ``date``, per series.

    A range frame over the day number, so absent days contribute nothing.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    frame = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))
             .rangeBetween(1 - days, 0))
    return df.withColumn(out, F.avg(value).over(frame))


def resample(df: DataFrame, keys: Sequence[str], date: str, value: str,
             period: str = "week", out_period: str | None = None) -> DataFrame:
    """Mean and count of non-NULL values per series and period.

    ``period`` is ``'week'`` (Sunday-started) or ``'month'``. Only periods with
    at least one row appear; absent days are not invented.
    """
    if period == "week":
        bucket = week_start_sunday(F.col(date))
    elif period == "month":
        bucket = month_start(F.col(date))
    else:
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    name = out_period or period
    return (df.groupBy(*keys, bucket.alias(name))
            .agg(F.avg(value).alias("price_avg"), F.count(value).alias("n_obs")))


def weekly_ohlc(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """First, highest, lowest and last non-NULL value per Sunday-started week."""
    valued = F.when(F.col(value).isNotNull(), F.col(date))
    return (df.groupBy(*keys, week_start_sunday(F.col(date)).alias("week"))
            .agg(F.min_by(value, valued).alias("first_price"),
                 F.max(value).alias("high"),
                 F.min(value).alias("low"),
                 F.max_by(value, valued).alias("last_price"),
                 F.count(F.lit(1)).alias("n_days")))
