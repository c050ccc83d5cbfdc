"""Alignment of daily series with weekly series.

``join_exact_date`` pairs a day with the week of the same date, which also
downsamples the daily series. ``join_nearest_week`` is an as-of style join that
pairs each day with the closest week within a tolerance; Spark has no public
as-of join, so the weekly side is expanded to the ``2 * tolerance + 1`` days it
may serve and joined on equality. The expansion is bounded by the tolerance,
never by the data, and no pair of rows outside the tolerance is produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_exact_date(daily: DataFrame, weekly: DataFrame, keys: Sequence[str] = ("asset",),
                    date: str = "date", week: str = "week") -> DataFrame:
    """Inner equi-join of the daily date to the weekly date on the shared keys.

    NULL dates never match, repeated dates multiply rows, a NULL daily value is
    kept. The week column is folded into ``date``.
    """
    right = weekly.withColumnRenamed(week, date)
    return daily.join(right, [*keys, date], "inner")


def join_nearest_week(daily: DataFrame, weekly: DataFrame, keys: Sequence[str] = ("asset",),
                      tolerance_days: int = 3, date: str = "date", week: str = "week") -> DataFrame:
    """Pair each daily row with the nearest weekly row within ``tolerance_days``.

    Inner join: daily rows with no week in range are dropped. The tolerance is
    inclusive, a later week may match and the earlier week wins a tie.
    Which week is nearest depends on the day alone, so it is chosen on the
    weekly side, and the daily side is joined once.
    """
    if tolerance_days < 0:
        raise ValueError("tolerance_days must not be negative")
    keys = list(keys)
    weekly_cols = [c for c in weekly.columns if c not in keys]
    offsets = F.sequence(F.lit(-tolerance_days), F.lit(tolerance_days))
    expanded = (weekly.select(*keys, *weekly_cols, F.explode(offsets).alias("_offset"))
                .withColumn("_day", F.date_add(F.col(week), F.col("_offset"))))
    others = [c for c in weekly_cols if c != week]
    best = (expanded.groupBy(*keys, F.col("_day").alias(date))
            .agg(F.min(F.struct(F.abs(F.col("_offset")).alias("_dist"), F.col(week).alias("_week"),
                                *others)).alias("_b"))
            .select(*keys, date, F.col("_b._week").alias(week),
                    *[F.col(f"_b.{c}").alias(c) for c in others]))
    return daily.join(best, [*keys, date], "inner").select(*daily.columns, week, *others)


def gold_project(joined: DataFrame, keys: Sequence[str] = ("asset", "venue"),
                 date: str = "date", smoothed: str = "price_ma",
                 interest: str = "interest") -> DataFrame:
    """Pick and name the gold columns: keys, date, smoothed price and interest."""
    return joined.select(*keys, F.col(date).alias("date"), F.col(smoothed).alias("price_ma"),
                         F.col(interest).alias("interest"))
