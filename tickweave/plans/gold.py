"""Gold layer plans: smoothed daily prices paired with weekly search interest.

``gold_price_interest`` is the published gold table: a ten-row trailing mean
over every daily silver row, then an exact match of the day to an interest
week of the same asset. The alternatives follow the project's prose instead of
its code: a ten-calendar-day mean with a nearest-week match, or a weekly
resample before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickweave.operators.align import gold_project, join_exact_date, join_nearest_week
from tickweave.operators.rolling import moving_avg_days, moving_avg_rows, resample
from tickweave.plans.silver import PRICE_KEYS, SERIES_KEYS

GOLD_COLUMNS = ("asset", "venue", "date", "price_ma", "interest")


def smoothed_prices(silver_prices: DataFrame, n: int = 10) -> DataFrame:
    """Silver prices with a trailing mean over ``n`` rows of each series."""
    return moving_avg_rows(silver_prices, SERIES_KEYS, "date", "price", n, "price_ma")


def gold_from_silver(silver_prices: DataFrame, silver_interest: DataFrame,
                     n: int = 10) -> DataFrame:
    """Gold rows: the smoothed price of each day whose date is a landed week.

    The mean runs over all daily rows before the match, so it is a ten-day and
    not a ten-week mean. Rows with a NULL mean are kept.
    """
    smoothed = smoothed_prices(silver_prices, n)
    joined = join_exact_date(smoothed.select(*PRICE_KEYS, "price_ma"),
                             silver_interest.select("asset", "week", "interest"),
                             keys=("asset",))
    return gold_project(joined)


def gold_nearest_week(silver_prices: DataFrame, silver_interest: DataFrame,
                      days: int = 10, tolerance_days: int = 3) -> DataFrame:
    """Ten-calendar-day mean paired with the nearest week within a tolerance."""
    smoothed = moving_avg_days(silver_prices, SERIES_KEYS, "date", "price", days, "price_ma")
    paired = join_nearest_week(smoothed.select(*PRICE_KEYS, "price_ma"),
                               silver_interest.select("asset", "week", "interest"),
                               keys=("asset",), tolerance_days=tolerance_days)
    return paired.select(*PRICE_KEYS, "price_ma", "week", "interest")


def gold_weekly_resampled(silver_prices: DataFrame, silver_interest: DataFrame) -> DataFrame:
    """Weekly mean prices matched to the interest of the same Sunday week."""
    weekly = resample(silver_prices, SERIES_KEYS, "date", "price", "week")
    return (weekly.join(silver_interest.select("asset", "week", "interest"),
                        ["asset", "week"], "inner")
            .select("asset", "venue", "week", "price_avg", "n_obs", "interest"))


def prices_nearest_week(silver_prices: DataFrame, silver_interest: DataFrame,
                        tolerance_days: int = 3) -> DataFrame:
    """Each silver price with the interest of the nearest week within tolerance."""
    paired = join_nearest_week(silver_prices.select(*PRICE_KEYS, "price"),
                               silver_interest.select("asset", "week", "interest"),
                               keys=("asset",), tolerance_days=tolerance_days)
    return paired.select(*PRICE_KEYS, "price", "week", "interest")
