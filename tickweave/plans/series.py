"""Series plans on silver prices: calendars, fills, resamples and rolling means.

All of them are keyed by the series (asset, venue) and ordered by date, so
one plan handles every series; windows partition by the series key and sort
at most one row per day of a series' span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickweave.operators.calendar import densify_calendar
from tickweave.operators.cleaning import impute_centered_mean
from tickweave.operators.fill import iterative_fill
from tickweave.operators.rolling import moving_avg_days, moving_avg_rows, resample, weekly_ohlc
from tickweave.plans.silver import (PRICE_KEYS, SERIES_KEYS, silver_prices,
                                    silver_prices_unfilled)
from tickweave.session import materialize
from tickweave.sources.landing import Landing


def _trading(landing: Landing) -> DataFrame:
    return landing.venue_lookup().frame.select("venue", "weekend_trading")


def densify_daily_calendar(landing: Landing, silver: DataFrame | None = None) -> DataFrame:
    """Silver prices on every trading day of each series' span; added days marked."""
    silver = materialize(silver_prices(landing)) if silver is None else silver
    return densify_calendar(silver.select(*PRICE_KEYS, "price"), _trading(landing),
                            SERIES_KEYS)


def impute_calendar_days(landing: Landing, radius: int = 2) -> DataFrame:
    """Neighbour-mean fill over the densified calendar, so absent days count as gaps.

    Prices are those before the silver fill; added days start NULL. The fill
    is one pass over rows of the densified series.
    """
    unfilled = materialize(silver_prices_unfilled(landing).select(*PRICE_KEYS, "price"))
    dense = densify_calendar(unfilled, _trading(landing), SERIES_KEYS)
    return impute_centered_mean(dense, SERIES_KEYS, "date", "price", radius).select(
        *PRICE_KEYS, "present", "price")


def iterative_gap_fill(landing: Landing, radius: int = 2) -> DataFrame:
    """Repeat the neighbour-mean fill until no missing price can be filled."""
    unfilled = silver_prices_unfilled(landing).select(*PRICE_KEYS, "price")
    return iterative_fill(unfilled, SERIES_KEYS, "date", "price", radius).select(
        *PRICE_KEYS, "price", "round_filled")


def smoothed_prices(landing: Landing, n: int = 10, silver: DataFrame | None = None) -> DataFrame:
    """Silver prices with the trailing mean over ``n`` rows of each series."""
    silver = silver_prices(landing) if silver is None else silver
    return moving_avg_rows(silver.select(*PRICE_KEYS, "price"), SERIES_KEYS, "date", "price",
                           n, "price_ma")


def moving_avg_calendar_days(landing: Landing, days: int = 10,
                             silver: DataFrame | None = None) -> DataFrame:
    """Silver prices with the mean over the last ``days`` calendar days, inclusive."""
    silver = silver_prices(landing) if silver is None else silver
    return moving_avg_days(silver.select(*PRICE_KEYS, "price"), SERIES_KEYS, "date", "price",
                           days, "price_ma_days")


def weekly_resample(landing: Landing, silver: DataFrame | None = None) -> DataFrame:
    """Sunday-started weeks of silver prices: mean and count of non-NULL prices."""
    silver = silver_prices(landing) if silver is None else silver
    return resample(silver, SERIES_KEYS, "date", "price", "week").select(
        *SERIES_KEYS, "week", "price_avg", "n_obs")


def monthly_resample(landing: Landing, silver: DataFrame | None = None) -> DataFrame:
    """Calendar months of silver prices: mean and count of non-NULL prices."""
    silver = silver_prices(landing) if silver is None else silver
    return resample(silver, SERIES_KEYS, "date", "price", "month").select(
        *SERIES_KEYS, "month", "price_avg", "n_obs")


def weekly_ohlc_prices(landing: Landing, silver: DataFrame | None = None) -> DataFrame:
    """First, high, low and last silver price per series and Sunday-started week."""
    silver = silver_prices(landing) if silver is None else silver
    return weekly_ohlc(silver, SERIES_KEYS, "date", "price").select(
        *SERIES_KEYS, "week", "first_price", "high", "low", "last_price", "n_days")


__all__ = ["densify_daily_calendar", "impute_calendar_days", "iterative_gap_fill",
           "monthly_resample", "moving_avg_calendar_days", "smoothed_prices",
           "weekly_ohlc_prices", "weekly_resample"]
