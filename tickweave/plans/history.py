"""Silver and gold over time: every state a price has had, and what changed since a moment.

A landed file changes the price of its own days at once. It can also change a missing
price close by, because a fill is the mean over two rows either side: the file may
bring or revise one of these rows, or put a new row between. ``silver_prices_history``
follows each landing time into these fills without rebuilding any past state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.compare import same_number
from tickweave.operators.align import join_exact_date
from tickweave.operators.cleaning import impute_centered_mean
from tickweave.operators.fill import fills_over_time
from tickweave.operators.rolling import moving_avg_rows
from tickweave.plans.silver import (DELIVERY_ORDER, INTEREST_KEYS, PRICE_KEYS, SERIES_KEYS, interest_lines_typed,
                                    price_lines_typed)
from tickweave.session import materialize
from tickweave.sources.landing import Landing


def _changes(states: DataFrame, differs: Column) -> DataFrame:
    """Keep the states of each day that differ from the one before, with the time each held."""
    in_time = Window.partitionBy(*PRICE_KEYS).orderBy("known_from")
    first = F.lag("known_from").over(in_time).isNull()
    marked = states.withColumns({"_before": F.lag("price").over(in_time), "_first": first})
    return (marked.where(F.col("_first") | differs).drop("_before", "_first")
            .withColumn("known_to", F.lead("known_from").over(in_time)))


def delivered_states(landing: Landing) -> DataFrame:
    """Every price a day has had before filling: PRICE_KEYS, price, known_from, known_to.

    Of the lines that land at one moment, the largest file id and line number counts.
    """
    typed = price_lines_typed(landing).where(F.col("date").isNotNull())
    landed = (typed.groupBy(*PRICE_KEYS, F.col("landed_at").alias("known_from"))
              .agg(F.max(F.struct("file_id", "line_no", "price")).alias("w"))
              .select(*PRICE_KEYS, "known_from", F.col("w.price").alias("price")))
    return _changes(landed, ~F.col("price").eqNullSafe(F.col("_before")))


def silver_prices_history(landing: Landing, radius: int = 2) -> DataFrame:
    """Every state of each silver price: PRICE_KEYS, known_from, known_to, price.

    A state holds from ``known_from`` up to, not including, ``known_to``, which is NULL for
    the present one. The rows that hold at a moment are silver as it stood then. Prices that
    differ by rounding only are one state; a price that returns later is a new one.
    """
    states = materialize(delivered_states(landing))
    seen = states.where("price IS NOT NULL").select(*PRICE_KEYS, "known_from", "price")
    filled = fills_over_time(states, SERIES_KEYS, "date", "known_from", "price", radius)
    return _changes(seen.unionByName(filled), ~same_number("price", "_before")).select(
        *PRICE_KEYS, "known_from", "known_to", "price")


def _then_and_now(typed: DataFrame, keys: tuple[str, ...], value: str, since: Column) -> DataFrame:
    """The winning value of each key by now and by ``since``, from one aggregation.

    Adds ``value``, ``old_value`` and ``had``: whether the key had a row by ``since``.
    """
    order = F.struct(*DELIVERY_ORDER, value)
    return (typed.groupBy(*keys)
            .agg(F.max(order).alias("now"), F.max(F.when(F.col("landed_at") <= since, order)).alias("then"))
            .select(*keys, F.col(f"now.{value}").alias(value), F.col(f"then.{value}").alias(f"old_{value}"),
                    F.col("then").isNotNull().alias("had")))


def gold_change_feed(landing: Landing, since: str) -> DataFrame:
    """The gold rows that files landed after ``since`` (a timestamp with its zone) brought or changed.

    ``change`` is 'insert' or 'update'. Applying the rows by (asset, venue, date) to gold
    as it stood at ``since`` gives gold of now. Values that differ by rounding only are equal.
    """
    moment = F.lit(since).cast("timestamp")
    prices = _then_and_now(price_lines_typed(landing).where(F.col("date").isNotNull()), PRICE_KEYS, "price", moment)
    old_series = (*SERIES_KEYS, "had")  # rows that came later neither fill nor count in old windows
    for value, average, series in (("price", "price_ma", SERIES_KEYS), ("old_price", "old_price_ma", old_series)):
        prices = impute_centered_mean(prices, series, "date", value)
        prices = moving_avg_rows(prices, series, "date", value, 10, average)
    interest = _then_and_now(
        interest_lines_typed(landing).where(F.col("week").isNotNull() & F.col("interest").isNotNull()),
        INTEREST_KEYS, "interest", moment).withColumnRenamed("had", "had_interest")
    gold = join_exact_date(prices, interest).withColumn("known", F.col("had") & F.col("had_interest"))
    changed = ~(same_number("price_ma", "old_price_ma") & F.col("interest").eqNullSafe(F.col("old_interest")))
    return gold.where(~F.col("known") | changed).select(
        *PRICE_KEYS, F.when(F.col("known"), F.lit("update")).otherwise(F.lit("insert")).alias("change"),
        "price_ma", "interest", F.when(F.col("known"), F.col("old_price_ma")).alias("old_price_ma"),
        F.when(F.col("known"), F.col("old_interest")).alias("old_interest"))
