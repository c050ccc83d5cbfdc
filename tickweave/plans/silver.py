"""Silver layer plans: typed, deduplicated and gap-filled series.

Price lines become one row per series day (series = asset and venue):

1. join each line to the manifest for its venue and landing time, and to the
   venue table for its text conventions;
2. parse the date (venue pattern, then ISO) and drop undated lines;
3. parse the price at float precision; -1, NaN and bad text become NULL;
4. keep, per (asset, venue, date), the line of the latest-landed file, then the
   larger file id, then the larger line number;
5. fill each NULL with the mean of the valid prices two rows either side.

Interest lines become one row per (asset, week) the same way, dropping lines
with an invalid week or value instead of filling them.

Shuffles: the manifest join (on file id, or a broadcast when the planner sees a
small manifest), the deduplication (on asset, venue and date, so the deliveries of a
hot asset spread over many tasks) and the window
(on asset and venue, over deduplicated rows only, at most one per day).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.parsing import (interest_text_invalid, interest_value, line_date,
                                         normalise_number_text, parse_float_number,
                                         parse_iso_date, price_text_state, price_value, traded_volume)
from tickweave.operators.cleaning import impute_centered_mean, latest_per_key
from tickweave.sources.landing import Landing

SERIES_KEYS = ("asset", "venue")
PRICE_KEYS = ("asset", "venue", "date")
INTEREST_KEYS = ("asset", "week")
DELIVERY_ORDER = ("landed_at", "file_id", "line_no")


def price_lines_located(landing: Landing, lines: DataFrame | None = None,
                        files: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Price lines with their venue, landing time and venue text conventions.

    ``keep`` names further columns of the lines to carry along.
    Lines whose file is not in the manifest are dropped by the inner join.
    Columns: file_id, line_no, asset, venue, landed_at, date_text, price_text,
    date_format, thousands_sep, decimal_mark, weekend_trading.
    """
    lines = landing.price_lines if lines is None else lines
    files = landing.feed_files if files is None else files
    venues = landing.venue_lookup().frame
    return (lines.select("file_id", "line_no", "asset", F.col("date").alias("date_text"),
                         F.col("price").alias("price_text"), *keep)
            .join(files.select("file_id", "venue", "landed_at"), "file_id", "inner")
            .join(venues, "venue", "left"))


def parsed_date(landing: Landing) -> Column:
    """The date of a located price line, by venue pattern and then ISO."""
    return line_date(F.col("date_text"), F.col("date_format"), landing.venue_lookup().date_formats)


def parsed_price() -> Column:
    """The price of a located price line; NULL when missing or unreadable."""
    return price_value(F.col("price_text"), F.col("thousands_sep"), F.col("decimal_mark"))


def parsed_number() -> Column:
    """The price text of a located line read as a float-precision number.

    Unlike ``parsed_price`` the -1 sentinel is kept; NaN and bad text are NULL.
    """
    return parse_float_number(normalise_number_text(
        F.col("price_text"), F.col("thousands_sep"), F.col("decimal_mark")))


def price_state() -> Column:
    """'missing', 'bad' or 'ok' for the price text of a located line."""
    return price_text_state(F.col("price_text"), F.col("thousands_sep"), F.col("decimal_mark"))


def price_lines_typed(landing: Landing, lines: DataFrame | None = None,
                      files: DataFrame | None = None) -> DataFrame:
    """Located price lines with a parsed ``date`` (may be NULL) and ``price``."""
    located = price_lines_located(landing, lines, files)
    return located.withColumn("date", parsed_date(landing)).withColumn("price", parsed_price())


def silver_prices_unfilled(landing: Landing, lines: DataFrame | None = None,
                           files: DataFrame | None = None,
                           with_origin: bool = False) -> DataFrame:
    """One row per kept (asset, venue, date) with its price before gap filling.

    ``with_origin`` adds the landed_at, file_id and line_no of the kept line.
    """
    typed = price_lines_typed(landing, lines, files).where(F.col("date").isNotNull())
    kept = latest_per_key(typed, PRICE_KEYS, DELIVERY_ORDER, ("price",))
    cols = [*PRICE_KEYS, "price", *(DELIVERY_ORDER if with_origin else ())]
    return kept.select(*cols)


def fill_prices(unfilled: DataFrame, radius: int = 2) -> DataFrame:
    """Fill NULL prices from ``radius`` rows either side, one pass."""
    return impute_centered_mean(unfilled, SERIES_KEYS, "date", "price", radius)


def silver_prices(landing: Landing, lines: DataFrame | None = None,
                  files: DataFrame | None = None) -> DataFrame:
    """The silver price table: asset, venue, date, price."""
    return fill_prices(silver_prices_unfilled(landing, lines, files)).select(
        *PRICE_KEYS, "price")


def silver_prices_with_raw(landing: Landing, lines: DataFrame | None = None,
                           files: DataFrame | None = None) -> DataFrame:
    """Silver prices with ``price_raw``, the kept line's price before the fill."""
    unfilled = silver_prices_unfilled(landing, lines, files).withColumn(
        "price_raw", F.col("price"))
    return fill_prices(unfilled).select(*PRICE_KEYS, "price_raw", "price")


def silver_candles(landing: Landing) -> DataFrame:
    """The whole candle of each silver day: open, high, low, close, volume and consistent.

    All values come from the line that silver keeps for the day, typed like its price, and
    nothing is filled. ``consistent`` says whether low and high enclose open and close.
    """
    texts = ("price_text", "open", "high", "low", "volume", "thousands_sep", "decimal_mark")
    dated = (price_lines_located(landing, keep=("open", "high", "low", "volume"))
             .withColumn("date", parsed_date(landing)).where(F.col("date").isNotNull()))
    kept = latest_per_key(dated, PRICE_KEYS, DELIVERY_ORDER, texts)
    typed = {name: price_value(F.col(text), F.col("thousands_sep"), F.col("decimal_mark"))
             for name, text in (("open", "open"), ("high", "high"), ("low", "low"), ("close", "price_text"))}
    candles = kept.select(*PRICE_KEYS, *[value.alias(name) for name, value in typed.items()],
                          traded_volume(F.col("volume")).alias("volume"))
    complete = reduce(and_, [F.col(name).isNotNull() for name in typed])
    encloses = (F.col("low") <= F.least("open", "close")) & (F.col("high") >= F.greatest("open", "close"))
    return candles.withColumn("consistent", F.when(complete, encloses))


def price_lines_classified(landing: Landing, lines: DataFrame | None = None,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Every price line with its parse results and why it cannot feed silver.

    ``keep`` names further columns of the lines to carry along.

    Lines of files missing from the manifest are kept (left join) so they can
    be reported. Columns: file_id, line_no, asset, date_text, price_text,
    venue, landed_at, weekend_trading, date, price_number (the number, -1
    kept), price (-1 as NULL), state ('missing', 'bad' or 'ok' for the price
    text) and reason ('unknown_file', 'bad_date', 'bad_price' or NULL for a
    usable line).
    """
    lines = landing.price_lines if lines is None else lines
    files = landing.feed_files.select("file_id", "venue", "landed_at",
                                      F.lit(True).alias("_known"))
    located = (lines.select("file_id", "line_no", "asset", F.col("date").alias("date_text"),
                            F.col("price").alias("price_text"), *keep)
               .join(files, "file_id", "left")
               .join(landing.venue_lookup().frame, "venue", "left"))
    typed = (located.withColumn("date", parsed_date(landing))
             .withColumn("price_number", parsed_number())
             .withColumn("price", F.nullif(F.col("price_number"), F.lit(-1.0)))
             .withColumn("state", price_state()))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
              .when(F.col("date").isNull(), F.lit("bad_date"))
              .when(F.col("state") == F.lit("bad"), F.lit("bad_price")))
    return typed.withColumn("reason", reason).drop("_known")


def silver_prices_as_of(landing: Landing, as_of) -> DataFrame:
    """Silver prices rebuilt from only the files landed at or before ``as_of``."""
    files = landing.feed_files.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    return silver_prices(landing, files=files)


def interest_lines_located(landing: Landing, lines: DataFrame | None = None,
                           files: DataFrame | None = None) -> DataFrame:
    """Interest lines with their landing time; unknown files are dropped."""
    lines = landing.interest_lines if lines is None else lines
    files = landing.feed_files if files is None else files
    return (lines.select("file_id", "line_no", "asset", F.col("week").alias("week_text"),
                         F.col("value").alias("value_text"))
            .join(files.select("file_id", "landed_at"), "file_id", "inner"))


def interest_lines_typed(landing: Landing, lines: DataFrame | None = None,
                         files: DataFrame | None = None) -> DataFrame:
    """Located interest lines with a parsed ``week`` and ``interest`` (may be NULL)."""
    located = interest_lines_located(landing, lines, files)
    return (located.withColumn("week", parse_iso_date(F.trim(F.col("week_text"))))
            .withColumn("interest", interest_value(F.col("value_text"))))


def interest_lines_classified(landing: Landing, lines: DataFrame | None = None) -> DataFrame:
    """Every interest line with its parse results and why silver drops it.

    reason: 'unknown_file', 'bad_week', 'bad_value' or NULL for a usable line.
    """
    lines = landing.interest_lines if lines is None else lines
    files = landing.feed_files.select("file_id", "landed_at", F.lit(True).alias("_known"))
    located = (lines.select("file_id", "line_no", "asset", F.col("week").alias("week_text"),
                            F.col("value").alias("value_text"))
               .join(files, "file_id", "left"))
    typed = (located.withColumn("week", parse_iso_date(F.trim(F.col("week_text"))))
             .withColumn("interest", interest_value(F.col("value_text"))))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_file"))
              .when(F.col("week").isNull(), F.lit("bad_week"))
              .when(interest_text_invalid(F.col("value_text")), F.lit("bad_value")))
    return typed.withColumn("reason", reason).drop("_known")


def silver_interest(landing: Landing, lines: DataFrame | None = None,
                    files: DataFrame | None = None, with_origin: bool = False) -> DataFrame:
    """The silver interest table: asset, week, interest.

    Values are kept as landed; downloads scaled differently are not rescaled.
    """
    typed = interest_lines_typed(landing, lines, files).where(
        F.col("week").isNotNull() & F.col("interest").isNotNull())
    kept = latest_per_key(typed, INTEREST_KEYS, DELIVERY_ORDER, ("interest",))
    return kept.select(*INTEREST_KEYS, "interest", *(DELIVERY_ORDER if with_origin else ()))
