"""Price files held against what was known before they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.plans.silver import PRICE_KEYS, SERIES_KEYS, price_lines_typed
from tickweave.session import materialize
from tickweave.sources.landing import Landing


def _nearest_known(days: DataFrame) -> DataFrame:
    """For files that share no day with earlier ones: the closest days, and how prices compare there.

    Only the first files of a series and those that extend it get here, so a series is
    matched to few files. Returns file_id, gap_days and ratio.
    """
    first = (days.groupBy("file_id").agg(F.count("price").alias("n"), F.count(F.col("price") * F.col("known")).alias("common"))
             .where("n > 0 AND common = 0").select("file_id"))
    new = days.where("price IS NOT NULL").join(first, "file_id", "left_semi")
    arrivals = new.select("file_id", *SERIES_KEYS, "landed").distinct()
    held = days.where("price IS NOT NULL").select(
        *SERIES_KEYS, "date", F.col("price").alias("known"), F.col("landed").alias("since"), "until")
    known = (arrivals.join(held, [*SERIES_KEYS])
             .where("since < landed AND (until IS NULL OR until >= landed)").select("file_id", "date", "known"))
    marks = new.select("file_id", "date", "price").unionByName(known, allowMissingColumns=True)
    seen = F.when(F.col("known").isNotNull(), F.struct("date", "known"))
    by_day = Window.partitionBy("file_id")
    sides = [F.last(seen, ignorenulls=True).over(by_day.orderBy(order)) for order in (F.col("date"), F.desc("date"))]
    gap = F.abs(F.date_diff("date", F.col("near.date")))
    return (marks.withColumn("near", F.array(*sides)).where("price IS NOT NULL")
            .select("file_id", "date", "price", F.explode("near").alias("near")).where("near IS NOT NULL")
            .groupBy("file_id", gap.alias("gap_days")).agg(F.median(F.col("price") / F.col("near.known")).alias("ratio"))
            .groupBy("file_id").agg(F.min(F.struct("gap_days", "ratio")).alias("closest"))
            .select("file_id", "closest.*"))


def price_delivery_check(landing: Landing) -> DataFrame:
    """One row per price file: how its prices compare with those known before it landed.

    ``ratio`` is the median of new to known price over the days that both have, or else over
    the closest days, ``gap_days`` apart. A file for another asset, in another currency or with
    misread separators has a ratio far from 1. Prices that are not positive do not count.
    """
    landed = F.struct("landed_at", "file_id")
    positive = F.when(F.col("last.price") > 0, F.col("last.price"))
    delivered = (price_lines_typed(landing).where("date IS NOT NULL AND venue IS NOT NULL")
                 .groupBy(*PRICE_KEYS, "landed_at", "file_id").agg(F.max(F.struct("line_no", "price")).alias("last"))
                 .select(*PRICE_KEYS, "file_id", landed.alias("landed"), positive.alias("price")))
    in_time = Window.partitionBy(*PRICE_KEYS).orderBy("landed")
    days = materialize(delivered.withColumns({
        "known": F.lag("price").over(in_time), "until": F.lead("landed").over(in_time)}))
    ratio = F.col("price") / F.col("known")
    files = days.groupBy("file_id").agg(
        F.count("price").alias("n_days"), F.count(ratio).alias("n_common"),
        F.count_if(F.col("price") != F.col("known")).alias("n_changed"), F.median(ratio).alias("common_ratio"))
    shared = F.col("n_common") > 0
    return (landing.feed_files.where("feed = 'price'").select("file_id", "asset", "venue")
            .join(files, "file_id", "left").join(_nearest_known(days), "file_id", "left")
            .select("file_id", "asset", "venue", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_days", "n_common", "n_changed")],
                    F.when(shared, F.lit(0)).otherwise(F.col("gap_days")).alias("gap_days"),
                    F.when(shared, F.col("common_ratio")).otherwise(F.col("ratio")).alias("ratio")))
