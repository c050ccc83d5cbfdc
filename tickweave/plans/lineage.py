"""Which raw lines a gold value comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.plans.silver import PRICE_KEYS, SERIES_KEYS, silver_interest, silver_prices_unfilled
from tickweave.sources.landing import Landing


def gold_lineage(landing: Landing, rows: int = 10, radius: int = 2) -> DataFrame:
    """Every gold row with the price and interest lines behind it, and the weight of each.

    The averaged prices share a weight of 1 evenly. The share of a filled price is split
    evenly among the lines that filled it, so a line near a gap can weigh more than others.
    The interest line has weight 1. All sources of a row come from two bounded row frames
    over its series, so no price is looked up again.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    line = F.struct("file_id", "line_no")
    beside = F.collect_list(F.when(F.col("price").isNotNull(), line)).over(series.rowsBetween(-radius, radius))
    sources = F.when(F.col("price").isNotNull(), F.array(line)).otherwise(beside)
    averaged = F.collect_list(F.when(F.size("sources") > 0, F.col("sources"))).over(series.rowsBetween(1 - rows, 0))
    prices = (silver_prices_unfilled(landing, with_origin=True).withColumn("sources", sources)
              .select(*PRICE_KEYS, averaged.alias("averaged")))
    interest = silver_interest(landing, with_origin=True).select(
        "asset", F.col("week").alias("date"),
        F.struct(F.lit("interest").alias("feed"), "file_id", "line_no", F.lit(1.0).alias("weight")).alias("interest"))

    def shares(lines):
        weight = 1 / (F.size("averaged") * F.size(lines))
        return F.transform(lines, lambda l: F.struct(F.lit("price").alias("feed"), l.file_id.alias("file_id"),
                                                     l.line_no.alias("line_no"), weight.alias("weight")))
    behind = F.concat(F.flatten(F.transform("averaged", shares)), F.array("interest"))
    return (prices.join(interest, ["asset", "date"]).select(*PRICE_KEYS, F.inline(behind))
            .groupBy(*PRICE_KEYS, "feed", "file_id", "line_no").agg(F.sum("weight").alias("weight")))
