"""Publishing gold to warehouse tables, and the end-to-end raw-to-warehouse job.

Gold can be held in one table (asset, venue, date, price_ma, interest),
appended to or merged by key, or split into two typed tables: smoothed
prices per series day and interest per asset week.

``run_pipeline`` runs raw ingest, both silver stages, gold and the load in
one application. Each stage writes its own layer; the first failure stops
the run, later stages are reported as skipped and write nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.plans import gold as gold_plans
from tickweave.plans import silver as silver_plans
from tickweave.sinks.parquet import write_layer
from tickweave.sinks.warehouse import (append_rows, check_schema, create_schema, create_table,
                                       merge_by_key)
from tickweave.sources.landing import Landing
from tickweave.sources.raw import ingest_raw, landed_line_count

GOLD_TABLE_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()), T.StructField("venue", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("price_ma", T.DoubleType()),
    T.StructField("interest", T.IntegerType())])

PRICE_TABLE_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()), T.StructField("venue", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("price", T.DoubleType())])

INTEREST_TABLE_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()), T.StructField("week", T.DateType()),
    T.StructField("interest", T.IntegerType())])

GOLD_KEYS = ("asset", "venue", "date")


def new_schema_name(prefix: str = "tickweave_wh") -> str:
    """A fresh database name, so concurrent runs never share tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def gold_for_table(gold: DataFrame) -> DataFrame:
    """Gold with the warehouse column types."""
    return gold.select(F.col("asset").cast("string"), F.col("venue").cast("string"),
                       F.col("date").cast("date"), F.col("price_ma").cast("double"),
                       F.col("interest").cast("int"))


def load_gold(gold: DataFrame, table: str) -> DataFrame:
    """Append gold to an existing table after checking its schema; report the load."""
    return append_rows(gold_for_table(gold), table)


def split_gold(gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gold as price rows (one per gold row) and interest rows (one per asset week)."""
    prices = gold.select("asset", "venue", "date", F.col("price_ma").cast("double").alias("price"))
    interest = (gold.select("asset", F.col("date").alias("week"), F.col("interest").cast("int"))
                .dropDuplicates(["asset", "week"]))
    return prices, interest


def load_split(gold: DataFrame, schema: str, location: str | None = None,
               price_table: str = "price", interest_table: str = "interest") -> tuple[str, str]:
    """Create the schema and both typed tables when absent, check them, and load them.

    Both schemas are checked before either table receives a row.
    """
    spark = gold.sparkSession
    create_schema(spark, schema, location)
    p_name, i_name = f"{schema}.{price_table}", f"{schema}.{interest_table}"
    create_table(spark, p_name, PRICE_TABLE_SCHEMA)
    create_table(spark, i_name, INTEREST_TABLE_SCHEMA)
    prices, interest = split_gold(gold)
    check_schema(prices, spark.table(p_name), p_name)
    check_schema(interest, spark.table(i_name), i_name)
    append_rows(prices, p_name)
    append_rows(interest, i_name)
    return p_name, i_name


def split_tables_as_one(spark: SparkSession, price_table: str, interest_table: str) -> DataFrame:
    """Both split tables as one set: target, asset, venue, day, value."""
    prices = spark.table(price_table).select(
        F.lit("price").alias("target"), "asset", "venue", F.col("date").alias("day"),
        F.col("price").cast("double").alias("value"))
    interest = spark.table(interest_table).select(
        F.lit("interest").alias("target"), "asset", F.lit(None).cast("string").alias("venue"),
        F.col("week").alias("day"), F.col("interest").cast("double").alias("value"))
    return prices.unionByName(interest)


def create_gold_table(spark: SparkSession, table: str, partitioned: bool = False) -> None:
    """Create an empty gold table (optionally partitioned by asset) when absent."""
    create_table(spark, table, GOLD_TABLE_SCHEMA, partition_by=("asset",) if partitioned else ())


def upsert_gold(gold: DataFrame, table: str) -> DataFrame:
    """Merge gold into a table partitioned by asset, keyed by (asset, venue, date)."""
    return merge_by_key(gold_for_table(gold), table, GOLD_KEYS, "asset")


# ---------------------------------------------------------------- end to end

STAGES = ("ingest", "silver_prices", "silver_interest", "gold", "load")


REPORT_SCHEMA = "stage string, status string, n_rows bigint, error string"


class StageFailed(RuntimeError):
    """A stage of a pipeline run has failed; ``report`` holds the outcome of all stages."""

    def __init__(self, report: "StageReport") -> None:
        stage, _, _, error = next(row for row in report.rows if row[1] == "failed")
        super().__init__(f"stage {stage} failed: {error}")
        self.report = report


@dataclass
class StageReport:
    """Outcome of each stage of one pipeline run, with the error text of a failed one."""

    rows: list = field(default_factory=list)

    def raise_if_failed(self) -> None:
        """Raise ``StageFailed`` unless every stage is done."""
        if any(row[1] == "failed" for row in self.rows):
            raise StageFailed(self)

    def add(self, stage: str, status: str, n_rows: int, error: str | None = None) -> None:
        self.rows.append((stage, status, int(n_rows), error))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(s, st, n) for s, st, n, _ in self.rows],
            "stage string, status string, n_rows bigint")


def run_pipeline(landing: Landing, lake_root: str, table: str) -> StageReport:
    """Raw ingest, silver prices, silver interest, gold and load, stopping at a failure.

    Manifest entries without lines do not fail the ingest: the per-entry report
    in the raw layer names them, and the later stages work on all files that
    arrived. A stage fails on an error; after it every later stage is reported
    as skipped with no rows and writes nothing. The report is also added to
    ``stage_report`` in the lake folder, with the error text. Use its
    ``raise_if_failed`` to pass a failure on.
    """
    spark = landing.spark
    report = StageReport()
    root = lake_root.rstrip("/")
    state: dict[str, DataFrame] = {}

    def ingest() -> int:
        write_layer(ingest_raw(landing, f"{root}/raw"), f"{root}/raw/manifest_report")
        return landed_line_count(spark, f"{root}/raw").first()["n_rows"] or 0

    def silver_p() -> int:
        state["prices"] = write_layer(silver_plans.silver_prices(landing), f"{root}/silver/prices")
        return state["prices"].count()

    def silver_i() -> int:
        state["interest"] = write_layer(silver_plans.silver_interest(landing),
                                        f"{root}/silver/interest")
        return state["interest"].count()

    def gold() -> int:
        state["gold"] = write_layer(
            gold_plans.gold_from_silver(state["prices"], state["interest"]), f"{root}/gold")
        return state["gold"].count()

    def load() -> int:
        rep = load_gold(state["gold"], table).first()
        return rep["rows_appended"]

    steps = dict(zip(STAGES, (ingest, silver_p, silver_i, gold, load)))
    failed = False
    for name in STAGES:
        if failed:
            report.add(name, "skipped", 0)
            continue
        try:
            report.add(name, "done", steps[name]())
        except Exception as exc:  # any error stops the run and is reported
            report.add(name, "failed", 0, f"{type(exc).__name__}: {exc}")
            failed = True
    spark.createDataFrame(report.rows, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/stage_report")
    return report
