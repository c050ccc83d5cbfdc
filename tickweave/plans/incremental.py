"""Upkeep of silver and gold as files land, run after run, and the way back.

Each run takes the manifest files not yet in the job's processed log (and, when ``up_to``
is given, landed by then), updates the stored layers and finally appends the files to the
log. The lines of every delivery are kept, typed, beside the silver layer. Silver holds,
per key, the line that is largest in (landed_at, file_id, line_no), so any batching of
the files ends in the same rows as one batch run over all of them.

Because earlier deliveries are still there, files can also be withdrawn: their lines stop
counting, and what they had replaced counts again.

Silver is partitioned by a hash bucket of the asset and gold by asset, and a run rewrites
only the partitions it touches. Deliveries are sorted by bucket, so a rewrite skips the
others' row groups. Neighbour fills and moving averages depend
on whole series, and a series lies within one partition.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickweave.operators.cleaning import latest_per_key
from tickweave.plans import gold as gold_plans
from tickweave.plans import silver as silver_plans
from tickweave.plans.silver import DELIVERY_ORDER, INTEREST_KEYS, PRICE_KEYS
from tickweave.session import materialize, small_tasks
from tickweave.sinks.parquet import parquet_scan, parquet_sink
from tickweave.sinks.store import ProcessedLog, hash_bucket, read_or_empty, remove_folder, replace_partitions
from tickweave.sources.landing import Landing

GOLD_COLUMNS = "asset string, venue string, date date, price_ma double, interest int"


def _visible_files(landing: Landing, up_to) -> DataFrame:
    files = landing.feed_files
    if up_to is not None:
        files = files.where(F.col("landed_at") <= F.lit(up_to).cast("timestamp"))
    return files


def _new_files(landing: Landing, log: ProcessedLog, up_to, staging: str) -> DataFrame | None:
    """Snapshot of the manifest entries this run takes, or None when there are none."""
    pending = (_visible_files(landing, up_to)
               .join(log.read().select("file_id"), "file_id", "left_anti"))
    if pending.limit(1).count() == 0:
        return None
    path = f"{staging}/files-{uuid.uuid4().hex[:12]}"
    parquet_sink(pending, path)
    return parquet_scan(landing.spark, path)


def file_summary(new: DataFrame):
    """Number of new files and their smallest and largest id, in one small job."""
    return new.agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("lo"),
                   F.max("file_id").alias("hi")).first()


def lines_of(lines: DataFrame, new: DataFrame, summary=None) -> DataFrame:
    """The lines of the files in ``new``.

    The id range of the new files is added as a plain filter: Parquet can use
    it against row-group statistics, so when lines are appended file by file
    the row groups of older files are skipped rather than read. The semi-join
    then keeps exactly the new files' lines.
    """
    summary = summary or file_summary(new)
    in_range = F.col("file_id").between(F.lit(summary["lo"]), F.lit(summary["hi"]))
    return lines.where(in_range).join(new.select("file_id"), "file_id", "left_semi")


def landing_cutoffs(landing: Landing, n_runs: int) -> list:
    """Landing-time cut-offs that split the manifest into ``n_runs`` similar runs.

    The last run has no cut-off (everything landed so far).
    """
    if n_runs <= 1:
        return [None]
    qs = [i / n_runs for i in range(1, n_runs)]
    micros = (landing.feed_files
              .agg(F.percentile_approx(F.unix_micros("landed_at"), qs, 10_000).alias("q"))
              .first()["q"])
    epoch = dt.datetime(1970, 1, 1)
    cuts = sorted({epoch + dt.timedelta(microseconds=int(m)) for m in micros})
    return [*cuts, None]


class _IncrementalJob:
    def __init__(self, landing: Landing, store_root: str):
        self.landing = landing
        self.spark = landing.spark
        self.root = store_root.rstrip("/")
        self.log = ProcessedLog(self.spark, f"{self.root}/processed")

    def run_all(self, cutoffs) -> int:
        """One run per cut-off, in order; returns the number of files processed."""
        return sum(self.run(c) for c in cutoffs)

    def run(self, up_to=None) -> int:
        """Process the files landed since the last committed run (up to ``up_to``).

        The list of files is stored in a folder of this run only, removed when the run ends.
        """
        staging = f"{self.root}/_staging/run-{uuid.uuid4().hex[:12]}"
        try:
            new = _new_files(self.landing, self.log, up_to, staging)
            if new is None:
                return 0
            summary = file_summary(new)
            self.process(new, summary)
            self.log.commit(new, uuid.uuid4().hex)
            return summary["n"]
        finally:
            remove_folder(self.spark, staging)

    def process(self, new: DataFrame, summary) -> None:
        raise NotImplementedError


class Stored(NamedTuple):
    """What one run or micro-batch has added: its typed lines and the buckets they touch."""

    lines: DataFrame
    buckets: list[int]


class _SilverUpkeep(_IncrementalJob):
    """Typed lines of all deliveries of one feed, and the silver layer that follows from them."""

    feed: str
    keys: tuple[str, ...]
    value: str
    value_type: str
    layer = "silver"

    def __init__(self, landing: Landing, store_root: str, withdrawn: ProcessedLog | None = None):
        super().__init__(landing, store_root)
        self.withdrawn = withdrawn or ProcessedLog(self.spark, f"{self.root}/withdrawn")
        keys = ", ".join(f"{k} {'date' if k in ('date', 'week') else 'string'}" for k in self.keys)
        silver = f"{keys}, {self.value} {self.value_type}"
        self.silver_schema = StructType.fromDDL(f"{silver}, bucket int")
        self.line_schema = StructType.fromDDL(f"{silver}, landed_at timestamp, file_id long, line_no int, bucket int")

    def typed(self, lines: DataFrame, files: DataFrame | None) -> DataFrame:
        """Usable lines with the columns of the keys, the value and the delivery order."""
        raise NotImplementedError

    def finished(self, kept: DataFrame) -> DataFrame:
        """Silver rows from the kept line of every key."""
        return kept

    def process(self, new: DataFrame, summary) -> None:
        self.fold(lines_of(self.landing.table(self.feed), new, summary), new)

    def fold(self, lines: DataFrame, files: DataFrame | None = None) -> Stored:
        """Take landed lines in, and bring the silver rows of their assets up to date."""
        return self.add(self.typed(lines, files))

    def add(self, typed: DataFrame) -> Stored:
        """Like ``fold``, for lines that are typed already. Lines that come again change nothing."""
        path = f"{self.root}/deliveries/run=r{uuid.uuid4().hex[:12]}"
        with small_tasks(typed.sparkSession):
            (typed.withColumn("bucket", hash_bucket("asset")).select(*self.line_schema.fieldNames())
             .hint("rebalance", "bucket").sortWithinPartitions("bucket").write.parquet(path))
        lines = self.spark.read.schema(self.line_schema).parquet(path)
        buckets = [r["bucket"] for r in lines.select("bucket").distinct().collect()]
        self.rewrite(buckets)
        return Stored(lines, buckets)

    def deliveries(self) -> DataFrame:
        """The typed lines of all deliveries, withdrawn ones too."""
        return read_or_empty(self.spark, f"{self.root}/deliveries", self.line_schema)

    def rewrite(self, buckets: list[int], may_empty: bool = False) -> None:
        """Derive the silver rows of some buckets from all deliveries that count."""
        if not buckets:
            return
        lines = (self.deliveries().where(F.col("bucket").isin(buckets))
                 .join(self.withdrawn.read().select("file_id"), "file_id", "left_anti"))
        kept = latest_per_key(lines, (*self.keys, "bucket"), DELIVERY_ORDER, (self.value,))
        emptied = self.spark.createDataFrame([(b,) for b in buckets], "bucket int") if may_empty else None
        replace_partitions(self.finished(kept).select(*self.silver_schema.fieldNames()), f"{self.root}/{self.layer}",
                           "bucket", emptied)

    def silver(self) -> DataFrame:
        """The silver layer with its buckets."""
        return read_or_empty(self.spark, f"{self.root}/{self.layer}", self.silver_schema).where(
            F.col(self.keys[-1]).isNotNull())

    def table(self) -> DataFrame:
        return self.silver().select(*self.keys, self.value)

    def withdraw(self, files: DataFrame) -> DataFrame:
        """Bring silver up to date after ``files`` were withdrawn; return their assets."""
        assets = materialize(self.deliveries().join(files.select("file_id"), "file_id", "left_semi")
                             .select("asset", "bucket").distinct())
        self.rewrite([r["bucket"] for r in assets.select("bucket").distinct().collect()], may_empty=True)
        return assets.select("asset")


class SilverPricesIncremental(_SilverUpkeep):
    """Stored silver prices kept current as price files land."""

    feed, keys, value, value_type = "price_lines", PRICE_KEYS, "price", "double"

    def typed(self, lines: DataFrame, files: DataFrame | None) -> DataFrame:
        return silver_plans.price_lines_typed(self.landing, lines, files).where(F.col("date").isNotNull())

    def finished(self, kept: DataFrame) -> DataFrame:
        return silver_plans.fill_prices(kept)


class SmoothedPricesIncremental(SilverPricesIncremental):
    """Stored silver prices with their moving average ``price_ma`` over ``ma_rows`` rows.

    The average is computed with the fill, over the same sorted series, and stored in the
    same rows. Its layer has a folder of its own, ``smoothed``.
    """

    layer = "smoothed"

    def __init__(self, landing: Landing, store_root: str, ma_rows: int):
        super().__init__(landing, store_root)
        self.ma_rows = ma_rows
        self.silver_schema = StructType([*self.silver_schema.fields, StructField("price_ma", DoubleType())])

    def finished(self, kept: DataFrame) -> DataFrame:
        return gold_plans.smoothed_prices(super().finished(kept), self.ma_rows)


class SilverInterestIncremental(_SilverUpkeep):
    """Stored silver interest kept current as interest files land."""

    feed, keys, value, value_type = "interest_lines", INTEREST_KEYS, "interest", "int"

    def typed(self, lines: DataFrame, files: DataFrame | None) -> DataFrame:
        return silver_plans.interest_lines_typed(self.landing, lines, files).where(
            F.col("week").isNotNull() & F.col("interest").isNotNull())


class GoldIncrementalRefresh(_IncrementalJob):
    """Gold stored by asset; a run recomputes only assets that received lines."""

    def __init__(self, landing: Landing, store_root: str):
        super().__init__(landing, store_root)
        self.withdrawn = ProcessedLog(self.spark, f"{self.root}/withdrawn")
        self.prices = SilverPricesIncremental(landing, f"{self.root}/prices", self.withdrawn)
        self.interest = SilverInterestIncremental(landing, f"{self.root}/interest", self.withdrawn)

    def process(self, new: DataFrame, summary) -> None:
        added = [feed.fold(lines_of(self.landing.table(feed.feed), new, summary), new)
                 for feed in (self.prices, self.interest)]
        self.refresh(added[0].lines.select("asset").unionByName(added[1].lines.select("asset")))

    def refresh(self, assets: DataFrame, may_empty: bool = False) -> None:
        """Recompute the gold rows of ``assets`` from stored silver."""
        assets = materialize(assets.distinct())
        gold = gold_plans.gold_from_silver(self.prices.table().join(assets, "asset", "left_semi"),
                                           self.interest.table().join(assets, "asset", "left_semi"))
        replace_partitions(gold, f"{self.root}/gold", "asset", assets if may_empty else None, many_small=True)

    def withdraw(self, files: DataFrame) -> None:
        """Take deliveries back: gold becomes what it would be without ``files`` (file_id).

        What a withdrawn line had replaced counts again, and rows that only withdrawn files
        supported go. The files are recorded first, so neither this run nor a later one
        counts them, also if they had not been processed yet. Withdrawing files again
        changes nothing and completes a withdrawal that was stopped.
        """
        files = materialize(files.select("file_id").distinct())
        fresh = files.join(self.withdrawn.read(), "file_id", "left_anti")
        self.withdrawn.commit(fresh.join(self.landing.feed_files.select("file_id", "landed_at"), "file_id", "left"),
                              uuid.uuid4().hex)
        assets = [feed.withdraw(files) for feed in (self.prices, self.interest)]
        self.refresh(assets[0].unionByName(assets[1]), may_empty=True)

    def table(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/gold", GOLD_COLUMNS).where("date IS NOT NULL").select(
            *gold_plans.GOLD_COLUMNS)


class GoldUpkeepByBucket(GoldIncrementalRefresh):
    """Gold stored in the hash buckets of silver, so that frequent updates write few files.

    A folder for each asset would make every update of many assets create as many files.
    """

    def refresh(self, assets: DataFrame, may_empty: bool = False) -> None:
        """Recompute the gold rows of the buckets of ``assets`` from stored silver."""
        buckets = [r["bucket"] for r in assets.select(hash_bucket("asset").alias("bucket")).distinct().collect()]
        if not buckets:
            return
        touched = F.col("bucket").isin(buckets)
        gold = gold_plans.gold_from_silver(self.prices.silver().where(touched), self.interest.silver().where(touched))
        emptied = self.spark.createDataFrame([(b,) for b in buckets], "bucket int") if may_empty else None
        replace_partitions(gold.withColumn("bucket", hash_bucket("asset")), f"{self.root}/gold", "bucket", emptied)
