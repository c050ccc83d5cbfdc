"""Structured Streaming upkeep of silver, smoothed prices, gold and weekly closes.

Landed lines arrive as Parquet files in a folder and are read with
``readStream``; the manifest and venue tables are static lookups. Each
micro-batch is folded into stored layers with ``foreachBatch``:

- typed lines join those of all earlier deliveries, and the largest in
  (landed_at, file_id, line_no) counts per key, so a late delivery of an old
  day still replaces what it should;
- the touched partitions (hash buckets of the asset) are rewritten, and the
  fill and moving averages of their series are recomputed, so a late line also
  updates the neighbours whose fill or average it changes.

Progress lives in the query's checkpoint. A batch that is replayed after a
failure is folded in again with the same result, because lines that come twice
count once. A query can be stopped and started again on the same checkpoint and
layers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickweave.functions.calendar import utc_midnight, week_start_sunday
from tickweave.functions.compare import same_number
from tickweave.operators.cleaning import latest_per_key
from tickweave.operators.rolling import resample
from tickweave.plans import incremental
from tickweave.plans import silver as silver_plans
from tickweave.plans.silver import PRICE_KEYS, SERIES_KEYS
from tickweave.sinks.parquet import parquet_sink
from tickweave.sinks.store import ProcessedLog, read_or_empty, remove_folder
from tickweave.sources.landing import Landing


def line_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line files landing in ``folder`` (Parquet, fixed schema)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _with_waiting_lines(landing: Landing, root: str, handler):
    """Read the manifest afresh for each batch, and let lines wait for their file's entry.

    Lines of files that the manifest does not name yet are set aside under ``root`` and
    join the first batch after their entry has landed. The handlers fold a line that
    they see again into the same rows, so a replayed batch changes nothing.
    """
    spark = landing.spark
    log = ProcessedLog(spark, f"{root}/waited")

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = landing.reload("feed_files").select("file_id", "landed_at")
        waiting = read_or_empty(spark, f"{root}/waiting", batch.schema)
        due = (waiting.join(log.read(), "file_id", "left_anti")
               .join(files, "file_id", "left_semi"))
        unknown = batch.join(files, "file_id", "left_anti")
        if not unknown.isEmpty():
            unknown.write.mode("append").parquet(f"{root}/waiting")
        if due.isEmpty():
            handler(batch, batch_id)
        else:
            handler(batch.unionByName(due), batch_id)
            log.commit(files.join(due, "file_id", "left_semi"), str(batch_id))
    return handle


def _start(landing: Landing, root: str, df: DataFrame, handler, checkpoint: str,
           available_now: bool, name: str) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(_with_waiting_lines(landing, root, handler))
              .option("checkpointLocation", checkpoint)
              .queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def price_stream(landing: Landing, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream price lines with the columns that silver needs.

    The plan of a micro-batch is fixed before its handler runs, so every pass over the
    batch reads all columns that are selected here.
    """
    return line_stream(landing.spark, folder, landing.price_lines.schema, max_files_per_trigger).select(
        "file_id", "line_no", "asset", "date", "price")


class StreamingSilverPrices:
    """Silver prices (and optionally their moving average) kept current from a stream."""

    def __init__(self, landing: Landing, store_root: str, ma_rows: int | None = None):
        self.landing = landing
        self.root = store_root.rstrip("/")
        self.store = (incremental.SmoothedPricesIncremental(landing, self.root, ma_rows) if ma_rows
                      else incremental.SilverPricesIncremental(landing, self.root))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Fold a batch of price lines in."""
        if not batch.isEmpty():
            self.store.fold(batch)

    def start(self, folder: str, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        lines = price_stream(self.landing, folder, max_files_per_trigger)
        return _start(self.landing, self.root, lines, self.handle, checkpoint, available_now,
                      "silver_prices")

    def table(self) -> DataFrame:
        return self.store.table()

    def smoothed_table(self) -> DataFrame:
        """Silver prices with their moving average; for a store made with ``ma_rows``."""
        return self.store.silver().select(*PRICE_KEYS, "price", "price_ma")


class StreamingSilverInterest:
    """Silver interest kept current from a stream of interest lines."""

    def __init__(self, landing: Landing, store_root: str):
        self.landing = landing
        self.store = incremental.SilverInterestIncremental(landing, store_root)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            self.store.fold(batch)

    def start(self, folder: str, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        lines = line_stream(self.landing.spark, folder, self.landing.interest_lines.schema,
                            max_files_per_trigger)
        return _start(self.landing, self.store.root, lines, self.handle, checkpoint, available_now,
                      "silver_interest")

    def table(self) -> DataFrame:
        return self.store.table()


class StreamingGold:
    """Gold kept current from two streams, price lines and interest lines.

    Each batch of either stream updates its silver store, then recomputes
    gold for the buckets of assets it touched from both stores and replaces their
    gold partitions, so a week that arrives before or after its day's prices, or
    a later replacement of either, ends in the same gold rows.
    """

    def __init__(self, landing: Landing, store_root: str):
        self.landing = landing
        self.root = store_root.rstrip("/")
        self.store = incremental.GoldUpkeepByBucket(landing, self.root)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Fold both feeds of one micro-batch, then refresh gold for their buckets."""
        if batch.isEmpty():
            return
        prices = batch.where("feed = 'price'").select(
            "file_id", "line_no", "asset", F.col("t1").alias("date"), F.col("t2").alias("price"))
        interest = batch.where("feed = 'interest'").select(
            "file_id", "line_no", "asset", F.col("t1").alias("week"), F.col("t2").alias("value"))
        added = self.store.prices.fold(prices), self.store.interest.fold(interest)
        self.store.refresh(added[0].lines.select("asset").unionByName(added[1].lines.select("asset")))

    def start(self, price_folder: str, interest_folder: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
        """One query over both line streams, tagged by feed, with one checkpoint."""
        spark = self.landing.spark
        p = line_stream(spark, price_folder, self.landing.price_lines.schema).select(
            F.lit("price").alias("feed"), "file_id", "line_no", "asset",
            F.col("date").alias("t1"), F.col("price").alias("t2"))
        i = line_stream(spark, interest_folder, self.landing.interest_lines.schema).select(
            F.lit("interest").alias("feed"), "file_id", "line_no", "asset",
            F.col("week").alias("t1"), F.col("value").alias("t2"))
        return _start(self.landing, self.root, p.unionByName(i), self.handle, checkpoint,
                      available_now, "gold")

    def table(self) -> DataFrame:
        return self.store.table()


class StreamingWeeklyClose:
    """Weekly price summaries closed ``grace_days`` after each week ends.

    A line is on time when its file landed before the week's Sunday plus
    ``7 + grace_days`` days at 00:00 UTC; later lines go to a side table with
    their file_id and line_no. On-time lines are folded into their own silver
    layer. The stream's watermark is the latest landing time seen; a week is
    closed once the watermark passes its deadline. Each batch emits the weeks that
    its watermark closed, and closed weeks whose summary its lines have changed.
    """

    SUMMARY = "asset string, venue string, week date, price_avg double, n_obs long"

    def __init__(self, landing: Landing, store_root: str, grace_days: int = 14):
        self.landing = landing
        self.root = store_root.rstrip("/")
        self.grace_days = grace_days
        self.silver = incremental.SilverPricesIncremental(landing, f"{self.root}/on_time")
        self.late_path = f"{self.root}/late_lines"
        self.emitted_path = f"{self.root}/weekly_emitted"
        self.progress_path = f"{self.root}/progress"

    def _deadline(self, week: F.Column) -> F.Column:
        return utc_midnight(F.date_add(week, 7 + self.grace_days))

    def _watermark(self, before_batch: int | None = None):
        """Latest landing time seen by the batches before ``before_batch``, or by all.

        A replayed batch has left its own progress already, which must not count as
        earlier, or the weeks that it closes would seem closed.
        """
        progress = read_or_empty(self.landing.spark, self.progress_path,
                                 T.StructType.fromDDL("batch_id long, max_landed_at timestamp"))
        if before_batch is not None:
            progress = progress.where(F.col("batch_id") < before_batch)
        return progress.agg(F.max("max_landed_at").alias("w")).first()["w"]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        before = self._watermark(batch_id)
        staged = f"{self.root}/_staging/batch-{uuid.uuid4().hex[:12]}"
        try:
            touched = self._take_in(self._typed_once(batch, staged), batch_id)
        finally:
            remove_folder(self.landing.spark, staged)
        landed = (batch.select("file_id").distinct()
                  .join(self.landing.feed_files.select("file_id", "landed_at"), "file_id"))
        (landed.agg(F.lit(batch_id).cast("long").alias("batch_id"),
                    F.max("landed_at").alias("max_landed_at"))
         .write.mode("append").parquet(self.progress_path))
        self._emit(batch_id, touched, before, self._watermark(batch_id + 1))

    def _typed_once(self, batch: DataFrame, staged: str) -> DataFrame:
        """The dated lines of a batch, stored in ``staged``.

        Filters on a parsed date would parse the text again for each mention of the date.
        """
        typed = silver_plans.price_lines_typed(self.landing, batch).select(
            "file_id", "line_no", "asset", "venue", "date_text", "price_text", "date", "price", "landed_at")
        parquet_sink(typed, staged)
        return (self.landing.spark.read.schema(typed.schema).parquet(staged).where(F.col("date").isNotNull())
                .withColumn("week", week_start_sunday(F.col("date"))))

    def _take_in(self, typed: DataFrame, batch_id: int) -> DataFrame:
        """Set late lines aside and fold the others into silver; return the assets of the latter."""
        late = F.col("landed_at") >= self._deadline(F.col("week"))
        (typed.where(late)
         .select("file_id", "line_no", "asset", "venue", "date_text", "price_text", "date",
                 "week", "landed_at", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(self.late_path))
        return self.silver.add(typed.where(~late)).lines.select("asset").distinct()

    def _emit(self, batch_id: int, touched_assets: DataFrame, before, after) -> None:
        """Append the weeks this batch closed and the closed weeks it changed.

        Of assets without new lines only the days are read whose week can have closed
        since the watermark ``before``. A summary like the one emitted last is left out.
        """
        if after is None:
            return
        rows = self.silver.table().join(touched_assets.withColumn("touched", F.lit(True)), "asset", "left")
        known = F.coalesce("touched", F.lit(False))
        if before is not None:
            earliest = before.date() - dt.timedelta(days=7 + self.grace_days + 7)
            rows = rows.where(known | (F.col("date") >= F.lit(earliest)))
        weeks = resample(rows.withColumn("touched", known), (*SERIES_KEYS, "touched"), "date", "price", "week").where(
            self._deadline(F.col("week")) <= F.lit(after).cast("timestamp"))
        if before is not None:
            weeks = weeks.where(F.col("touched") | (self._deadline(F.col("week")) > F.lit(before).cast("timestamp")))
        last = self.emitted().alias("last")
        new = weeks.alias("new")
        same = (F.col("new.asset").eqNullSafe(F.col("last.asset")) & F.col("new.venue").eqNullSafe(F.col("last.venue"))
                & (F.col("new.week") == F.col("last.week")) & (F.col("new.n_obs") == F.col("last.n_obs"))
                & same_number("new.price_avg", "last.price_avg"))
        (new.join(last, same, "left_anti")
         .select(*SERIES_KEYS, "week", "price_avg", "n_obs", F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(self.emitted_path))

    def start(self, folder: str, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
        lines = price_stream(self.landing, folder, max_files_per_trigger)
        return _start(self.landing, self.root, lines, self.handle, checkpoint, available_now,
                      "weekly_close")

    def emitted(self) -> DataFrame:
        """The latest emitted summary of every closed week."""
        schema = T.StructType.fromDDL(f"{self.SUMMARY}, batch_id long")
        emitted = read_or_empty(self.landing.spark, self.emitted_path, schema)
        return latest_per_key(emitted, ("asset", "venue", "week"), ("batch_id",),
                              ("price_avg", "n_obs")).select("asset", "venue", "week", "price_avg", "n_obs")

    def table(self) -> DataFrame:
        """The summary of every week: as emitted for closed ones, as it stands for open ones."""
        watermark = self._watermark()
        if watermark is None:
            return self.emitted()
        earliest = watermark.date() - dt.timedelta(days=7 + self.grace_days + 7)
        recent = resample(self.silver.table().where(F.col("date") >= F.lit(earliest)), SERIES_KEYS, "date", "price", "week")
        return self.emitted().unionByName(
            recent.where(self._deadline(F.col("week")) > F.lit(watermark).cast("timestamp")))

    def late_lines(self) -> DataFrame:
        """Every late line once, also where a replayed batch stored it again."""
        return self.landing.spark.read.parquet(self.late_path).dropDuplicates(["file_id", "line_no"])
