"""Incremental runs and streams: any batching, and a restart, give the batch result."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from landing_fixtures import FILES_DDL, interest_file, price_file, ts, write_landing
from tickweave.plans import incremental
from tickweave.plans import silver as silver_plans
from tickweave.plans import gold as gold_plans
from tickweave.sinks.store import ProcessedLog
from tickweave.sources.landing import Landing


def _batch_silver(landing):
    return silver_plans.silver_prices(landing).toPandas()


@pytest.mark.parametrize("runs", [1, 3, 7])
def test_silver_prices_incremental_any_batching(spark, data_dir, scratch, runs):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    job = incremental.SilverPricesIncremental(landing, f"{scratch}/store")
    job.run_all(incremental.landing_cutoffs(landing, runs))
    assert_same_rows(job.table(), _batch_silver(landing), ["asset", "venue", "date", "price"],
                     ["asset", "venue", "date"])


def test_rerun_without_new_files_changes_nothing(spark, data_dir, scratch):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    job = incremental.GoldIncrementalRefresh(landing, f"{scratch}/gold")
    assert job.run() > 0
    before = sorted(map(tuple, job.table().collect()))
    assert job.run() == 0
    assert sorted(map(tuple, job.table().collect())) == before


def test_restart_after_a_stop_before_commit(spark, data_dir, scratch, monkeypatch):
    """A run that stops after updating the stores but before logging is redone."""
    landing = Landing(spark, f"{data_dir}/sf0.001")
    job = incremental.SilverPricesIncremental(landing, f"{scratch}/store")
    cuts = incremental.landing_cutoffs(landing, 3)
    job.run(cuts[0])

    def stop(self, files, run_id):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ProcessedLog, "commit", stop)
    with pytest.raises(RuntimeError):
        job.run(cuts[1])
    monkeypatch.undo()
    restarted = incremental.SilverPricesIncremental(landing, f"{scratch}/store")
    restarted.run_all(cuts[1:])
    assert_same_rows(restarted.table(), _batch_silver(landing), ["asset", "venue", "date", "price"],
                     ["asset", "venue", "date"])
    log = ProcessedLog(spark, f"{scratch}/store/processed").read()
    assert log.count() == log.select("file_id").distinct().count()


@pytest.mark.parametrize("overwrites", [True, False])
def test_restart_after_a_stop_in_the_silver_rewrite(spark, data_dir, scratch, monkeypatch, overwrites):
    """A stop before silver is rewritten, or after some of it is gone, is redone from the deliveries."""
    landing = Landing(spark, f"{data_dir}/sf0.001")
    job = incremental.SilverPricesIncremental(landing, f"{scratch}/store")
    cuts = incremental.landing_cutoffs(landing, 2)
    job.run(cuts[0])
    original = incremental.replace_partitions

    def stopped(rows, path, column, emptied=None):
        if overwrites:
            original(rows.limit(0), path, column, rows.select(column).distinct())
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "replace_partitions", stopped)
        with pytest.raises(RuntimeError):
            job.run(cuts[1])
    job.run()
    assert_same_rows(job.table(), _batch_silver(landing), ["asset", "venue", "date", "price"],
                     ["asset", "venue", "date"])


def test_gold_refresh_any_batching(spark, data_dir, scratch):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    job = incremental.GoldIncrementalRefresh(landing, f"{scratch}/gold")
    job.run_all(incremental.landing_cutoffs(landing, 5))
    expected = gold_plans.gold_from_silver(silver_plans.silver_prices(landing),
                                           silver_plans.silver_interest(landing)).toPandas()
    assert_same_rows(job.table(), expected, ["asset", "venue", "date", "price_ma", "interest"],
                     ["asset", "venue", "date"])


def test_stream_resumes_from_checkpoint(spark, data_dir, scratch):
    """Two arrivals, each processed by a new query on the same checkpoint."""
    from pyspark.sql import functions as F
    from tickweave.streaming.pipelines import StreamingSilverInterest
    landing = Landing(spark, f"{data_dir}/sf0.001")
    lines = landing.interest_lines
    incoming = f"{scratch}/incoming"
    job = StreamingSilverInterest(landing, f"{scratch}/store")
    halves = [lines.where(F.col("file_id") % 2 == k) for k in (0, 1)]
    for half in halves:
        half.write.mode("append").parquet(incoming)
        query = job.start(incoming, f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    expected = silver_plans.silver_interest(landing).toPandas()
    assert_same_rows(job.table(), expected, ["asset", "week", "interest"], ["asset", "week"])


def test_replacing_partitions_leaves_others_untouched(spark, scratch):
    from tickweave.sinks.store import read_or_empty, replace_partitions
    path = f"{scratch}/layer"
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "k long, part int")
    replace_partitions(rows, path, "part")

    def untouched():
        return {f for f in read_or_empty(spark, path, rows.schema).inputFiles() if "part=0" in f}
    files = untouched()
    changed = spark.createDataFrame([(12, 1)], "k long, part int")
    replace_partitions(changed, path, "part", emptied=spark.createDataFrame([(1,), (2,)], "part int"))
    layer = read_or_empty(spark, path, rows.schema)
    assert sorted(map(tuple, layer.where("k IS NOT NULL").collect())) == [(1, 0), (12, 1)]
    assert untouched() == files and len(files) == 1


def test_lines_wait_for_their_manifest_entry(spark, scratch):
    from tickweave.streaming.pipelines import StreamingSilverPrices
    lines = [(1, 2, "XYZ", "2024-01-02", "10"), (2, 2, "XYZ", "2024-01-03", "11"),
             (3, 2, "XYZ", "2024-01-04", "12")]  # made-up prices
    root = write_landing(spark, f"{scratch}/landing", [price_file(1, "XYZ", "AAA", ts("2024-01-05"))],
                         lines, [])
    landing = Landing(spark, root)
    job = StreamingSilverPrices(landing, f"{scratch}/store")

    def arrive(condition):
        landing.price_lines.where(condition).write.mode("append").parquet(f"{scratch}/incoming")
        job.start(f"{scratch}/incoming", f"{scratch}/checkpoint").awaitTermination()
        return sorted(r["price"] for r in job.table().collect())
    assert arrive("file_id < 3") == [10.0]
    later = [price_file(k, "XYZ", "AAA", ts("2024-01-06")) for k in (2, 3)]
    spark.createDataFrame(later, FILES_DDL).write.mode("append").parquet(f"{root}/feed_files.parquet")
    assert arrive("file_id = 3") == [10.0, 11.0, 12.0]


def test_replayed_batch_closes_its_weeks(spark, scratch, monkeypatch):
    """A batch stopped after its progress is stored ends like an undisturbed one."""
    from tickweave.streaming.pipelines import StreamingWeeklyClose
    root = write_landing(  # made-up prices; the second file brings one line too late
        spark, f"{scratch}/landing",
        [price_file(1, "XYZ", "AAA", ts("2024-01-15")), price_file(2, "QQQ", "AAA", ts("2024-02-20"))],
        [(1, 2, "XYZ", "2024-01-08", "10"), (1, 3, "XYZ", "2024-01-09", "12"),
         (2, 2, "QQQ", "2024-02-12", "20"), (2, 3, "QQQ", "2024-01-09", "30")], [])
    landing = Landing(spark, root)
    batches = [landing.price_lines.where(f"file_id = {k}") for k in (1, 2)]

    def rows(job):
        return (sorted(map(tuple, job.table().collect())),
                [(r["file_id"], r["line_no"]) for r in job.late_lines().collect()])
    calm, stopped = (StreamingWeeklyClose(landing, f"{scratch}/{name}") for name in ("calm", "stopped"))
    for job in (calm, stopped):
        job.handle(batches[0], 0)
    calm.handle(batches[1], 1)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(StreamingWeeklyClose, "_emit", stop)
        with pytest.raises(RuntimeError):
            stopped.handle(batches[1], 1)
    stopped.handle(batches[1], 1)
    assert rows(stopped) == rows(calm)
    assert len(rows(calm)[0]) == 2 and rows(calm)[1] == [(2, 3)]  # the week of 2024-02-11 is still open
    assert calm.emitted().count() == 1
    calm.handle(batches[1], 2)  # the same lines again change no summary
    assert spark.read.parquet(calm.emitted_path).count() == 1


def test_streamed_gold_of_many_assets_lies_in_few_folders(spark, scratch):
    from tickweave.sinks.store import BUCKETS, folder_names
    from tickweave.streaming.pipelines import StreamingGold
    names = [f"A{k}" for k in range(3 * BUCKETS)]  # made-up assets, prices and interest
    files = [f for k, a in enumerate(names) for f in (price_file(2 * k, a, "AAA", ts("2024-01-08")),
                                                      interest_file(2 * k + 1, a, ts("2024-01-08")))]
    root = write_landing(spark, f"{scratch}/landing", files,
                         [(2 * k, 2, a, "2024-01-07", str(k + 1)) for k, a in enumerate(names)],
                         [(2 * k + 1, 2, a, "2024-01-07", "50") for k, a in enumerate(names)])
    landing = Landing(spark, root)
    job = StreamingGold(landing, f"{scratch}/store")
    job.start(f"{root}/price_lines.parquet", f"{root}/interest_lines.parquet", f"{scratch}/checkpoint").awaitTermination()
    assert sorted((r["asset"], r["price_ma"], r["interest"]) for r in job.table().collect()) == sorted(
        (a, k + 1.0, 50) for k, a in enumerate(names))
    assert len([n for n in folder_names(spark, f"{scratch}/store/gold") if "=" in n]) <= BUCKETS
    job.store.withdraw(landing.feed_files.where("asset = 'A0'"))
    assert sorted(r["asset"] for r in job.table().collect()) == sorted(names[1:])


def test_gold_partitions_are_written_by_several_tasks(spark, scratch):
    """Many small partitions must not all be left to one task. Made-up prices of 40 assets."""
    from pyspark.sql import functions as F
    assets = [f"A{i:02d}" for i in range(40)]
    root = write_landing(
        spark, f"{scratch}/landing",
        [f for i, a in enumerate(assets) for f in (price_file(i, a, "AAA", ts("2024-01-08")),
                                                   interest_file(100 + i, a, ts("2024-01-08")))],
        [(i, 2, a, "2024-01-07", "10") for i, a in enumerate(assets)],
        [(100 + i, 2, a, "2024-01-07", "50") for i, a in enumerate(assets)])
    job = incremental.GoldIncrementalRefresh(Landing(spark, root), f"{scratch}/gold")
    job.run()
    assert sorted(r.asset for r in job.table().collect()) == assets
    files = spark.read.parquet(f"{scratch}/gold/gold").select(F.input_file_name().alias("f")).distinct().collect()
    assert len(files) == 40
    assert len({r.f.rsplit("/part-", 1)[1][:5] for r in files}) > 1


def test_a_missing_log_costs_no_join(spark, scratch):
    log = ProcessedLog(spark, f"{scratch}/none").read()
    assert log.columns == ["file_id", "landed_at", "run_id"] and log.count() == 0
    rows = spark.range(9).withColumnRenamed("id", "file_id")
    left = rows.join(log.select("file_id"), "file_id", "left_anti")
    assert left.count() == 9
    assert "Join" not in left._jdf.queryExecution().optimizedPlan().toString()


def test_weekly_close_sorts_out_late_lines_without_parsing_again(spark, scratch, monkeypatch):
    """Late and on-time lines are told apart on stored dates. Made-up prices; the second line is late."""
    from tickweave.sinks.store import folder_names
    from tickweave.streaming.pipelines import StreamingWeeklyClose, price_stream
    root = write_landing(spark, f"{scratch}/landing", [price_file(1, "XYZ", "AAA", ts("2024-02-20"))],
                         [(1, 2, "XYZ", "2024-02-12", "20"), (1, 3, "XYZ", "2024-01-09", "30"), (1, 4, "XYZ", "?", "1")], [])
    landing = Landing(spark, root)
    job, plans = StreamingWeeklyClose(landing, f"{scratch}/store"), []
    add = job.silver.add

    def watched(typed):
        plans.append(typed._jdf.queryExecution().optimizedPlan().toString())
        return add(typed)
    monkeypatch.setattr(job.silver, "add", watched)
    job.handle(landing.price_lines, 0)
    assert len(plans) == 1 and "yyyy" not in plans[0]
    assert [r["line_no"] for r in job.late_lines().collect()] == [3] and job.silver.deliveries().count() == 1
    assert folder_names(spark, f"{scratch}/store/_staging") == []
    assert price_stream(landing, f"{root}/price_lines.parquet").columns == ["file_id", "line_no", "asset", "date", "price"]


def test_streamed_averages_are_stored_with_their_prices(spark, scratch):
    """One layer holds both, so that a batch sorts and writes each series once. Made-up prices."""
    from tickweave.sinks.store import folder_names
    from tickweave.streaming.pipelines import StreamingSilverPrices
    root = write_landing(spark, f"{scratch}/landing", [price_file(k, "XYZ", "AAA", ts(f"2024-01-0{k + 4}")) for k in (1, 2)],
                         [(1, 2, "XYZ", "2024-01-01", "10"), (1, 3, "XYZ", "2024-01-03", "30"), (2, 2, "XYZ", "2024-01-02", "20")], [])
    landing = Landing(spark, root)
    job = StreamingSilverPrices(landing, f"{scratch}/store", ma_rows=2)
    for k in (1, 2):  # the second batch brings a day between those of the first
        job.handle(landing.price_lines.where(f"file_id = {k}"), k)
    assert sorted((r["price"], r["price_ma"]) for r in job.smoothed_table().collect()) == [(10.0, 10.0), (20.0, 15.0), (30.0, 25.0)]
    assert sorted(r["price"] for r in job.table().collect()) == [10.0, 20.0, 30.0]
    assert folder_names(spark, f"{scratch}/store") == ["deliveries", "smoothed"]


def test_large_partitions_are_written_in_small_tasks(spark, scratch, monkeypatch):
    """A partition above the task size is split, and the session's own setting is kept."""
    from pyspark.sql import functions as F
    from tickweave import session
    from tickweave.sinks.store import replace_partitions
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 50_000)
    rows = spark.range(0, 200_000, 1, 8).withColumn("bucket", F.lit(1))
    replace_partitions(rows, f"{scratch}/layer", "bucket")
    stored = spark.read.parquet(f"{scratch}/layer")
    assert stored.count() == 200_000 and stored.select(F.input_file_name()).distinct().count() > 1
    assert spark.conf.get(setting) == before
