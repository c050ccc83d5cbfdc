"""Warehouse loads: schema checks, by-name binding, merges and the end-to-end job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landing_fixtures import interest_file, price_file, ts, write_landing
from tickweave.plans import warehouse as wh
from tickweave.sinks.warehouse import SchemaMismatch, create_schema, create_table
from tickweave.sources.landing import Landing


def _gold(spark):
    # Made-up gold rows for the warehouse tests.
    rows = [("XYZ", "AAA", "2024-01-07", 1.5, 10), ("XYZ", "BBB", "2024-01-07", None, 10),
            ("QQQ", None, "2024-01-14", 2.0, 3)]
    return (spark.createDataFrame(rows, "asset string, venue string, d string, price_ma double, "
                                        "interest int")
            .select("asset", "venue", F.to_date("d").alias("date"), "price_ma", "interest"))


def _schema(spark, scratch, name):
    create_schema(spark, name, f"{scratch}/{name}")
    return name


def test_load_binds_by_name(spark, scratch):
    schema = _schema(spark, scratch, "wh_by_name")
    reordered = T.StructType([T.StructField(n, t) for n, t in [
        ("interest", T.IntegerType()), ("date", T.DateType()), ("asset", T.StringType()),
        ("price_ma", T.DoubleType()), ("venue", T.StringType())]])
    create_table(spark, f"{schema}.gold", reordered)
    report = wh.load_gold(_gold(spark), f"{schema}.gold").first()
    assert report["rows_appended"] == 3 and report["status"] == "loaded"
    got = sorted((r["asset"], r["venue"], r["price_ma"], r["interest"])
                 for r in spark.table(f"{schema}.gold").collect())
    assert got == [("QQQ", None, 2.0, 3), ("XYZ", "AAA", 1.5, 10), ("XYZ", "BBB", None, 10)]
    wh.load_gold(_gold(spark), f"{schema}.gold")
    assert spark.table(f"{schema}.gold").count() == 6


def test_mismatched_target_is_refused_before_writing(spark, scratch):
    schema = _schema(spark, scratch, "wh_mismatch")
    other = T.StructType([T.StructField("asset", T.StringType()),
                          T.StructField("date", T.DateType()),
                          T.StructField("price", T.FloatType())])
    create_table(spark, f"{schema}.gold", other)
    with pytest.raises(SchemaMismatch):
        wh.load_gold(_gold(spark), f"{schema}.gold")
    assert spark.table(f"{schema}.gold").count() == 0


def test_upsert_updates_inserts_and_is_idempotent(spark, scratch):
    schema = _schema(spark, scratch, "wh_upsert")
    table = f"{schema}.gold"
    wh.create_gold_table(spark, table, partitioned=True)
    wh.upsert_gold(_gold(spark), table)
    changed = _gold(spark).where(F.col("asset") == "XYZ").withColumn("interest", F.lit(99))
    extra = spark.createDataFrame([("XYZ", "AAA", "2024-01-14", 4.0, 7)],
                                  "asset string, venue string, d string, price_ma double, "
                                  "interest int").select(
        "asset", "venue", F.to_date("d").alias("date"), "price_ma", "interest")
    for _ in range(2):
        wh.upsert_gold(changed.unionByName(extra), table)
        rows = sorted((r["asset"], r["venue"], str(r["date"]), r["interest"])
                      for r in spark.table(table).collect())
        assert rows == [("QQQ", None, "2024-01-14", 3), ("XYZ", "AAA", "2024-01-07", 99),
                        ("XYZ", "AAA", "2024-01-14", 7), ("XYZ", "BBB", "2024-01-07", 99)]


def test_a_stopped_upsert_loses_no_row(spark, scratch, monkeypatch):
    """Stopped before or between its partitions, a merge keeps all other keys; a rerun completes it."""
    from tickweave.sinks import warehouse as sink
    table = f"{_schema(spark, scratch, 'wh_stopped')}.gold"
    wh.create_gold_table(spark, table, partitioned=True)
    odd = _gold(spark).where("asset = 'QQQ'").withColumn("asset", F.lit("a/b='c'"))
    nameless = odd.withColumn("asset", F.lit(None).cast("string"))
    wh.upsert_gold(_gold(spark).unionByName(odd).unionByName(nameless), table)

    def keys():
        return {(r["asset"], r["venue"], r["interest"]) for r in spark.table(table).collect()}
    before = keys()
    assert before == {("QQQ", None, 3), ("XYZ", "AAA", 10), ("XYZ", "BBB", 10), ("a/b='c'", None, 3), (None, None, 3)}
    change = (_gold(spark).where("venue IS NULL OR venue = 'AAA'").unionByName(nameless)
              .withColumn("interest", F.lit(50)))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(sink, "_point_partitions", stop)
        with pytest.raises(RuntimeError):
            wh.upsert_gold(change, table)
    assert keys() == before
    names = sink.folder_names
    with monkeypatch.context() as patch:
        patch.setattr(sink, "folder_names", lambda *a: [n for n in names(*a) if "QQQ" in n])
        wh.upsert_gold(change, table)
    assert keys() == before - {("QQQ", None, 3)} | {("QQQ", None, 50)}
    wh.upsert_gold(change, table)
    assert keys() == {("QQQ", None, 50), ("XYZ", "AAA", 50), ("XYZ", "BBB", 10), ("a/b='c'", None, 3), (None, None, 50)}


def test_an_upsert_adds_many_assets_with_few_statements(spark, scratch, monkeypatch):
    table = f"{_schema(spark, scratch, 'wh_many')}.gold"
    wh.create_gold_table(spark, table, partitioned=True)
    # Made-up rows, one for each of many assets.
    gold = spark.range(120).select(F.format_string("A%03d", "id").alias("asset"), F.lit("AAA").alias("venue"),
                                   F.to_date(F.lit("2024-01-07")).alias("date"), F.lit(1.0).alias("price_ma"),
                                   F.col("id").cast("int").alias("interest"))
    statements, run = [], type(spark).sql
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or run(self, text, *a, **k))
        wh.upsert_gold(gold, table)
    assert len(statements) < 10
    wh.upsert_gold(gold.where("interest < 2").withColumn("interest", F.lit(500)), table)
    assert sorted(r["interest"] for r in spark.table(table).collect()) == [*range(2, 120), 500, 500]


def test_split_tables_have_declared_types(spark, scratch):
    p, i = wh.load_split(_gold(spark), "wh_split", f"{scratch}/wh_split")
    assert dict(spark.table(p).dtypes) == {"asset": "string", "venue": "string", "date": "date",
                                           "price": "double"}
    assert dict(spark.table(i).dtypes) == {"asset": "string", "week": "date", "interest": "int"}
    assert spark.table(i).count() == 2


def _landing(spark, root, with_missing_file):
    files = [price_file(1, "XYZ", "AAA", ts("2024-01-20")),
             interest_file(2, "XYZ", ts("2024-01-21"))]
    if with_missing_file:
        files.append(price_file(3, "XYZ", "BBB", ts("2024-01-22")))
    prices = [(1, n + 2, "XYZ", f"2024-01-{d:02d}", p)
              for n, (d, p) in enumerate([(5, "10"), (6, "-1"), (7, "30"), (8, "40")])]
    interest = [(2, 2, "XYZ", "2024-01-07", "50"), (2, 3, "XYZ", "2024-01-14", "<1")]
    return write_landing(spark, root, files, prices, interest)


def test_pipeline_stops_at_a_failed_stage(spark, scratch):
    root = _landing(spark, f"{scratch}/landing", with_missing_file=True)
    schema = _schema(spark, scratch, "wh_pipe_fail")
    wh.create_gold_table(spark, f"{schema}.gold")
    spark.range(1).write.parquet(f"{scratch}/lake/raw/price_lines")  # may not be overwritten
    report = wh.run_pipeline(Landing(spark, root), f"{scratch}/lake", f"{schema}.gold")
    assert [(s, st, n) for s, st, n, _ in report.rows] == [
        ("ingest", "failed", 0), ("silver_prices", "skipped", 0),
        ("silver_interest", "skipped", 0), ("gold", "skipped", 0), ("load", "skipped", 0)]
    assert "already exists" in report.rows[0][3]
    stored = spark.read.parquet(f"{scratch}/lake/stage_report").where("stage = 'ingest'").first()
    assert stored["status"] == "failed" and "already exists" in stored["error"]
    assert not os.path.exists(f"{scratch}/lake/silver")
    assert not os.path.exists(f"{scratch}/lake/gold")
    assert spark.table(f"{schema}.gold").count() == 0


def test_a_failed_stage_reaches_the_caller(spark, scratch, monkeypatch, capsys):
    from tickweave.__main__ import main
    from tickweave.plans import jobs
    root = _landing(spark, f"{scratch}/landing", with_missing_file=False)

    def broken(*_):
        raise OSError("disk is full")
    monkeypatch.setattr(wh.silver_plans, "silver_interest", broken)
    with pytest.raises(wh.StageFailed, match="stage silver_interest failed: OSError: disk is full") as failed:
        jobs.raw_to_warehouse(spark, root)
    assert [row[1] for row in failed.value.report.rows] == ["done", "done", "failed", "skipped", "skipped"]
    assert main(["raw_to_warehouse", root, f"{scratch}/report"]) == 1
    assert "disk is full" in capsys.readouterr().err
    assert spark.read.parquet(f"{scratch}/report").where("status = 'failed'").count() == 1


def test_pipeline_runs_every_stage(spark, scratch):
    root = _landing(spark, f"{scratch}/landing", with_missing_file=False)
    schema = _schema(spark, scratch, "wh_pipe_ok")
    wh.create_gold_table(spark, f"{schema}.gold")
    report = wh.run_pipeline(Landing(spark, root), f"{scratch}/lake", f"{schema}.gold")
    assert [(s, st, n) for s, st, n, _ in report.rows] == [
        ("ingest", "done", 6), ("silver_prices", "done", 4), ("silver_interest", "done", 1),
        ("gold", "done", 1), ("load", "done", 1)]
    row = spark.table(f"{schema}.gold").first()
    filled_6th = (10 + 30 + 40) / 3
    assert (str(row["date"]), row["interest"]) == ("2024-01-07", 50)
    assert row["price_ma"] == pytest.approx((10 + filled_6th + 30) / 3)


def test_layer_write_refuses_existing_path(spark, data_dir, scratch):
    from tickweave.plans import jobs
    jobs.silver_interest(spark, f"{data_dir}/sf0.001", out=f"{scratch}/si")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        jobs.silver_interest(spark, f"{data_dir}/sf0.001", out=f"{scratch}/si")
    again = jobs.silver_interest(spark, f"{data_dir}/sf0.001", out=f"{scratch}/si",
                                 mode="overwrite")
    assert again.count() > 0


def test_csv_scan_maps_differently_named_columns(spark, scratch):
    from tickweave.sources.raw import scan_csv_text, unify_columns
    os.makedirs(f"{scratch}/csv", exist_ok=True)
    # Two made-up interest downloads with different value headers.
    with open(f"{scratch}/csv/a.csv", "w") as fh:
        fh.write('"Week","interest xyz coin"\n2024-01-07,12.7\n2024-01-14,<1\n')
    with open(f"{scratch}/csv/b.csv", "w") as fh:
        fh.write('"Week","Queue_interest"\n2024-01-07,40\n')
    a = unify_columns(scan_csv_text(spark, f"{scratch}/csv/a.csv"),
                      {"Week": "week", "interest xyz coin": "value"})
    b = unify_columns(scan_csv_text(spark, f"{scratch}/csv/b.csv"),
                      {"Week": "week", "Queue_interest": "value"})
    both = a.unionByName(b)
    assert dict(both.dtypes)["value"] == "string"
    assert sorted(r["value"] for r in both.collect()) == ["12.7", "40", "<1"]


def test_tag_assets_builds_one_keyed_table(spark):
    from tickweave.sources.raw import tag_assets
    # Two made-up per-asset interest tables with their own column names.
    a = spark.createDataFrame([("2024-01-07", "5")], "Settimana string, `interest a` string")
    b = spark.createDataFrame([("2024-01-07", "9")], "Settimana string, B_interest string")
    out = tag_assets({"AAA": a, "BBB": b},
                     {"AAA": {"Settimana": "week", "interest a": "value"},
                      "BBB": {"Settimana": "week", "B_interest": "value"}})
    assert out.columns == ["asset", "week", "value"]
    assert sorted(map(tuple, out.collect())) == [("AAA", "2024-01-07", "5"),
                                                 ("BBB", "2024-01-07", "9")]


def test_command_line_writes_a_job_result(spark, data_dir, scratch):
    from tickweave.__main__ import job_names, main
    assert "gold_price_interest" in job_names() and "_gold" not in job_names()
    out = f"{scratch}/cli-out"
    assert main(["interest_yearly_profile", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).columns == ["asset", "year", "n_weeks", "mean_interest",
                                               "min_interest", "max_interest"]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        main(["interest_yearly_profile", f"{data_dir}/sf0.001", out])
    assert main(["interest_yearly_profile", f"{data_dir}/sf0.001", out, "--overwrite"]) == 0


def test_pipeline_reports_missing_files_and_goes_on(spark, scratch):
    root = _landing(spark, f"{scratch}/landing", with_missing_file=True)
    schema = _schema(spark, scratch, "wh_pipe_allow")
    wh.create_gold_table(spark, f"{schema}.gold")
    report = wh.run_pipeline(Landing(spark, root), f"{scratch}/lake", f"{schema}.gold")
    assert [(s, st, n) for s, st, n, _ in report.rows] == [
        ("ingest", "done", 6), ("silver_prices", "done", 4), ("silver_interest", "done", 1),
        ("gold", "done", 1), ("load", "done", 1)]
    missing = spark.read.parquet(f"{scratch}/lake/raw/manifest_report").where(
        "status = 'missing_or_empty'").collect()
    assert [r["file_id"] for r in missing] == [3]
