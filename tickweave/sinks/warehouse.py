"""Warehouse tables in the Spark catalog: create, check, append and merge.

Targets are catalog tables stored as Parquet. Every write first checks the
target's columns by name and type and raises before any row is written when
they differ. Rows are then reordered to the target's column order, because
``insertInto`` binds by position.

``merge_by_key`` is an upsert without a transactional table format: the
target is partitioned by a column (the asset), the merged rows of the touched
partitions are written to a fresh folder inside the table's own, and then each
of these partitions is pointed at its new files. A stop at any point leaves
every partition with its old rows or its new ones, and because the merge is a
pure function of the target and the incoming rows, a rerun completes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.sinks.store import folder_names

#: Partitions that one catalog statement adds to a table.
ADDED_AT_ONCE = 500


class SchemaMismatch(ValueError):
    """The rows to load do not have the target table's columns and types."""


def quote(name: str) -> str:
    """Quote a possibly qualified identifier for SQL."""
    return ".".join(f"`{part}`" for part in name.split("."))


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a database when absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(schema)}{loc}")


def create_table(spark: SparkSession, table: str, columns: T.StructType,
                 location: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create a Parquet catalog table with the declared columns when absent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    part = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({cols}) USING parquet{part}{loc}")


def check_schema(df: DataFrame, target: DataFrame, table: str) -> list[str]:
    """Raise ``SchemaMismatch`` unless ``df`` has the target's columns and types.

    Columns are matched by name, case-insensitively, in any order. Returns
    the target's column names in its own order.
    """
    want = {f.name.lower(): f.dataType for f in target.schema.fields}
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for name in sorted(set(want) | set(have)):
        if name not in have:
            problems.append(f"missing column {name}")
        elif name not in want:
            problems.append(f"unexpected column {name}")
        elif want[name] != have[name]:
            problems.append(f"column {name} is {have[name].simpleString()}, "
                            f"target has {want[name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"cannot load into {table}: " + "; ".join(problems))
    return [f.name for f in target.schema.fields]


def _aligned(df: DataFrame, order: list[str]) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{by_lower[c.lower()]}`").alias(c) for c in order])


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append ``df`` to an existing table after checking its schema; report the load.

    Returns one row: table, status ('loaded'), rows_appended. The row count
    is taken from the input before writing; any write error propagates.
    """
    spark = df.sparkSession
    order = check_schema(df, spark.table(table), table)
    n = df.count()
    _aligned(df, order).write.insertInto(table, overwrite=False)
    return spark.createDataFrame([(table, "loaded", n)],
                                "table string, status string, rows_appended bigint")


def _location(spark: SparkSession, table: str) -> str:
    """The folder of a catalog table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}")
    return details.where("col_name = 'Location'").first()["data_type"].rstrip("/")


def _point_partitions(spark: SparkSession, table: str, column: str, folder: str) -> None:
    """Let every partition found in ``folder`` read its files there.

    New partitions are added many at a time. Only those that the table has already are moved
    one by one, because each must change from its old files to its new ones in one step.
    """
    known = {unquote(r["partition"]) for r in spark.sql(f"SHOW PARTITIONS {quote(table)}").toLocalIterator()}
    added = []
    for name in folder_names(spark, folder):
        if not name.startswith(f"{column}="):
            continue
        value = unquote(name.split("=", 1)[1])
        text = value.replace("\\", "\\\\").replace("'", "\\'")
        literal = "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else f"'{text}'"
        partition = f"PARTITION ({quote(column)} = {literal})"
        path = f"{folder}/{name}".replace("'", "\\'")
        if unquote(name) in known:
            spark.sql(f"ALTER TABLE {quote(table)} {partition} SET LOCATION '{path}'")
        else:
            added.append(f"{partition} LOCATION '{path}'")
    for start in range(0, len(added), ADDED_AT_ONCE):
        spark.sql(f"ALTER TABLE {quote(table)} ADD {' '.join(added[start:start + ADDED_AT_ONCE])}")
    spark.catalog.refreshTable(table)


def merge_by_key(df: DataFrame, table: str, keys: Sequence[str], partition_col: str) -> DataFrame:
    """Upsert ``df`` into ``table`` by ``keys``; report rows merged.

    Keys present in both take the incoming values, new keys are inserted and
    keys absent from ``df`` stay unchanged. Only partitions of the text column
    ``partition_col`` that ``df`` touches are read and replaced. Key equality
    is NULL-safe. ``df`` must hold each key once. Replaced files stay for readers
    that still use them; clear them by age.
    """
    spark = df.sparkSession
    target = spark.table(table)
    order = check_schema(df, target, table)
    if partition_col not in order:
        raise ValueError(f"{table} is not partitioned by {partition_col}")
    incoming = _aligned(df, order)
    touched = incoming.select(F.col(partition_col).alias("_touched")).distinct()
    current = target.join(touched, F.col(partition_col).eqNullSafe(F.col("_touched")), "left_semi")
    same = reduce(and_, [current[k].eqNullSafe(incoming[k]) for k in keys])
    merged = current.join(incoming, same, "left_anti").unionByName(incoming)
    folder = f"{_location(spark, table)}/_merged-{uuid.uuid4().hex[:12]}"
    merged.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(folder)
    _point_partitions(spark, table, partition_col, folder)
    n = spark.read.parquet(folder).count()
    return spark.createDataFrame([(table, "merged", n)],
                                 "table string, status string, rows_written bigint")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int | None = None, batch_size: int = 10_000) -> DataFrame:
    """Append ``df`` to an existing JDBC table after checking its columns by name.

    The target's schema is read from the database before any row is sent;
    rows are written in parallel, one transaction per partition, so a
    failure can leave some partitions written. Errors propagate. Returns one
    report row like ``append_rows``.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    target = spark.read.jdbc(url, table, properties=props)
    order = check_schema(df, target, table)
    n = df.count()
    out = _aligned(df, order)
    if num_partitions:
        out = out.repartition(num_partitions)
    props["batchsize"] = str(batch_size)
    out.write.jdbc(url, table, mode="append", properties=props)
    return spark.createDataFrame([(table, "loaded", n)],
                                 "table string, status string, rows_appended bigint")
