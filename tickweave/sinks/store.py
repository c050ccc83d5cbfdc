"""Parquet layers that incremental and streaming jobs keep current, and their logs.

A layer is partitioned by one column, and an update overwrites the partitions that it
touches. Jobs keep a log of the files they have processed and append to it only after
their layers are updated, so the log is the commit point: a run that stops earlier is
simply redone. Updated partitions are computed from stored deliveries and never from
their own old rows, so a stop in the middle of an overwrite loses nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.session import few_listing_tasks, small_tasks

#: Hash buckets of the assets in a layer; the same for the life of the layer.
BUCKETS = 32


def hash_bucket(col: str) -> Column:
    """A partition number for ``col``: many keys share few directories."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created (any Hadoop file system: local, HDFS, S3)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none when it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(hpath)) if files.exists(hpath) else []


def _empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A frame without rows that the planner knows to be empty, so that joins with it cost no shuffle."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).where(F.lit(False)).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet dataset, or an empty frame of ``schema`` when it does not exist."""
    try:
        with few_listing_tasks(spark):
            return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return _empty(spark, schema)
        raise


def replace_partitions(rows: DataFrame, path: str, column: str, emptied: DataFrame | None = None,
                       many_small: bool = False) -> None:
    """Make ``rows`` the whole content of the partitions of ``column`` that they touch.

    ``rows`` must not be read from ``path``. The partitions named in ``emptied`` (one
    column, ``column``) are replaced even if no row is left for them: each gets a row that is
    NULL in all other columns, which readers of the layer skip. A large partition is
    written by several tasks. With ``many_small``, partitions are dealt out evenly over all
    cores instead: creating their files then takes the time, and not their few bytes.
    """
    if emptied is not None:
        rows = rows.unionByName(emptied.select(column), allowMissingColumns=True)
    dealt = (rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, column) if many_small
             else rows.hint("rebalance", column))
    with small_tasks(rows.sparkSession):
        (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(path))


PROCESSED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("run_id", T.StringType())])


@dataclass
class ProcessedLog:
    """The files a job has committed, one row per file and run."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, PROCESSED_SCHEMA).select(
            *PROCESSED_SCHEMA.fieldNames())

    def commit(self, files: DataFrame, run_id: str) -> None:
        """Record ``files`` (file_id, landed_at) as processed by ``run_id``."""
        (files.select(F.col("file_id").cast("long"), F.col("landed_at"),
                      F.lit(run_id).alias("run_id"))
         .write.mode("append").parquet(self.path))
