"""Parquet layer writes.

A layer write refuses to replace an existing path unless the caller asks for
``overwrite``, so a rerun cannot silently mix outputs. With a partition column
and ``partitionOverwriteMode=dynamic``, an overwrite replaces only the
partitions present in the new data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: Sequence[str] = (), dynamic_partitions: bool = False) -> str:
    """Write ``df`` as a Parquet layer at ``path`` and return the path."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet layer back; the schema comes from the file footers."""
    return spark.read.parquet(path)


def write_layer(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a layer and return it read back from storage (lineage cut)."""
    parquet_sink(df, path, mode, partition_by)
    return parquet_scan(df.sparkSession, path)
