"""The raw layer: landed lines kept as text, tagged with their file, plus CSV scans.

``ingest_raw`` copies every price and interest line unchanged into the raw
layer, tagged with file_id, asset and file_name from the manifest, and
reports per manifest entry whether its file arrived and how many lines it
had. Counting runs over the written layer, so the report describes what was
actually landed. A missing file never stops the ingest; it is reported as
``missing_or_empty`` and the caller decides whether that is fatal.

``scan_csv_text`` reads exported CSV files with every field as text (no type
inference) and the file path of each row, for feeds that arrive as files
rather than as line tables. ``unify_columns`` maps each download's own column
names onto one schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.sinks.parquet import parquet_scan, parquet_sink
from tickweave.sources.landing import Landing

FEEDS = {"price": "price_lines", "interest": "interest_lines"}


def raw_lines(landing: Landing, feed: str) -> DataFrame:
    """Lines of one feed, unchanged, tagged with the file name from the manifest.

    Lines of files absent from the manifest are kept with a NULL file name.
    """
    lines = landing.table(FEEDS[feed])
    names = landing.feed_files.select("file_id", "file_name")
    return lines.join(names, "file_id", "left").select(*lines.columns, "file_name")


def ingest_raw(landing: Landing, raw_root: str, mode: str = "errorifexists") -> DataFrame:
    """Land both feeds in ``raw_root`` and return the per-manifest-entry report.

    Report columns: file_id, feed, asset, status ('landed' or
    'missing_or_empty'), n_rows (lines of that file in its feed's table,
    repeats included).
    """
    spark = landing.spark
    counts = None
    for feed, table in FEEDS.items():
        path = f"{raw_root.rstrip('/')}/{table}"
        parquet_sink(raw_lines(landing, feed), path, mode)
        per_file = (parquet_scan(spark, path).groupBy("file_id")
                    .agg(F.count(F.lit(1)).alias("n_rows"))
                    .withColumn("feed", F.lit(feed)))
        counts = per_file if counts is None else counts.unionByName(per_file)
    manifest = landing.feed_files.select("file_id", "feed", "asset")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return (manifest.join(counts, ["file_id", "feed"], "left")
            .select("file_id", "feed", "asset",
                    F.when(n_rows > 0, F.lit("landed")).otherwise(F.lit("missing_or_empty"))
                    .alias("status"),
                    n_rows.alias("n_rows")))


def landed_line_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row with the number of lines in the raw layer, over both feeds."""
    total = None
    for table in FEEDS.values():
        n = parquet_scan(spark, f"{raw_root.rstrip('/')}/{table}").select(
            F.count(F.lit(1)).alias("n"))
        total = n if total is None else total.unionByName(n)
    return total.agg(F.sum("n").cast("long").alias("n_rows"))


def scan_csv_text(spark: SparkSession, path: str, sep: str = ",",
                  null_value: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header, every field as a string, plus ``file_name``.

    No schema inference: inference costs an extra pass and guesses types
    that the cleaning steps would have to undo. Headers may be quoted and may
    contain spaces. ``null_value`` names the text that stands for NULL;
    ``multi_line`` allows quoted fields that span lines.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("sep", sep).option("quote", '"').option("mode", "PERMISSIVE")
              .option("multiLine", multi_line))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path).withColumn("file_name", F.col("_metadata.file_path"))


def unify_columns(df: DataFrame, mapping: Mapping[str, str], keep=("file_name",)) -> DataFrame:
    """Rename a download's columns onto one schema (``mapping``: source -> target).

    Every target column is kept as text; other columns are dropped except
    those in ``keep``.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found in the file header: {missing}")
    return df.select(*[F.col(f"`{src}`").cast("string").alias(dst) for src, dst in mapping.items()],
                     *[c for c in keep if c in df.columns])


def tag_assets(frames: Mapping[str, DataFrame], mapping: Mapping[str, Mapping[str, str]] | None = None
               ) -> DataFrame:
    """One keyed table from per-asset tables: rename, tag with ``asset``, union.

    ``frames`` maps an asset code to its table; ``mapping`` optionally maps
    an asset code to that table's own column names (source -> target). The
    result has an ``asset`` column first, so every later window and join is
    keyed by asset and one plan serves all of them.
    """
    out = None
    for asset, df in frames.items():
        cols = (mapping or {}).get(asset)
        if cols:
            df = unify_columns(df, cols, keep=())
        tagged = df.select(F.lit(asset).alias("asset"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no tables to combine")
    return out


def tag_from_manifest(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Key scanned lines by the asset of their file, taken from the manifest.

    Files that share a layout are scanned together and tagged here by
    file_id, so the plan grows with the number of layouts, not assets.
    Lines of files missing from the manifest keep a NULL asset.
    """
    files = manifest.select("file_id", "asset")
    return lines.join(files, "file_id", "left").select("asset", *lines.columns)
