"""Readers for the landing tables of the price and search-interest feeds.

The landing zone holds one Parquet dataset per table under a root folder:

- ``venues``: trading venues and the text conventions of their exports
  (date pattern, thousands separator, decimal mark, weekend trading).
- ``assets``: asset codes, names, classes and the tracked search term.
- ``feed_files``: the manifest of landed files (feed, asset, venue, landing time).
- ``price_lines``: one row per CSV data line of a daily price file, all text.
- ``interest_lines``: one row per CSV data line of a weekly interest file, all text.

Readers only name columns; Catalyst prunes the Parquet scan to what a plan uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_TABLES = ("venues", "assets", "feed_files", "price_lines", "interest_lines")
LINE_TABLES = ("price_lines", "interest_lines")

#: Largest venue table the library ships to every task as a broadcast.
VENUE_BROADCAST_LIMIT = 10_000


def table_path(root: str, name: str) -> str:
    """Path of one landing table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table."""
    return spark.read.parquet(table_path(root, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores.

    A landing table made of a few large row groups scans in a few tasks, and
    every per-line expression after it (date and number parsing) would run
    there. Counting splits only plans the scan; no job runs. A large table
    has far more splits than cores and is left as it is, so this never adds
    a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass
class Landing:
    """Lazy handles on the landing tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name)
            if name in LINE_TABLES:
                df = spread_small_input(df)
            self._cache[name] = df
        return self._cache[name]

    def reload(self, name: str) -> DataFrame:
        """Read a table again, with the files that have landed since."""
        self._cache.pop(name, None)
        return self.table(name)

    @property
    def venues(self) -> DataFrame:
        return self.table("venues")

    @property
    def assets(self) -> DataFrame:
        return self.table("assets")

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def price_lines(self) -> DataFrame:
        return self.table("price_lines")

    @property
    def interest_lines(self) -> DataFrame:
        return self.table("interest_lines")

    def venue_lookup(self) -> "VenueLookup":
        if "_venue_lookup" not in self._cache:
            self._cache["_venue_lookup"] = VenueLookup.from_table(self.venues)
        return self._cache["_venue_lookup"]


@dataclass(frozen=True)
class VenueLookup:
    """The venue table prepared for joining, with its date patterns known.

    The patterns become literal branches of the date parser, so they are read
    once when a plan is built (a bounded, distinct list). The table is marked
    for broadcast only after its row count is checked against a limit;
    otherwise the join is left to the planner.
    """

    frame: DataFrame
    date_formats: tuple[str, ...]

    @classmethod
    def from_table(cls, venues: DataFrame) -> "VenueLookup":
        cols = venues.select("venue", "date_format", "thousands_sep", "decimal_mark",
                             "weekend_trading")
        probe = cols.agg(F.count(F.lit(1)).alias("n"),
                         F.collect_set("date_format").alias("formats")).first()
        n_rows, formats = probe["n"], list(probe["formats"] or [])
        frame = F.broadcast(cols) if n_rows <= VENUE_BROADCAST_LIMIT else cols
        return cls(frame, tuple(sorted(formats)))
