"""Session helpers: building a session and finding shared scratch space.

Jobs that write layers or checkpoints need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; this module reads that
setting from the session. Only a local-mode session with no such setting gets a
fresh folder of its own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Session settings the library is tuned for. AQE re-plans joins from runtime
#: sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scaled_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20
                ) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``input_bytes``.

    The initial shuffle partition count aims at ``target_partition_bytes``
    per partition (at least two per core) so sorts and window buffers fit in
    executor memory; adaptive execution then coalesces small partitions and
    splits skewed ones at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "tickweave",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one if unset.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a
    machine-local folder would be invisible to other executors, so a missing
    setting is an error there. A local session gets a fresh temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="tickweave-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one job's outputs."""
    root = spark.conf.get("tickweave.lake.root", None) or f"{shared_root(spark)}/tickweave"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in uri:
        return None
    return os.path.abspath(uri)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While a reader is created here, thousands of folders are listed in a few tasks a core.

    Spark starts a task for each folder, up to 10,000, and starting it takes longer than the listing.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


#: Shuffled bytes of price rows for one task: about a million rows.
SMALL_TASK_BYTES = 16 << 20


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """While a plan runs here, adaptive execution merges shuffle partitions into small tasks only.

    It measures compressed bytes. Price rows take about twenty times as much when a task sorts
    them, so tasks of the usual size would need more than a gigabyte each.
    """
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(setting, str(min(size, SMALL_TASK_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    For an intermediate result that several branches of one plan read:
    without it, each branch prunes columns differently, so Spark cannot
    reuse the shared work and recomputes it per branch. Uses a reliable
    checkpoint in the shared folder (see ``shared_root``), never a local one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
