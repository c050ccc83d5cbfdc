"""Results that several steps read: written once to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickweave.session import run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    The copy outlives lost executors, and readers fetch only the columns they
    need. It stays until the cluster clears its checkpoint folder, because the
    returned DataFrame is read later.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
