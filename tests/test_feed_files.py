"""CSV files with differing layouts, read into one table of text."""

from __future__ import annotations

import os

import pytest

SEVEN = ("date", "price", "open", "high", "low", "volume", "change_pct")


def test_many_folders_are_listed_in_few_tasks(spark):
    from tickweave.session import few_listing_tasks
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    with pytest.raises(RuntimeError), few_listing_tasks(spark):
        assert int(spark.conf.get(setting)) == 4 * spark.sparkContext.defaultParallelism
        raise RuntimeError
    assert spark.conf.get(setting) == before
