"""Which landed lines reach silver, are set aside, or count at an earlier moment."""

from __future__ import annotations

from landing_fixtures import price_file, ts, write_landing
from tickweave.plans import jobs


def test_accepted_and_quarantined_lines_make_up_the_feed(spark, data_dir, scratch):
    for feed, job in (("price", jobs.price_quarantine), ("interest", jobs.interest_quarantine)):
        lines = spark.read.parquet(f"{data_dir}/sf0.001/{feed}_lines.parquet")
        bad = job(spark, f"{data_dir}/sf0.001", accepted=f"{scratch}/{feed}")
        good = spark.read.parquet(f"{scratch}/{feed}")
        assert good.columns == lines.columns
        expected = lines.join(bad, ["file_id", "line_no"], "left_anti").select(lines.columns)
        assert bad.count() and good.exceptAll(expected).isEmpty() and expected.exceptAll(good).isEmpty()


def test_silver_as_of_a_moment_between_two_deliveries(spark, scratch):
    root = write_landing(  # made-up prices, delivered twice
        spark, f"{scratch}/landing",
        [price_file(1, "XYZ", "AAA", ts("2024-01-05")), price_file(2, "XYZ", "AAA", ts("2024-01-09"))],
        [(1, 2, "XYZ", "2024-01-02", "10"), (2, 2, "XYZ", "2024-01-02", "11"),
         (2, 3, "XYZ", "2024-01-03", "12")], [])

    def prices(as_of=None):
        return sorted(r["price"] for r in jobs.silver_prices_as_of(spark, root, as_of).collect())
    assert prices(ts("2024-01-07")) == [10.0]
    assert prices(ts("2024-01-09")) == prices() == [11.0, 12.0]
