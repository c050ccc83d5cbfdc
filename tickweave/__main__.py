"""Run one batch job from the command line and write its result as Parquet.

    python -m tickweave <job> <landing_root> <output_path> [--overwrite]
    spark-submit --py-files tickweave.zip tickweave/__main__.py gold_price_interest /landing /out

``<job>`` is any function of ``tickweave.plans.jobs`` that takes
``(spark, landing_root)``. The session is the one ``spark-submit`` provides
(or a local one when run with plain Python); layers the job publishes go
under ``spark.checkpoint.dir`` as usual. If a stage of a job fails, the command writes
the report of its stages, prints the error and ends with status 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickweave.plans import jobs
from tickweave.plans.warehouse import StageFailed
from tickweave.sinks.parquet import parquet_sink


def job_names() -> list[str]:
    """Public job functions of ``tickweave.plans.jobs``."""
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("landing_root")
    parser.add_argument("output_path")
    parser.add_argument("--overwrite", action="store_true",
                        help="replace the output if it exists")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tickweave-{args.job}").getOrCreate()
    failure = None
    try:
        result = getattr(jobs, args.job)(spark, args.landing_root)
    except StageFailed as failed:
        failure, result = failed, failed.report.to_frame(spark)
    parquet_sink(result, args.output_path, "overwrite" if args.overwrite else "errorifexists")
    if failure:
        print(failure, file=sys.stderr)
    return int(failure is not None)


if __name__ == "__main__":
    sys.exit(main())
