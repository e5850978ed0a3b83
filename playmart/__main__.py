"""Run one job from the command line.

    python -m playmart reports.top_artists /data/listening
    python -m playmart warehouse.model_landed_history /data/listening --rows 20
    python -m playmart reports.daily_listening /data/listening --out /shared/daily --format parquet

The job is ``<module>.<function>`` inside ``playmart.plans``; it reads the
input tables of the data folder.  Without ``--out`` the first rows are
printed; with it the whole result is written.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m playmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in playmart.plans, e.g. reports.top_artists")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet input tables")
    parser.add_argument("--out", help="write the whole result here instead of printing rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"playmart.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"playmart {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        writer = writer.option("header", "true") if args.format == "csv" else writer
        writer.format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
