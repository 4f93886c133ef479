"""Run one job from the command line.

    python -m tidewater plans.warehouse:full_moon_sentiment_counts /data/raw [--rows 20] [--out PATH]

The job is named by its module (below ``tidewater``) and function; it is called with the
session and the data folder. Its result is shown (``--rows``) or written as Parquet to a new
folder (``--out``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description="Run one tidewater job.")
    parser.add_argument("job", help="module:function below tidewater, e.g. plans.shop:sales_by_country")
    parser.add_argument("data_dir", help="folder holding one Parquet file per raw table")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"tidewater.{module_name}"), function_name)
    # A batch run needs no web UI; keep it (and its port) off.
    spark = (
        SparkSession.builder.appName(f"tidewater {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
