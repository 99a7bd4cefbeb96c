"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m clickpulse plans.items.hot_items_job /data/landing /data/out/hot_items

The job is named by its module path inside the package and its ``*_job``
function, which takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name or not function_name.endswith("_job"):
        raise SystemExit(f"name a job as <module>.<name>_job, not {job!r}")
    module = importlib.import_module(f"clickpulse.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="for example plans.web.hot_urls_job")
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite"],
                        help="what to do when the output already exists")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = (SparkSession.builder.appName(f"clickpulse {args.job}")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    job(spark, args.data_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
