"""Run one job over a folder of tables and write its result.

    python -m tillroll JOB DATA_DIR OUTPUT [--format parquet|csv] [--master local[*]]

JOB is the job's name, for example ``top_products_by_region``; the runner is
the ``run_<JOB>`` function of the module that holds the job.  On a cluster,
submit this module with ``spark-submit`` and leave out ``--master``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

from tillroll.sources.sinks import write_csv

_MODULES = [f"tillroll.plans.{m.name}" for m in pkgutil.iter_modules(importlib.import_module("tillroll.plans").__path__)]
_MODULES.append("tillroll.streaming.jobs")


def find_job(name: str):
    """The ``run_<name>`` function of the job modules."""
    for module_name in _MODULES:
        run = getattr(importlib.import_module(module_name), f"run_{name}", None)
        if run is not None:
            return run
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default from spark-submit")
    args = parser.parse_args()

    builder = SparkSession.builder.appName(f"tillroll {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
