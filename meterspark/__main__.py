"""Run one job from the command line.

    python -m meterspark <module>.<job> <data_dir> [--out PATH] [--store FOLDER] [--master URL] [--conf KEY=VALUE ...]

``<module>.<job>`` names a function in ``meterspark.plans``, for example
``anomaly.top_anomalies`` or ``cleaning.clean_raw_readings``.  The result is shown
(first 20 rows) or, with ``--out``, written as Parquet.  ``--store`` names the folder for the tables,
models and files that a job keeps besides its result; they replace those of an earlier run.
"""

from __future__ import annotations

import argparse
import importlib

from meterspark.session import build_session
from meterspark.sources.sinks import write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m meterspark", description="Run one meterspark job.")
    parser.add_argument("job", help="<module>.<job> in meterspark.plans, e.g. anomaly.top_anomalies")
    parser.add_argument("data_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--store", help="folder for what the job keeps besides its result")
    parser.add_argument("--master", default=None, help="Spark master; by default the one spark-submit sets")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"meterspark.plans.{module_name}"), func_name)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    result = job(spark, args.data_dir, **({"out": args.store} if args.store else {}))
    if args.out:
        write_parquet(result, args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
