"""Score the feed files that have arrived, from the command line.

    python -m meterspark.score <incoming> <threshold> <model> <output> [--master URL]

``incoming`` is the folder with the feed files, ``threshold`` and ``model`` are what a batch job
stored, and ``output`` receives the scored rows as headered CSV.  The command scores every file that it hasn't
scored into ``output`` yet, prints up to 20 rows of each batch, and ends.  What it has scored is noted in
``<output>/_checkpoints``.
"""

from __future__ import annotations

import argparse

from meterspark.session import build_session, use_utc
from meterspark.streaming.job import run_scoring


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m meterspark.score", description="Score arrived feed files.")
    for name, meaning in (
        ("incoming", "folder with the feed files"),
        ("threshold", "stored threshold"),
        ("model", "stored linear model"),
        ("output", "folder for the scored rows"),
    ):
        parser.add_argument(name, help=meaning)
    parser.add_argument("--master", default=None, help="Spark master; by default the one spark-submit sets")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name="meterspark-score")
    use_utc(spark)
    run = run_scoring(spark, args.incoming, args.model, args.threshold, args.output, f"{args.output}/_checkpoints")
    for batch in run.dropped:
        print(f"Batch {batch['batch']}: {batch['n_lines']} lines, {batch['n_dropped']} dropped")


if __name__ == "__main__":
    main()
