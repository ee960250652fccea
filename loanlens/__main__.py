"""Run one job from the command line.

    python -m loanlens JOB TABLES_DIR [--output PATH] [--show N] [--master URL]

With ``--output`` the result is written as Parquet (replacing the folder);
otherwise the first ``--show`` rows are printed.  Under ``spark-submit`` the
submitted session is used and ``--master`` is ignored.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loanlens.jobs import analytics, documents, exports, legacy, migration, model, quality, streams, synth

JOB_MODULES = [analytics, quality, legacy, exports, migration, documents, synth, streams, model]


def available_jobs() -> dict:
    """Every public job function ``(spark, tables_dir)`` of the job modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="loanlens", description="Run a lending analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"loanlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
