"""Run one job from the command line.

    python -m luxlake list
    python -m luxlake <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a job name from ``luxlake.plans`` (``python -m luxlake list``
prints them).  The result is written as Parquet to ``--out`` or its first
rows are shown.  Spark settings come from the usual ``spark-submit`` or
``PYSPARK_SUBMIT_ARGS`` configuration; ``spark.checkpoint.dir`` must name
shared storage for jobs that store tables or run streams.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from luxlake.plans import dashboard, documents, messages, mirror, models, samples, streams

MODULES = (documents, models, dashboard, samples, messages, mirror, streams)


def jobs() -> dict:
    """Every public job: a function of (spark, data_dir) defined in a plans module."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m luxlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from 'list' and a data folder")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"luxlake-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
