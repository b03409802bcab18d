"""Run one job from the command line and write its result as Parquet.

    python -m channelhouse <job> <tables_dir> <output_dir>
    python -m channelhouse --list

``tables_dir`` holds one ``<table>.parquet`` per warehouse and landing table.
The session comes from the usual Spark configuration (``spark-submit`` or
``spark-defaults.conf``); jobs that write intermediate tables use its
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from channelhouse import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m channelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"channelhouse-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
