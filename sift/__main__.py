"""Run one named job from the command line, for example from a scheduler:

    spark-submit --py-files sift.zip sift/__main__.py refresh_day /data/exports \\
        --run-date 2025-04-12 --warehouse hdfs:///warehouse/search

The job's result rows are written as Parquet to ``--output`` when given;
otherwise their count is printed. ``sift <job> --help`` lists a job's options.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
import typing
from collections.abc import Callable

from pyspark.sql import SparkSession

from sift import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and hasattr(fn, "__wrapped__") and not name.startswith("_")
    )


def _read_as(kind) -> Callable[[str], object]:
    """How an option of this type is read from text."""
    kinds = [k for k in typing.get_args(kind) or (kind,) if k is not type(None)]
    if kinds[0] is dt.datetime:
        return lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return dt.date.fromisoformat if kinds[0] is dt.date else kinds[0]


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sift", description="Run one site-search job.")
    chosen = parser.add_subparsers(dest="job", required=True)
    for name in job_names():
        fn = inspect.unwrap(getattr(jobs, name))
        job = chosen.add_parser(name, description=fn.__doc__)
        job.add_argument("tables_dir", help="folder holding the export tables as <name>.parquet")
        job.add_argument("--output", help="write the result rows here as Parquet")
        for option, kind in typing.get_type_hints(fn).items():
            if option not in ("spark", "tables_dir", "return"):
                job.add_argument(f"--{option.replace('_', '-')}", type=_read_as(kind), default=argparse.SUPPRESS)
    args = vars(parser.parse_args(argv))
    name, tables_dir, output = args.pop("job"), args.pop("tables_dir"), args.pop("output")
    spark = spark or SparkSession.builder.appName(f"sift-{name}").getOrCreate()
    result = getattr(jobs, name)(spark, tables_dir, **args)
    if output:
        result.write.mode("overwrite").parquet(output)
    else:
        print(f"{name}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
