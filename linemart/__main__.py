"""Run one job from the command line.

    python -m linemart JOB [ROOT] [--show N] [--out PATH] [--lower TIME --upper TIME]
                                  [--out-dir FOLDER] [--mart-dir FOLDER]
                                  [--input-db NAME] [--output-db NAME]

JOB is a function name in ``linemart.jobs`` (for example ``order_mart_daily_run``), ROOT the
folder of raw inputs; ``order_mart_catalog_run`` needs none if ``--input-db`` holds them as tables. The
options from ``--lower`` (such as "07-Sep-2026 00:00:00") on are passed to jobs that take them. The result
is shown (``--show``) or written as Parquet (``--out``). The exit code is 0, or 1 if the job fails.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from linemart import jobs


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m linemart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead")
    options = ("lower", "upper", "out_dir", "mart_dir", "input_db", "output_db")
    for option in ("--" + name.replace("_", "-") for name in options):
        parser.add_argument(option, help="passed to jobs that take it")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    given = {k: v for k in options if (v := getattr(args, k)) is not None}
    if unknown := set(given) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    if args.root is None and "input_db" not in given:
        parser.error("name a folder of inputs or, for jobs that take it, --input-db")
    spark = SparkSession.builder.appName(f"linemart {args.job}").getOrCreate()
    result = job(spark, args.root, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
