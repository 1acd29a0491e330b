"""Run one job from the command line.

    spark-submit --py-files ordermill.zip -m ordermill JOB DATA_DIR [--output PATH] [--show N]

``DATA_DIR`` holds the landed tables. The result is written as Parquet to ``--output``,
or its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ordermill import jobs
from ordermill.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill", description="Run one ordermill job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding order_feed, product_catalog, customer_roster, customer_workbooks")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"ordermill-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
