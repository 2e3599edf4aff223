"""Command line: run one job over a data folder and write or show its result.

    spark-submit --py-files parcelstat.zip -m parcelstat delay_impact_report s3a://bucket/data \\
        --output s3a://bucket/results/delay_report

    python -m parcelstat --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parcelstat.plans import analysis, backtest, campaign, frozen, loyalty, modeling, quality, requests, uncertainty, upkeep
from parcelstat.streaming import requests as stream_requests
from parcelstat.streaming import reviews as stream_reviews
from parcelstat.streaming import sellers

_MODULES = (analysis, loyalty, uncertainty, quality, frozen, modeling, backtest, campaign, upkeep, requests, stream_requests, stream_reviews, sellers)
# Functions with a job's signature that are building blocks, not jobs.
_NOT_JOBS = {"request_stream"}


def jobs() -> dict[str, object]:
    """Every public job: a function whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", "'DataFrame'")
            if params[:2] == ["spark", "data_dir"] and returns_frame and name not in _NOT_JOBS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet table per source")
    parser.add_argument("--output", help="write the result here as Parquet (default: show it)")
    parser.add_argument("--as-of", dest="as_of", help="reference date for undelivered orders (YYYY-MM-DD)")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    from parcelstat.session import build_session

    spark = build_session(args.master, app_name=f"parcelstat-{args.job}")
    fn = available[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
