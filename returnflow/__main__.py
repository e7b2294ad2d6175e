"""Run one job from the command line.

    python -m returnflow JOB ROOT [--out-root PATH] [--output PATH] [--master URL] [--param NAME=VALUE ...]

``ROOT`` holds the source tables (``<name>.parquet``).  Jobs that store
tables write them under ``--out-root``.  The job's result is written as
Parquet to ``--output`` when given, otherwise its first rows are printed.
``--param`` passes a job parameter such as ``layer=gold``, ``k=10`` or
``month_mode=elapsed`` (numbers are read as numbers).
``python -m returnflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from returnflow import jobs
from returnflow.session import build_session

HELPERS = {"claims_silver", "benefit_silver"}


def available_jobs() -> dict:
    return {
        name: fn for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in HELPERS
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="returnflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out-root")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; use --list")
    spark = build_session(master=args.master)
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {"out_root": args.out_root} if args.out_root and "out_root" in accepted else {}
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in accepted:
            parser.error(f"job {args.job!r} takes no parameter {name!r}")
        kwargs[name] = int(value) if value.lstrip("-").isdigit() else value
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
