"""Run a registry job from the command line.

    python -m trialspark JOB DATA_DIR [--out PATH] [--show N]
        [--master URL] [--shared-dir PATH]
    python -m trialspark --list

DATA_DIR holds the tables as ``<name>.parquet``.  The result is written to
``--out`` as Parquet, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from trialspark.plans import jobs
from trialspark.session import build_session
from trialspark.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trialspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--shared-dir", help="folder shared by all executors (spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing DATA_DIR: {args.job}")
    spark = build_session(master=args.master, shared_dir=args.shared_dir)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
