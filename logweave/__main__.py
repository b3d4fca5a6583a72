"""Run one job by name: ``python -m logweave <job> --root <tables folder> [options]``.

``--list`` prints the jobs. The result is shown (``--show``) or written as
Parquet (``--out``, which must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from logweave import jobs
from logweave.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding the <name>.parquet input tables")
    parser.add_argument("--day", help="report date YYYY-MM-DD for daily news reports (default: yesterday UTC)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--work", help="stream jobs: folder for checkpoint and output; reuse it to resume")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job option such as n=5, seed=3, fraction=0.1 or min_signal=10 (repeatable)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name in sorted(jobs.JOBS):
            kind = "stream" if name in jobs.STREAM_JOBS else "batch"
            print(f"{name:40s} {kind:6s} {jobs.describe(name)}")
        return 0
    if args.job not in jobs.JOBS or not args.root:
        parser.error("give a known job and --root")
    spark = build_session(f"logweave-{args.job}", master=args.master)
    options = {"day": args.day} if args.day else {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--param needs NAME=VALUE, got {item!r}")
        options[name] = _value(value)
    if args.work:
        if args.job not in jobs.STREAM_JOBS:
            parser.error("--work applies to stream jobs only")
        options["work"] = args.work
    result = jobs.run(spark, args.job, args.root, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _value(text: str):
    """A parameter value as bool, int or float when it reads as one, else text."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


if __name__ == "__main__":
    sys.exit(main())
