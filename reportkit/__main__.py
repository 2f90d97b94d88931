"""Command line: list the jobs, or run one over a folder of input tables.

    python -m reportkit list
    python -m reportkit run fulfilment_report --data /data/reporting --out /data/out/report
    python -m reportkit run daily_sales_by_category --data /data/reporting --show 20
    python -m reportkit run customers_at_location --data /data/reporting --param location=Corvin

A run writes its result as Parquet to ``--out`` (or prints ``--show`` rows).
The session comes from spark-submit settings; ``--master`` is for local use.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from reportkit.plans import (activity, code_lines, customers, fulfilment, marks, model, quality,
                             reconciliation, sales, scores, tables)
from reportkit.session import build_session
from reportkit.streaming import feeds

MODULES = [fulfilment, reconciliation, sales, activity, customers, scores, marks, code_lines,
           quality, tables, model, feeds]


def jobs() -> dict:
    """Every ``run_*`` entry point of the job modules, by job name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("run_") and callable(fn):
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the DataFrame-level function it runs."""
    module = sys.modules[fn.__module__]
    for source in (fn, getattr(module, name, None)):
        lines = (getattr(source, "__doc__", None) or "").strip().splitlines()
        if lines:
            return lines[0]
    return ""


def parse_param(text: str) -> tuple[str, object]:
    """``name=value``; values read as a date (yyyy-MM-dd), a timestamp
    (yyyy-MM-ddTHH:mm:ss), an integer, or else text."""
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    for parse in (dt.date.fromisoformat, dt.datetime.fromisoformat, int):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reportkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    run.add_argument("--param", action="append", type=parse_param, default=[],
                     help="job parameter as name=value (repeatable)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {describe(name, fn)}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data, **dict(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
