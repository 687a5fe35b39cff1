"""Command-line runner for the table jobs.

    spark-submit --py-files linefold.zip linefold/cli.py top_words \\
        --tables hdfs:///warehouse/linefold --out hdfs:///out/top_words --param k=50

or ``python -m linefold ...`` where PySpark is installed.

Runs one job from :mod:`linefold.plans` over a folder of tables and writes
its result as Parquet to ``--out`` (or shows the first rows when no output
is given). ``--param name=value`` passes job parameters; values are read as
integers when they look like one.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linefold.plans import activations, documents, files, layout, lists, pairs, persons, text, withdrawals

MODULES = (text, layout, pairs, persons, withdrawals, activations, lists, files, documents)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job: functions of (spark, tables, ...) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def _value(text_value: str):
    try:
        return int(text_value)
    except ValueError:
        return text_value


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="linefold", description="Run a linefold job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet (fails if it exists)")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        raise SystemExit(f"unknown job {args.job!r}; run 'linefold list'")
    if not args.tables:
        raise SystemExit("--tables is required")
    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs name=value, not {item!r}")
        params[name] = _value(value)
    spark = SparkSession.builder.appName(f"linefold-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
