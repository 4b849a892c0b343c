"""Command-line runner for the jobs.

    python -m ledgerlake list
    python -m ledgerlake run hourly_metrics --tables /data/tables [--show 20] [--out /data/out/hourly]

``run`` executes one job over a tables folder; ``--out`` writes its result as
Parquet, otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlake.plans import analytics, ingestion, streams, valuation
from ledgerlake.session import build_session


def jobs() -> dict:
    """Every ``run_<name>`` function of the job modules, by name."""
    found = {}
    for module in (valuation, analytics, ingestion, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
