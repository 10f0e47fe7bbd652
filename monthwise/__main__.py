"""Command line: run any analysis over a folder of tables.

    python -m monthwise list
    python -m monthwise run crime_pct_change --tables /data/tables --out /data/out/crime_pct_change
    python -m monthwise run premise_vs_covid_change --tables /data/tables --show 20

``--out`` publishes the result as the next Parquet version under that folder (see
``monthwise.sources.snapshots``; earlier versions are kept, nothing is deleted);
``--show`` prints the first rows instead. Spark settings come from ``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from monthwise.plans import jobs
from monthwise.sources.snapshots import latest_version, snapshot_path, write_next
from monthwise.streaming import jobs as stream_jobs


def available() -> dict:
    """Job name to function of (spark, location), batch and streaming."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="monthwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding crime, victim, covid_19, patient")
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="publish the result as the next version under this folder")
    target.add_argument("--show", type=int, help="print this many rows")
    run.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)

    registry = available()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")

    from monthwise.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(**conf)
    result = registry[args.job](spark, args.tables)
    if args.out:
        version = write_next(result, args.out, latest_version(spark, args.out))
        print(snapshot_path(spark, args.out, version))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
