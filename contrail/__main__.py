"""Run one job from the command line.

    python -m contrail list
    python -m contrail run compute_route_distances /data/flights_lake --show 20
    python -m contrail run search_flights /data/flights_lake --output /data/out/search --format parquet

``run`` builds a session (or joins the one ``spark-submit`` created), runs the named job
over the tables in ROOT and shows, writes or counts its result.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from contrail.queries import exploration, features, messages, models, requests, stores
from contrail.session import build_session

_MODULES = (exploration, features, requests, messages, models, stores)


def jobs() -> dict[str, Callable]:
    """Every job of the query modules: public functions of (spark, root, ...) returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "root"] and sig.return_annotation in ("DataFrame",)
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m contrail", description="Flight-delay jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("root", help="folder holding one Parquet dataset per table")
    run.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 prints only the row count)")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", help="output format for --output")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m contrail list`", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    elif args.show > 0:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
