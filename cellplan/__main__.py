"""Command line: run one job over an input folder and print or save its result.

    python -m cellplan list
    python -m cellplan ranked_build_list /data/planning --show 20
    python -m cellplan rf_sliding_kpis /data/planning --out /data/out/rf_kpis
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("build_list", "monitoring", "telemetry", "stream", "ingest", "features", "training", "model", "promotion",
                "weekly", "validation", "history", "planning")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"cellplan.plans.{name}")
        for attr in dir(module):
            if attr.startswith("run_") and callable(getattr(module, attr)):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cellplan", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--master", help="Spark master, if not given by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing input folder; try 'list' ({len(available)} jobs)")
    from cellplan.session import build_session
    spark = build_session(args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
