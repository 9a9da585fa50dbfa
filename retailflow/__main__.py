"""Command line: run the layered refresh or any job over a raw folder.

    python -m retailflow refresh --raw /data/raw --warehouse /data/warehouse [--load-ts 2024-06-01T03:00:00] [--until silver_sales]
    python -m retailflow refresh --files /data/csv --warehouse /data/warehouse [--format orc]
    python -m retailflow job monthly_by_category --raw /data/raw --out /data/out/monthly
    python -m retailflow list
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

PLAN_MODULES = ("sales", "baskets", "bronze", "history", "refresh", "associations", "models", "quality", "insights", "dictionary", "drops", "catalog_names", "customer_windows")


def _jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"retailflow.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the requested command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="retailflow")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run or resume the bronze -> silver -> gold refresh")
    source = r.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="folder with the table of landed lines")
    source.add_argument("--files", help="folder with CSV files")
    r.add_argument("--format", default="parquet", help="storage format of all tables, with --files")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--load-ts", default=None, help="fixed load time (ISO), for reproducible reruns")
    r.add_argument("--until", default=None, help="stop after this step")
    r.add_argument("--strict", action="store_true", help="write nothing if a file has colliding or empty column names")
    j = sub.add_parser("job", help="run one job and write its result as Parquet, or show some rows")
    j.add_argument("name")
    j.add_argument("--raw", required=True)
    j.add_argument("--out", help="where to write the result; without it some rows are shown")
    sub.add_parser("list", help="list the available jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0

    from retailflow.operators.relational import preview
    from retailflow.session import build_session

    spark = build_session(app_name=f"retailflow-{args.command}")
    if args.command == "refresh":
        from retailflow.plans.refresh import refresh_from_files, run_refresh

        ts = dt.datetime.fromisoformat(args.load_ts) if args.load_ts else None
        if args.files:
            tables = refresh_from_files(spark, args.files, args.warehouse, args.format, ts, args.strict)
        else:
            tables = run_refresh(spark, args.raw, args.warehouse, load_ts=ts, until=args.until, strict=args.strict)
        tables.show(100, truncate=False)
    else:
        jobs = _jobs()
        if args.name not in jobs:
            print(f"unknown job {args.name!r}; see `python -m retailflow list`", file=sys.stderr)
            return 2
        result = jobs[args.name](spark, args.raw)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            preview(result).show(truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
