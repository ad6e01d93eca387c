"""Run one job over a folder of tables and store its result as Parquet.

    python -m importpulse JOB TABLE_FOLDER OUTPUT_FOLDER [--master local[8]]
    python -m importpulse --list

TABLE_FOLDER holds the tables as <name>.parquet (dump_lines, usage_history,
received_usage, import_catalog, trend_requests).
"""

from __future__ import annotations

import argparse
import importlib

from importpulse.session import build_session

MODULES = ("extraction", "usage", "checks", "loads", "streams", "trends")


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        mod = importlib.import_module(f"importpulse.plans.{module}")
        for name in dir(mod):
            if name.startswith("run_"):
                found[name[4:]] = getattr(mod, name)
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="importpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if not (args.tables and args.output):
        parser.error("JOB, TABLE_FOLDER and OUTPUT_FOLDER are needed")
    spark = build_session(f"importpulse-{args.job}", master=args.master)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
