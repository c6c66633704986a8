"""Command line: run one job over a folder of tables.

    python -m wxspark JOB --root DIR [--out PATH] [--param NAME=VALUE ...]
    python -m wxspark list

The Spark session takes its master and settings from the environment
(``spark-defaults.conf``, ``PYSPARK_SUBMIT_ARGS``).

``--out`` writes the result as Parquet; without it the row count and the
first rows are printed. Parameters are passed to the job as text (dates as
``YYYY-MM-DD``); ``none`` passes None. The service commands map to jobs:
import -> history_import_json, export -> history_export_json,
db -> archive_refresh, read -> archive_read_count, sync -> sync_plan.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import archive_jobs, history_reports, location_jobs, recording_jobs, series_reports, stream_jobs, sync_jobs

MODULES = [history_reports, series_reports, archive_jobs, location_jobs, sync_jobs, stream_jobs, recording_jobs]
ALIASES = {
    "import": "history_import_json",
    "export": "history_export_json",
    "db": "archive_refresh",
    "read": "archive_read_count",
    "sync": "sync_plan",
}


def jobs() -> dict:
    """Every public job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def _value(text: str):
    if text.lower() == "none":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxspark", description="Run a wxspark job over a folder of tables.")
    parser.add_argument("job", help="job name, an alias (import, export, db, read, sync) or 'list'")
    parser.add_argument("--root", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    name = ALIASES.get(args.job, args.job)
    if name not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing --root; try 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wxspark-{name}").getOrCreate()
    result = registry[name](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
