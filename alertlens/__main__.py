"""Command-line runner: ``spark-submit -m alertlens <command> ...`` or ``python -m alertlens``.

Commands:

- ``etl ROOT OUT [--input-format csv]``: daily batch job; writes the
  quarantine, enriched and curated aggregate tables to OUT and prints rows
  written per table.
- ``analysis CURATED OUT``: spike scoring and analysis tables from the
  curated tables written by ``etl``.
- ``refresh SOURCE ROOT FOLDER [--scores] [--every INTERVAL]``: streaming
  daily refresh over the delivery files at SOURCE (dimensions from ROOT),
  resumable in FOLDER; with --every it keeps running (also for state, hourly).
- ``state SOURCE FOLDER``: streaming current-state merge, resumable in FOLDER.
- ``hourly SOURCE FOLDER``: streaming hourly counts with a one-day lateness.
- ``catalog EXPORTS [--database NAME]``: build the curated tables from raw CSV
  exports, put them into a catalog database and print its data dictionary.
- ``query NAME ROOT [--rows N]``: run one named query over ROOT and show rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _query_functions() -> dict:
    """Named queries: public functions of the plan modules taking (spark, root)."""
    import inspect

    from alertlens.plans import anomalies, ingest, insights, jobs, reports, scorecard
    from alertlens.streaming import refresh, state, untriaged, windows

    found = {}
    for module in (ingest, scorecard, anomalies, insights, reports, jobs, refresh, state, untriaged, windows):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="alertlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("etl")
    p.add_argument("root")
    p.add_argument("out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("analysis")
    p.add_argument("curated")
    p.add_argument("out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p = sub.add_parser("refresh")
    p.add_argument("source")
    p.add_argument("root")
    p.add_argument("folder")
    p.add_argument("--scores", action="store_true")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--every", help="keep running with this trigger interval, e.g. '15 minutes'")
    p = sub.add_parser("state")
    p.add_argument("source")
    p.add_argument("folder")
    p.add_argument("--compact-every", type=int, default=50, help="micro-batches between compactions")
    p.add_argument("--every", help="keep running with this trigger interval")
    p = sub.add_parser("hourly")
    p.add_argument("source")
    p.add_argument("folder")
    p.add_argument("--every", help="keep running with this trigger interval")
    p = sub.add_parser("catalog")
    p.add_argument("exports")
    p.add_argument("--database", default="curated")
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("root")
    p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"alertlens-{args.command}").getOrCreate()
    if args.command == "etl":
        from alertlens.plans.jobs import run_etl

        rows = run_etl(
            spark, args.root, args.out, args.format, args.input_format
        )
        for name, count in rows:
            print(f"{name}\t{count}")
    elif args.command == "analysis":
        from alertlens.plans.jobs import run_analysis

        for name, count in run_analysis(spark, args.curated, args.out, args.format).items():
            print(f"{name}\t{count}")
    elif args.command == "refresh":
        from alertlens.streaming.refresh import run_daily_refresh

        run_daily_refresh(
            spark,
            args.source,
            args.root,
            args.folder,
            args.scores,
            args.max_files_per_trigger,
            every=args.every,
        )
    elif args.command == "state":
        from alertlens.streaming.state import run_alert_state_merge

        run_alert_state_merge(spark, args.source, args.folder, args.compact_every, every=args.every)
    elif args.command == "hourly":
        from alertlens.streaming.windows import run_hourly_volume

        run_hourly_volume(spark, args.source, args.folder, every=args.every)
    elif args.command == "catalog":
        from alertlens.plans.catalog import data_dictionary, publish_catalog

        for row in data_dictionary(spark, publish_catalog(spark, args.exports, args.database), args.database).collect():
            print(*row, sep="\t")
    else:
        queries = _query_functions()
        if args.name not in queries:
            print(f"unknown query {args.name}; known: {', '.join(sorted(queries))}", file=sys.stderr)
            return 2
        queries[args.name](spark, args.root).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
