"""Command line: run the pipeline or one report as a Spark application.

    python -m hoopline extract --data DIR --out DIR [--teams NYK BOS] [--seasons 2024 2025]
    python -m hoopline load --data DIR --out DIR [--full-refresh]
    python -m hoopline transform --data DIR --out DIR [--ml]
    python -m hoopline elt --data DIR --out DIR [--ml]
    python -m hoopline report NAME --data DIR --out DIR

``extract`` lands the pages' tables as CSV files under ``--out/landing``,
``load`` adds files not loaded before to the raw table under ``--out/load``, and
``transform`` builds the player tables and reports from that raw table. ``elt``
does all three. ``elt`` and ``transform`` append the run's outcomes to
``--out/audit``; ``report`` writes one job's result as Parquet to ``--out/NAME``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from hoopline.plans import jobs, runs
from hoopline.session import build_session
from hoopline.sources import ingest, landing, pages
from hoopline.sources.storage import checkpointed, read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hoopline")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("extract", "load", "transform", "elt"):
        c = sub.add_parser(name)
        c.add_argument("--data", required=True, help="folder with the input tables as {table}.parquet")
        c.add_argument("--out", required=True, help="folder for the run's tables and audit")
        c.add_argument("--at", help="run time, yyyy-MM-dd HH:mm:ss (UTC); default now")
        if name in ("extract", "elt"):
            c.add_argument("--teams", nargs="+", help="extract the pages of these teams only")
            c.add_argument("--seasons", nargs="+", type=int, help="extract the pages of these seasons only")
        if name != "extract":
            c.add_argument("--full-refresh", action="store_true", help="rebuild instead of loading and merging incrementally")
        if name in ("transform", "elt"):
            c.add_argument("--ml", action="store_true", help="also fit the points model and write its reports")
            c.add_argument("--only-report-tests", action="store_true", help="build models even if a data test of what they read fails")
    r = sub.add_parser("report")
    r.add_argument("name", help="job name, e.g. scoring_leaders")
    r.add_argument("--data", required=True)
    r.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"hoopline-{args.command}")
    if args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job: {args.name}", file=sys.stderr)
            return 2
        job(spark, args.data).write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{args.name}")
        return 0
    at = dt.datetime.fromisoformat(args.at).replace(tzinfo=dt.timezone.utc) if args.at else dt.datetime.now(dt.timezone.utc)

    def table(name: str):
        return read_table(spark, args.data, name)

    out = args.out.rstrip("/")
    tables = runs.EltTables(out)
    if args.command == "extract":
        rows = pages.page_rows(runs.chosen_pages(table("team_pages"), args.teams, args.seasons), at)
        print(f"{checkpointed(landing.write_landing_files(rows, tables.landing, '_row_no')).count()} files landed")
        return 0
    store = ingest.LoadStore(tables.load_store, prior_raw=table("player_stats_raw"), prior_ledger=table("load_log"))
    if args.command == "load":
        load = ingest.run_full_refresh if args.full_refresh else ingest.run_ingest
        print(load(spark, landing.list_landing_files(spark, tables.landing), store, at))
        return 0
    if args.command == "elt":
        log = runs.elt_run(
            spark, table("team_pages"), table("landed_files"), table("load_log"), table("player_stats_raw"),
            table("players_current"), tables, at, run_ml=args.ml, full_refresh=args.full_refresh,
            block_dependents=not args.only_report_tests, teams=args.teams, seasons=args.seasons,
        )
    else:
        log = runs.transform_run(
            spark, store.raw(spark), tables.transform, table("players_current"), at,
            run_ml=args.ml, full_refresh=args.full_refresh, block_dependents=not args.only_report_tests,
        )
    outcomes = log.table(spark)
    runs.append_audit(outcomes, f"{out}/audit")
    outcomes.show(100, truncate=False)
    return 1 if any(r[7] == "error" for r in log.rows) else 0


if __name__ == "__main__":
    sys.exit(main())
