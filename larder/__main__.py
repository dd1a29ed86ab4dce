"""Command line: run one job or print one report.

    python -m larder JOB --warehouse DIR --tables DIR [--inbox DIR] [--now ISO]
    python -m larder report NAME --tables DIR
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from larder.plans import jobs, runs
from larder.session import build_session
from larder.sources.tables import Tables

JOBS = ("ingest_catalogue", "ingest_movements", "replay_rejected", "inventory_analytics", "daily_inventory_run")


def _warehouse(spark, args) -> jobs.Warehouse:
    t = Tables(spark, args.tables)
    bases = {n: t.path(n) for n in ("products", "movements", "dead_letters")}
    return jobs.Warehouse(spark, args.warehouse, bases)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder")
    parser.add_argument("job", choices=(*JOBS, "report"))
    parser.add_argument("name", nargs="?", help="report name (for 'report')")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet files")
    parser.add_argument("--warehouse", help="state folder of the jobs")
    parser.add_argument("--inbox", help="folder of landed CSV files, of which the newest is ingested; for the daily run, the folder of the inboxes catalogue and movements")
    parser.add_argument("--now", help="run time, ISO 8601 (default: now, UTC)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    now = dt.datetime.fromisoformat(args.now) if args.now else dt.datetime.now(dt.UTC).replace(tzinfo=None)
    spark = build_session(master=args.master)
    if args.job == "report":
        query = getattr(runs, args.name or "", None)
        if query is None:
            parser.error(f"unknown report {args.name!r}")
        query(spark, args.tables).show(100, truncate=False)
        return 0
    if not args.warehouse:
        parser.error("--warehouse is required for jobs")
    wh = _warehouse(spark, args)
    t = Tables(spark, args.tables)
    if args.job == "ingest_catalogue":
        run = jobs.ingest_catalogue_inbox(wh, args.inbox, now) if args.inbox else jobs.ingest_catalogue(wh, t.catalogue_feed, now)
        print(f"valid={run.valid} rejected={run.rejected} skipped={run.skipped}")
    elif args.job == "ingest_movements":
        run = jobs.ingest_movements_inbox(wh, args.inbox, now) if args.inbox else jobs.ingest_movements(wh, t.movement_feed, now)
        if run is None:
            print("no file")
        else:
            print(f"total={run.total_records} orphans={run.rejected_records} invalid={run.invalid_records}")
    elif args.job == "replay_rejected":
        run = jobs.replay_rejected(wh, now)
        print(f"replayed={run.replayed} still_pending={run.still_pending}")
    elif args.job == "inventory_analytics":
        report = jobs.inventory_analytics(wh, now)
        print("empty ledger" if report is None else f"rows={report.count()}")
    elif args.job == "daily_inventory_run":
        if args.inbox:
            report = jobs.daily_inbox_run(wh, f"{args.inbox}/catalogue", f"{args.inbox}/movements", now)
        else:
            report = jobs.daily_inventory_run(wh, t.catalogue_feed, t.movement_feed, now)
        report.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
