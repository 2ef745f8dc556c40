"""Command line entry points.

    python -m postpulse.cli report-suite --tables DIR --out DIR [--start 2017-12-05 --end 2017-12-18
        --platform 1 --account 'Lumen & Fig' --label-day 2017-12-15 --readings DIR]
    python -m postpulse.cli ingest --tables DIR --out DIR
    python -m postpulse.cli backfill --tables DIR --out DIR [--chunk-days 7]
    python -m postpulse.cli run JOB --tables DIR --out DIR [window options as for report-suite]
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from postpulse.params import DEFAULT_PARAMS, ReportParams, parse_date
from postpulse.session import build_session


def jobs() -> dict[str, Callable]:
    """The jobs that return a table, by name: every public ``job(spark, tables_dir, ...)``."""
    from postpulse.plans import accounts, comparisons, counters, daily, followers

    found = {}
    for mod in (daily, accounts, counters, followers, comparisons):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _add_window(p: argparse.ArgumentParser) -> None:
    p.add_argument("--start", type=parse_date, default=DEFAULT_PARAMS.start)
    p.add_argument("--end", type=parse_date, default=DEFAULT_PARAMS.end)
    p.add_argument("--platform", type=int, default=DEFAULT_PARAMS.platform_id)
    p.add_argument("--account", default=DEFAULT_PARAMS.account)
    p.add_argument("--label-day", type=parse_date, default=DEFAULT_PARAMS.label_day)


def _params(args: argparse.Namespace) -> ReportParams:
    return ReportParams(args.start, args.end, args.platform, args.account, args.label_day)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="postpulse")
    sub = p.add_subparsers(dest="command", required=True)
    suite = sub.add_parser("report-suite", help="write the daily, account, single-account and quality reports")
    suite.add_argument("--tables", required=True, help="folder holding post_stats, posts, accounts, post_types")
    suite.add_argument("--out", required=True, help="shared folder for the written reports")
    _add_window(suite)
    suite.add_argument("--readings", default=None, help="ingested readings table to read instead of post_stats")
    ingest = sub.add_parser("ingest", help="load readings and dimension exports as tables")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--out", required=True)
    backfill = sub.add_parser("backfill", help="latest reading per post and day over the whole history")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--chunk-days", type=int, default=7)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True, help="folder the result table is written to (replaced)")
    _add_window(run)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session("postpulse-" + args.command)
    if args.command == "report-suite":
        from postpulse.plans.reports import run_report_suite

        run_report_suite(spark, args.tables, args.out, _params(args), args.readings).show(truncate=False)
    elif args.command == "ingest":
        from postpulse.plans.ingest import ingest_dimensions, ingest_post_stats

        ingest_post_stats(spark, args.tables, args.out)
        ingest_dimensions(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "backfill":
        from postpulse.plans.backfill import full_history_snapshot

        full_history_snapshot(spark, args.tables, args.out, chunk_days=args.chunk_days)
    elif args.command == "run":
        from postpulse.plans.storage import overwrite_table

        job = jobs()[args.job]
        kwargs = {"params": _params(args)} if "params" in inspect.signature(job).parameters else {}
        overwrite_table(job(spark, args.tables, **kwargs), args.out)


if __name__ == "__main__":
    main()
