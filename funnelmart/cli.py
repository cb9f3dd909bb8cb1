"""The scheduled jobs as commands, for ``python -m funnelmart`` or ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from funnelmart.domain import LOOKBACK_MONTHS, REPORTING_START
from funnelmart.incremental.spend import DailySpend
from funnelmart.incremental.trend import backfill_trend, trend_table
from funnelmart.plans import Parameters, check_warehouse, offboard_client, refresh_marts
from funnelmart.plans.refresh import CORE_MARTS, MARTS, control_totals
from funnelmart.schemas import CSV_FEEDS
from funnelmart.scratch import workspace
from funnelmart.session import build_session
from funnelmart.sinks.catalog import save_as_table
from funnelmart.sinks.warehouse import MART, QUARANTINE, REPORT, Warehouse
from funnelmart.sources import (
    Sources,
    corrections,
    csv_folders,
    csv_lines,
    spend_exports,
)
from funnelmart.staging import Staging
from funnelmart.staging.models import MODELS, publish_persistent_views
from funnelmart.streaming.budget import BudgetOverruns
from funnelmart.streaming.engagement import (
    DailyEngagement,
    EngagementTrend,
    TopChannels,
)
from funnelmart.streaming.funnel import AccountStage, ClickToConversion
from funnelmart.streaming.ingest import DistinctEvents, QualityMonitor, StageEvents

STREAMS = {
    job.name: job
    for job in (
        StageEvents,
        DistinctEvents,
        QualityMonitor,
        EngagementTrend,
        DailyEngagement,
        TopChannels,
        AccountStage,
        ClickToConversion,
        BudgetOverruns,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a check failed."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(build_session(f"funnelmart {args.command}"), args.warehouse)
    return args.run(args, warehouse) or 0


def load(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Replace raw tables from folders of CSV files, and add spend exports."""
    folders = {feed: getattr(args, feed) for feed in CSV_FEEDS if getattr(args, feed)}
    if args.quarantine:
        for feed, folder in folders.items():
            with workspace(warehouse.spark, "lines") as scratch:
                lines = csv_lines.read_lines(warehouse.spark, folder, scratch)
                csv_lines.load_lines(lines, feed, warehouse)
    else:
        csv_folders.load_csv_folders(folders, warehouse)
    if args.ad_spend:
        exports = spend_exports.read_exports(warehouse.spark, args.ad_spend)
        spend_exports.ingest_exports(exports, warehouse)


def correct(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Load corrected lines out of the quarantine."""
    handed_in = warehouse.spark.read.parquet(args.corrections)
    for feed in CSV_FEEDS:
        if warehouse.table(QUARANTINE, feed).exists():
            corrections.reload_quarantined(handed_in, feed, warehouse)


def views(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Publish the staged models as lasting views over the raw tables of a catalog database."""
    publish_persistent_views(warehouse.spark, args.database, args.schema, args.only)


def refresh(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Build and publish the marts."""
    parameters = Parameters(
        run_date=args.run_date,
        start_date=args.start_date,
        lookback_months=args.lookback_months,
        full_refresh=args.full_refresh,
        guard_lookback=args.guard_lookback,
    )
    built = refresh_marts(
        _get_sources(args, warehouse), warehouse, parameters, args.only
    )
    if args.copy_to:
        for name in built:
            stored = warehouse.table(MART, name).snapshot()
            save_as_table(stored, f"{args.copy_to}.{name}", MARTS[name].layout)
    _print_summary(control_totals(warehouse, built))


def check(args: argparse.Namespace, warehouse: Warehouse) -> int:
    """Run the declared checks, store the report and list the checks that failed."""
    report = check_warehouse(_get_sources(args, warehouse), warehouse, only=args.only)
    warehouse.store(REPORT, "checks", report.rows)
    _print_summary(report.failed)
    return 0 if report.passed else 1


def backfill(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Recount a range of months of the incremental trend."""
    events = Staging(_get_sources(args, warehouse)).events
    backfill_trend(events, trend_table(warehouse), args.first_month, args.last_month)


def spend(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Bring net daily spend up to date with the exports that are new or have changed."""
    DailySpend(warehouse).refresh(_get_sources(args, warehouse).table("raw_ad_spend"))


def offboard(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Remove a client from the loaded raw tables and from every mart."""
    offboard_client(args.client, warehouse, Parameters(args.run_date, args.start_date))


def stream(args: argparse.Namespace, warehouse: Warehouse) -> None:
    """Run a streaming job over a folder in which Parquet files arrive."""
    job_type = STREAMS[args.job]
    staged = Staging(_get_sources(args, warehouse))
    job = job_type(warehouse, *map(staged.model, job_type.static_inputs))
    if args.compact:
        job.compact()
    query = job.start(
        args.folder, every=args.every, files_per_batch=args.files_per_batch
    )
    query.awaitTermination()


def _get_sources(args: argparse.Namespace, warehouse: Warehouse) -> Sources:
    if args.sources:
        return Sources.in_folder(warehouse.spark, args.sources)
    if args.database:
        return Sources.in_catalog(warehouse.spark, args.database)
    return Sources.in_warehouse(warehouse)


def _print_summary(summary: DataFrame) -> None:
    """Print a result that has one row per mart or check."""
    print(*summary.columns, sep="\t")
    for row in sorted(summary.collect()):
        print(*row, sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="funnelmart")
    commands = parser.add_subparsers(dest="command", required=True)
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def command(run, reads_sources: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        if reads_sources:
            source = options.add_mutually_exclusive_group()
            source.add_argument(
                "--sources", help="read <name>.parquet here, not loaded tables"
            )
            source.add_argument(
                "--database", help="read this catalog database, not loaded tables"
            )
        return options

    options = command(load, reads_sources=False)
    for feed in CSV_FEEDS:
        options.add_argument(
            f"--{feed}", metavar="FOLDER", help=f"headered CSV files of {feed}"
        )
    options.add_argument("--ad-spend", metavar="PATH", help="Parquet spend exports")
    options.add_argument(
        "--quarantine", action="store_true", help="set bad lines aside and go on"
    )

    options = command(correct, reads_sources=False)
    options.add_argument("corrections", help="Parquet rows of corrected lines")

    options = commands.add_parser(
        views.__name__, help=views.__doc__, description=views.__doc__
    )
    options.set_defaults(run=views, warehouse=None)
    options.add_argument("--database", required=True, help="where the raw tables are")
    options.add_argument("--schema", default="staging", help="where the views go")
    options.add_argument(
        "--only", nargs="+", choices=MODELS, default=MODELS, metavar="MODEL"
    )

    options = command(refresh)
    options.add_argument(
        "--only", nargs="+", choices=MARTS, default=CORE_MARTS, metavar="MART"
    )
    options.add_argument("--run-date", **day, help="default: today")
    options.add_argument("--start-date", **day, default=REPORTING_START)
    options.add_argument("--lookback-months", type=int, default=LOOKBACK_MONTHS)
    options.add_argument(
        "--full-refresh", action="store_true", help="rebuild the trend in full"
    )
    options.add_argument(
        "--guard-lookback",
        action="store_true",
        help="let no post-dated event move the cutoff",
    )
    options.add_argument(
        "--copy-to", metavar="DATABASE", help="also save the marts in the catalog"
    )

    options = command(check)
    options.add_argument("--only", nargs="+", metavar="MODEL")

    options = command(backfill)
    options.add_argument("--first-month", **day, required=True)
    options.add_argument("--last-month", **day, required=True)

    command(spend)

    options = command(offboard, reads_sources=False)
    options.add_argument("client")
    options.add_argument("--run-date", **day, help="default: today")
    options.add_argument("--start-date", **day, default=REPORTING_START)

    options = command(stream)
    options.add_argument("job", choices=STREAMS)
    options.add_argument("folder")
    options.add_argument(
        "--every", help='keep polling, as in "5 minutes"; default: catch up once'
    )
    options.add_argument("--files-per-batch", type=int)
    options.add_argument(
        "--compact", action="store_true", help="first merge old batches' files"
    )
    return parser
