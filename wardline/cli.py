"""The command line: one subcommand for each job that a scheduler or an operator starts."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.operators import dashboard, quality, raw_files
from wardline.plans import cycle, ingestion, inspection, loading, retention
from wardline.plans.refresh import publish_to_warehouse, refresh
from wardline.plans.reports import REPORTS
from wardline.plans.retry import RETRY_PAUSE_SECONDS
from wardline.session import build_session
from wardline.sources import catalog, feed, folders
from wardline.sources.raw_zone import RawZone
from wardline.streaming import runner
from wardline.streaming.refresh import append_snapshots, refresh_incrementally

_MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "url": "the feed's address, with {page} or {offset} and {limit} if it has pages",
    "raw": "the folder of raw JSON snapshots",
    "processed": "the folder of cleaned Parquet files",
    "table": "the serving table, as namespace.name",
    "checkpoint": "the folder in which a stream records its progress",
    "archive": "the folder for the Parquet archive",
    "folder": "the folder to list",
    "state": "the state to show",
    "connector": "the Spark data source of the outside warehouse, such as jdbc",
    "data_dir": "the directory that holds the datasets",
}

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _build_fetch_policy(args: argparse.Namespace) -> feed.FetchPolicy:
    return feed.FetchPolicy(
        page_size=args.page_size,
        parallelism=args.parallelism,
        deadline_seconds=args.deadline,
        page_count=args.pages,
        empty_pages=None if args.until_missing else args.empty_pages,
    )


def _build_connector(args: argparse.Namespace) -> catalog.Connector:
    return catalog.Connector(
        args.connector, dict(option.split("=", 1) for option in args.option)
    )


def _resolve_destination(args: argparse.Namespace) -> str | catalog.Connector:
    return args.table or _build_connector(args)


def _parse_schema(args: argparse.Namespace) -> StructType | None:
    return None if args.schema is None else StructType.fromDDL(args.schema)


def _cycle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the feed, land it, and rebuild both stores."""
    stores = args.raw, args.processed, _resolve_destination(args)
    return cycle.run_cycle(
        spark,
        args.url,
        *stores,
        _build_fetch_policy(args),
        args.retry_pause,
        _parse_schema(args),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the feed and land it as a raw snapshot."""
    cycle.land_feed(spark, args.url, args.raw, _build_fetch_policy(args))


def _download(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a feed that has no pages as one file, however large its answer."""
    ingestion.land_download(
        spark, args.url, args.raw, feed.FetchPolicy(deadline_seconds=args.deadline)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the processed folder and the serving table from the raw folder."""
    return quality.coverage(
        refresh(
            spark,
            args.raw,
            args.processed,
            _resolve_destination(args),
            args.run_id,
            _parse_schema(args),
        )
    )


def _incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the cleaned records of the raw files not seen before."""
    refresh_incrementally(spark, args.raw, args.processed, args.checkpoint)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the uncleaned records of the snapshots not seen before."""
    runner.catch_up(append_snapshots(spark, args.raw, args.archive, args.checkpoint))


def _provision(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recreate the serving table empty, with its declared columns."""
    return loading.provision_table(spark, args.table)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a table in an outside warehouse with the processed rows."""
    publish_to_warehouse(
        spark, args.processed, _build_connector(args), args.retry_pause
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the release checklist, and fail if any check does."""
    if unreadable := folders.find_unreadable_files(spark, args.raw).count():
        print(
            f"FAILED  readable_names: {unreadable} JSON file(s) start with a dot or an underscore, or hold a colon"
        )
        raise SystemExit(1)
    files = RawZone(spark, args.raw).index(live_only=True).documents()
    checks = quality.release_checklist(
        files, spark.read.parquet(args.processed), spark.table(args.table)
    ).collect()
    for check in checks:
        print(
            f"{'passed' if check.passed else 'FAILED'}  {check.check_name}: {check.violations} violation(s)"
        )
    if not all(check.passed for check in checks):
        raise SystemExit(1)


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the files of the raw or the processed folder."""
    return raw_files.build_inventory(RawZone(spark, args.folder).list_files())


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the raw files that are corrupt or blank, or whose records lack a field."""
    return inspection.check_files(RawZone(spark, args.raw)).filter(
        "NOT sound OR incomplete > 0"
    )


def _salvage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recover the complete records of raw files that broke off."""
    return inspection.salvage(RawZone(spark, args.raw))


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the snapshot files on which the log and the store disagree."""
    return inspection.audit(RawZone(spark, args.raw)).filter("status <> 'intact'")


def _retire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Leave the raw files that later snapshots have wholly superseded out of later refreshes, and list them."""
    return retention.retire_superseded(RawZone(spark, args.raw), args.dry_run).filter(
        "superseded"
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive the raw folder's distinct records as Parquet."""
    ingestion.compact(spark, args.raw, args.archive)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Produce the dashboard's data for one state."""
    return dashboard.page(spark.table(args.table), args.state)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the reports on a data directory."""
    return REPORTS[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardline", description=__doc__)
    parser.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing its first rows",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, *required: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in required:
            subparser.add_argument(
                "--" + name.replace("_", "-"), required=True, help=_OPTIONS[name]
            )
        if job in (_cycle, _ingest):
            subparser.add_argument(
                "--page-size",
                type=int,
                default=feed.FetchPolicy.page_size,
                help="records per page",
            )
            subparser.add_argument(
                "--parallelism",
                type=int,
                default=feed.FetchPolicy.parallelism,
                help="requests at once",
            )
            end = subparser.add_mutually_exclusive_group()
            end.add_argument(
                "--pages", type=int, help="the number of pages, if it is known"
            )
            end.add_argument(
                "--until-missing",
                action="store_true",
                help="the feed ends with its first 404",
            )
            end.add_argument(
                "--empty-pages",
                type=int,
                default=feed.FetchPolicy.empty_pages,
                help="so many in a row end the feed",
            )
        if "url" in required:
            subparser.add_argument(
                "--deadline",
                type=float,
                default=feed.FetchPolicy.deadline_seconds,
                help="seconds for the whole fetch",
            )
        if job in (_cycle, _refresh):
            destination = subparser.add_mutually_exclusive_group(required=True)
            for name in ("table", "connector"):
                destination.add_argument("--" + name, help=_OPTIONS[name])
            subparser.add_argument(
                "--schema",
                help="the further fields to keep, as DDL; by default all that occur",
            )
        if job in (_cycle, _refresh, _export):
            subparser.add_argument(
                "--option",
                action="append",
                default=[],
                metavar="KEY=VALUE",
                help="for the connector",
            )
        if job in (_cycle, _export):
            subparser.add_argument(
                "--retry-pause",
                type=float,
                default=RETRY_PAUSE_SECONDS,
                help="seconds before a failed step is retried",
            )
        return subparser

    command(_cycle, "url", "raw", "processed")
    command(_ingest, "url", "raw")
    command(_download, "url", "raw")
    command(_refresh, "raw", "processed").add_argument(
        "--run-id", help="repeat an id to resume that run"
    )
    command(_incremental, "raw", "processed", "checkpoint")
    command(_follow, "raw", "archive", "checkpoint")
    command(_provision, "table")
    command(_export, "processed", "connector")
    command(_validate, "raw", "processed", "table")
    command(_inventory, "folder")
    command(_check, "raw")
    command(_salvage, "raw")
    command(_audit, "raw")
    command(_retire, "raw").add_argument(
        "--dry-run", action="store_true", help="only list the files"
    )
    command(_compact, "raw", "archive")
    command(_dashboard, "table", "state")
    command(_report, "data_dir").add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of: %(choices)s"
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A session started here is stopped afterwards, also when the command fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    if spark is not None:
        _run_job(spark, args)
        return
    with build_session() as own_session:
        _run_job(own_session, args)
