"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.urls import DEFAULT_SERVICE_URL
from pagetide.plans import (
    export,
    ingest,
    layers,
    load,
    maintenance,
    marts,
    members,
    monthly,
    reports,
)
from pagetide.queries import catalog
from pagetide.schemas import INPUT_SCHEMAS
from pagetide.session import build_session
from pagetide.sources.archives import Archive
from pagetide.sources.dataset import Dataset
from pagetide.sources.files import stream_files
from pagetide.sources.jdbc import Database
from pagetide.sources.view_service import ViewService
from pagetide.sources.warehouse import BUCKETS, RAW_VIEWS, SLICE_RUNS, Warehouse
from pagetide.streaming import events, pageviews
from pagetide.streaming.runner import await_all

REPORT_ARGUMENTS = reports.ReportRequest._fields
STORED_INPUTS = {
    "api_responses": ingest.RESPONSES,
    "raw_views": RAW_VIEWS,
    "slice_runs": SLICE_RUNS,
}

OPTIONS = {
    "name": {
        "choices": catalog.QUERIES,
        "metavar": "NAME",
        "help": "as printed by the command 'queries'",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--namespace": {"default": "", "help": "prefix of the warehouse's catalog schemas"},
    "--provider": {
        "default": "",
        "help": "name of a further view service, which gets its own raw tables and run log",
    },
    "--buckets": {
        "type": int,
        "default": BUCKETS,
        "help": "page buckets per month of tables that this run creates",
    },
    "--input": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet",
    },
    "--source": {
        "dest": "input",
        "help": "folder of input tables to read instead of the warehouse's own",
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it, all rows are printed, tab-separated"
    },
    "--interval": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "first day of an interval; default: all",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "required": True,
        "help": "fetch the months that have ended by then",
    },
    "--refetch": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "first day of an interval to fetch again",
    },
    "--stale-before": {
        "type": datetime.fromisoformat,
        "help": "answers to fetch again are older, UTC; default: now",
    },
    "--service-url": {"default": DEFAULT_SERVICE_URL},
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections open at a time",
    },
    "--archive": {
        "required": True,
        "help": "URI above <project>/<article>/<yyyyMMdd>/<yyyyMMdd>*.parquet",
    },
    "--manifest": {
        "help": "Parquet table whose column 'path' lists the archive's files or folders"
    },
    "--escaped": {
        "action": "store_true",
        "help": "names are percent-encoded in the archive's paths",
    },
    "--mode": {"choices": ("merge", "append"), "default": "merge"},
    "--first": {"type": date.fromisoformat, "required": True, "help": "first day"},
    "--last": {"type": date.fromisoformat, "help": "last day; default: the first"},
    "--day": {"type": date.fromisoformat, "required": True},
    "--through": {
        "type": datetime.fromisoformat,
        "help": "take the rows loaded by then, UTC; default: all",
    },
    "--after": {
        "type": datetime.fromisoformat,
        "default": datetime(1970, 1, 1),
        "help": "start of the first run, UTC",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--user": {},
    "--password-file": {"type": Path, "help": "file that holds the database password"},
    "--table": {"required": True},
    "--path": {
        "help": "folder in which Parquet files arrive; default: the warehouse's own table"
    },
    "--feed": {
        "dest": "path",
        "required": True,
        "help": "folder in which Parquet files of events arrive",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; default: catch up and stop"
    },
    "--files-per-batch": {"type": int},
} | dict.fromkeys([*REPORT_ARGUMENTS, "project", "page"], {})

WAREHOUSE = ("--warehouse", "--namespace", "--buckets", "--provider")
DATABASE = ("--url", "--user", "--password-file", "--connections")
STREAM = (*WAREHOUSE, "--every", "--files-per-batch")


class RunContext(argparse.Namespace):
    """Parsed CLI options, with lazy access to the Spark session, input dataset and warehouse."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def data(self) -> Dataset:
        return Dataset(self.spark, self.input)

    @cached_property
    def target(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.warehouse,
            self.namespace,
            buckets=self.buckets,
            provider=self.provider,
        )

    @cached_property
    def upstream(self) -> Warehouse:
        """Read-only access to the same warehouse, for tables written by other jobs."""
        return Warehouse(
            self.spark,
            self.warehouse,
            self.namespace,
            read_only=True,
            buckets=self.buckets,
            provider=self.provider,
        )

    def keep(self, job: str, summary: DataFrame) -> DataFrame:
        """Save a job's summary under ``reports/``, because a rerun is a no-op and cannot reproduce it."""
        run_key = f"at_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        self.target.reports.write(job, run_key, summary)
        return self.target.reports.read(job, run_key)

    def stream(self, table: str) -> DataFrame:
        if self.path:
            return stream_files(
                self.spark, self.path, INPUT_SCHEMAS[table], self.files_per_batch
            )
        return self.upstream.table(STORED_INPUTS[table]).stream(self.files_per_batch)


Command = Callable[[RunContext], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("queries")
def _queries(_run: RunContext) -> None:
    """List the available queries."""
    for name, query in catalog.QUERIES.items():
        print(f"{name}: {inspect.getdoc(query)}")


@command("query", "name", "--input", "--output")
def _query(run: RunContext) -> DataFrame:
    """Run a report, or dry-run a job, on a directory of input tables."""
    return catalog.QUERIES[run.name](run.spark, run.input)


@command("create-layers", *WAREHOUSE)
def _create_layers(run: RunContext) -> None:
    """Create the warehouse layers and the empty core tables."""
    layers.create_layers(run.target)


@command("restore", *WAREHOUSE, "--input", "--output")
def _restore(run: RunContext) -> DataFrame:
    """Restore the dimension and fact tables from dim_project, dim_page and fact_views."""
    return run.keep("restore", layers.restore(run.target, run.data.star()))


@command("register", *WAREHOUSE, "--input", "--output")
def _register(run: RunContext) -> DataFrame:
    """Get or create the dimension members for tracked_pages."""
    return run.keep(
        "register", members.register_pages(run.target, run.data.table("tracked_pages"))
    )


@command("register-page", *WAREHOUSE, "project", "page")
def _register_page(run: RunContext) -> None:
    """Get or create one page, and print its id."""
    print(members.register_page(run.target, run.project, run.page))


@command(
    "fetch",
    *WAREHOUSE,
    "--input",
    "--run-date",
    "--service-url",
    "--connections",
    "--refetch",
    "--stale-before",
)
def _fetch(run: RunContext) -> None:
    """Fetch missing responses for tracked_pages from the view service."""
    tracked_pages = run.data.table("tracked_pages")
    service = ViewService(connections=run.connections)
    refetch_args = run.refetch or (), run.stale_before
    ingest.fetch_missing_responses(
        run.target, tracked_pages, run.run_date, service, run.service_url, *refetch_args
    )


def _read_responses(run: RunContext) -> DataFrame:
    return (
        run.data.responses()
        if run.input
        else run.upstream.table(ingest.RESPONSES).read(run.interval)
    )


@command("ingest", *WAREHOUSE, "--source", "--interval")
def _ingest(run: RunContext) -> None:
    """Ingest responses into the raw layer, and log the slices for resume-load."""
    monthly.record_success(
        run.target,
        "ingest",
        ingest.ingest_responses(run.target, _read_responses(run), run.interval),
    )


@command("import-archive", *WAREHOUSE, "--archive", "--manifest", "--escaped")
def _import_archive(run: RunContext) -> None:
    """Import a raw layer stored as one Parquet object per page and month."""
    objects = Archive.at(run.archive).objects(
        run.spark, run.manifest and run.spark.read.parquet(run.manifest)
    )
    ingest.import_raw_objects(run.target, objects, escaped=run.escaped)


@command("load", *WAREHOUSE, "--source", "--interval", "--mode")
def _load(run: RunContext) -> None:
    """Load raw slices into the fact table."""
    raw = (
        run.data.table("raw_views")
        if run.input
        else run.upstream.raw.read(run.interval)
    )
    (load.merge_raw if run.mode == "merge" else load.append_raw)(
        run.target, raw, run.interval
    )


@command("resume-load", *WAREHOUSE, "--output")
def _resume_load(run: RunContext) -> DataFrame:
    """Merge the slices that have been ingested but not yet loaded."""
    return run.keep("resume_load", monthly.resume_load(run.target))


@command("monthly", *WAREHOUSE, "--source", "--interval", "--output")
def _monthly(run: RunContext) -> DataFrame:
    """Ingest responses and append them to the fact table, loading each slice only once."""
    return run.keep(
        "monthly",
        monthly.ingest_and_load(run.target, _read_responses(run), run.interval),
    )


@command("correlate", *WAREHOUSE, *REPORT_ARGUMENTS, "--output")
def _correlate(run: RunContext) -> DataFrame:
    """Compute the rank correlation of two pages in each period."""
    request = reports.ReportRequest(*(getattr(run, name) for name in REPORT_ARGUMENTS))
    return reports.correlate_pages(run.upstream, request)


@command("rollup", *WAREHOUSE)
def _rollup(run: RunContext) -> None:
    """Rebuild the views rollup mart for dashboards."""
    reports.publish_views_rollup(run.target, run.upstream.star())


@command("load-events", *WAREHOUSE, "--input")
def _load_events(run: RunContext) -> None:
    """Overwrite the typed event table with quake_events."""
    marts.load_events(run.target, run.data.table("quake_events"))


@command("daily-events", *WAREHOUSE, "--input", "--day", "--through")
def _daily_events(run: RunContext) -> None:
    """Add the new rows of quake_events to the typed event table, and refresh one day of both marts from it."""
    marts.run_daily_refresh(
        run.target, run.data.table("quake_events"), run.day, run.through
    )


@command("refresh-marts", *WAREHOUSE, "--source", "--first", "--last")
def _refresh_marts(run: RunContext) -> None:
    """Recompute a single day or a date range in both daily marts."""
    date_range = run.first, run.last or run.first
    if run.input:
        for mart in marts.MART_VALUE_COLUMNS:
            marts.refresh_mart(
                run.target, mart, run.data.table("quake_events"), *date_range
            )
    else:
        marts.refresh_from_stored_events(run.target, *date_range)


@command("rebuild-marts", *WAREHOUSE, "--input")
def _rebuild_marts(run: RunContext) -> None:
    """Rebuild both daily marts from scratch."""
    marts.rebuild_marts(run.target, run.data.table("quake_events"))


@command("catch-up-marts", *WAREHOUSE, "--input", "--output")
def _catch_up_marts(run: RunContext) -> DataFrame:
    """Backfill days missing from the marts, where the monthly load is complete."""
    slice_runs = run.upstream.table(SLICE_RUNS).read()
    return run.keep(
        "catch_up_marts",
        marts.catch_up_marts(run.target, run.data.table("quake_events"), slice_runs),
    )


@command("late-events", *WAREHOUSE, "--input", "--after", "--output")
def _late_events(run: RunContext) -> DataFrame:
    """Recompute the days affected by rows loaded since the last run."""
    return run.keep(
        "late_events",
        marts.refresh_late_events(
            run.target, run.data.table("quake_events"), run.after
        ),
    )


@command("delete", *WAREHOUSE, "--input")
def _delete(run: RunContext) -> None:
    """Apply the deletions in key_changes."""
    maintenance.cascade_delete(run.target, run.data.table("key_changes"))


@command("rekey", *WAREHOUSE, "--input", "--output")
def _rekey(run: RunContext) -> DataFrame:
    """Apply the id changes in key_changes."""
    return maintenance.cascade_update(run.target, run.data.table("key_changes"))


@command("dedupe", *WAREHOUSE)
def _dedupe(run: RunContext) -> None:
    """Deduplicate the fact table to one row per page and day."""
    maintenance.dedupe_fact(run.target)


@command("export", *WAREHOUSE, *DATABASE, "--table", "--interval", "--output")
def _export(run: RunContext) -> DataFrame:
    """Append the fact table, or the given months of it, to a table in a relational database."""
    password = run.password_file and run.password_file.read_text().rstrip("\n")
    database = Database(run.url, run.user, password, run.connections)
    return export.export_fact(run.upstream.fact.read(run.interval), database, run.table)


@command("follow-responses", *STREAM, "--path")
def _follow_responses(run: RunContext) -> None:
    """Ingest slices into the raw layer as their responses arrive."""
    pageviews.start_response_stream(
        run.target, run.stream("api_responses"), run.every
    ).awaitTermination()


@command("follow-landings", *STREAM, "--path")
def _follow_landings(run: RunContext) -> None:
    """Merge raw rows into the fact table as they arrive."""
    pageviews.start_fact_merge_stream(
        run.target, run.stream("raw_views"), run.every
    ).awaitTermination()


@command("follow-correlations", *STREAM, "--path", "--input")
def _follow_correlations(run: RunContext) -> None:
    """Update the monthly correlations for report_requests as raw rows arrive."""
    requests = run.data.table("report_requests")
    pageviews.start_correlation_stream(
        run.target, run.stream("raw_views"), requests, run.every
    ).awaitTermination()


@command("follow-run-log", *STREAM, "--path")
def _follow_run_log(run: RunContext) -> None:
    """Update the progress table as attempts are logged."""
    pageviews.start_run_log_stream(
        run.target, run.stream("slice_runs"), run.every
    ).awaitTermination()


@command("follow-events", *STREAM, "--feed")
def _follow_events(run: RunContext) -> None:
    """Update both daily marts as events arrive."""
    await_all(
        events.start_event_streams(run.target, run.stream("quake_events"), run.every)
    )


@command("follow-revisions", *STREAM, "--feed")
def _follow_revisions(run: RunContext) -> None:
    """Update the deduplicated event mart as revisions arrive."""
    events.start_revision_stream(
        run.target, run.stream("quake_events"), run.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagetide", description="A Spark warehouse for page views and events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _print_rows(df: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def main(argv: Sequence[str] | None = None) -> None:
    run = build_parser().parse_args(argv, RunContext())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    result = run.command(run)
    if result is None:
        return
    if run.output:
        result.write.parquet(run.output)
    else:
        _print_rows(result)
