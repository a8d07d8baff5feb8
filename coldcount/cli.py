"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldcount.operators.attempts import pending_files
from coldcount.plans.load import Outputs, import_history, run_load
from coldcount.plans.reports import REPORTS
from coldcount.plans.staging import write_findings
from coldcount.queries.catalogue import QUERIES
from coldcount.schemas import CAPACITY_SCHEMA
from coldcount.scratch import checkpoint
from coldcount.session import build_session
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources.folders import list_files
from coldcount.sources.inbox import Inbox, StagedReports, WorkbookFolder
from coldcount.sources.ledger import Ledger
from coldcount.sources.review import ReviewCopies
from coldcount.sources.tables import read_reports
from coldcount.sources.warehouse import Warehouse
from coldcount.streaming.workbook_load import WorkbookLoad


def _build_inbox(spark: SparkSession, args: argparse.Namespace) -> Inbox:
    if args.staged:
        return StagedReports(read_reports(spark, args.inbox))
    return WorkbookFolder(spark, args.inbox)


def _build_outputs(spark: SparkSession, args: argparse.Namespace) -> Outputs:
    defaults = Outputs.under(spark, args.root)
    return Outputs(
        Warehouse(spark, args.warehouse or defaults.warehouse.root),
        ReviewCopies(spark, args.review or defaults.review.path),
        Ledger(spark, args.ledger or defaults.ledger.path),
        defaults.findings,
    )


def _read_capacity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    reader = spark.read.schema(CAPACITY_SCHEMA)
    if args.capacity.lower().endswith(".csv"):
        return reader.csv(
            args.capacity, header=True, enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(args.capacity)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the pending reports, and print how many were loaded, failed and skipped."""
    summary = run_load(
        _build_inbox(spark, args),
        _build_outputs(spark, args),
        _read_capacity(spark, args),
        force=args.force,
        profile=args.profile,
    )
    print(json.dumps(asdict(summary), default=str))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate pending reports without loading them, and write any issues to ROOT/findings."""
    inbox = _build_inbox(spark, args)
    pending = pending_files(inbox.names(), _build_outputs(spark, args).ledger.read())
    reports = inbox.open(checkpoint(pending.select("source_file")), args.profile)
    write_findings(reports, f"{args.root}/findings", args.profile)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load workbooks as they arrive, keeping each date's most recently saved one."""
    job = WorkbookLoad(spark, args.root, _read_capacity(spark, args), args.profile)
    inbox = WorkbookFolder(spark, args.inbox)
    poll_interval = args.every and spark.sql(f"SELECT INTERVAL {args.every}").first()[0]
    job.poll(inbox)
    while poll_interval:
        time.sleep(poll_interval.total_seconds())
        job.poll(inbox)


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import snapshots stored with display labels, and their ledger; print rejected snapshots."""
    results = import_history(
        _build_outputs(spark, args),
        list_files(spark, args.snapshots, recursive=True),
        Ledger(spark, args.entries).read(),
        _read_capacity(spark, args),
        args.profile,
    )
    for rejected in (
        results.filter(col("reason") != "OK").orderBy("file_path").toLocalIterator()
    ):
        print(json.dumps(rejected.asDict()))


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the stored warehouse."""
    _write_or_show(
        REPORTS[args.report](_build_outputs(spark, args).warehouse, args.profile), args
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query on a folder of input tables."""
    _write_or_show(QUERIES[args.query](spark, args.tables), args)


_ARGUMENTS = {
    "inbox": {"help": "the folder of workbooks"},
    "root": {"help": "the folder for warehouse/, review/, ledger/ and findings/"},
    "snapshots": {"help": "the folder that holds the fecha_corte=YYYY-MM-DD folders"},
    "entries": {"help": "the ledger's CSV file"},
    "tables": {"help": "the folder of <table>.parquet inputs"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "--capacity": {"required": True, "help": "the chambers, as CSV or Parquet"},
    "--profile": {
        "type": SiteProfile.from_file,
        "default": DEFAULT_PROFILE,
        "help": "a JSON file",
    },
    "--staged": {
        "action": "store_true",
        "help": "the inbox holds staged report tables instead",
    },
    "--force": {
        "action": "store_true",
        "help": "also attempt reports that are already loaded",
    },
    "--every": {
        "help": "poll at this interval, such as '5 minutes'; else stop when caught up"
    },
    "--out": {
        "help": "a new folder for the result as Parquet; else show its first rows"
    },
    "--warehouse": {"help": "instead of ROOT/warehouse"},
    "--review": {"help": "instead of ROOT/review"},
    "--ledger": {"help": "instead of ROOT/ledger"},
}
_SITE_ARGUMENTS = ("root", "--warehouse", "--review", "--ledger", "--profile")
_COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]] = {
    load: ("inbox", *_SITE_ARGUMENTS, "--capacity", "--staged", "--force"),
    check: ("inbox", *_SITE_ARGUMENTS, "--staged"),
    watch: ("inbox", "root", "--profile", "--capacity", "--every"),
    adopt: ("snapshots", "entries", *_SITE_ARGUMENTS, "--capacity"),
    report: ("report", *_SITE_ARGUMENTS, "--out"),
    query: ("query", "tables", "--out"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="coldcount")
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("coldcount").setLevel(logging.INFO)
    args.command(build_session(f"coldcount {args.command.__name__}"), args)
