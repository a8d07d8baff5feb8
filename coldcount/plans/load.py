"""Daily incremental load that processes all pending reports in a single batch.

Writes are not transactional across tables. Instead, each write is idempotent and the ledger is
written last: an interrupted run leaves its files pending, and the next run completes the load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from coldcount.operators.attempts import (
    SUPPLIED_DATES_SCHEMA,
    build_ledger_entries,
    with_ledger_status,
)
from coldcount.operators.snapshots import build_fact_snapshots, get_latest_file_per_date
from coldcount.operators.validation import (
    CELL_PROBLEMS,
    LOADED,
    Reports,
    cells_to_correct,
    file_outcomes,
)
from coldcount.plans.maintenance import update_dimensions
from coldcount.scratch import checkpoint
from coldcount.session import run_concurrently
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources.findings import Findings
from coldcount.sources.inbox import Inbox, StagedReports
from coldcount.sources.labelled_history import read_labelled_history
from coldcount.sources.ledger import Ledger
from coldcount.sources.parquet import create_local_df
from coldcount.sources.receipts import LoadReceipts
from coldcount.sources.review import ReviewCopies
from coldcount.sources.warehouse import StoredSnapshot, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Output destinations for a load."""

    warehouse: Warehouse
    review: ReviewCopies
    ledger: Ledger
    findings: Findings

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Outputs:
        """Build outputs for the `warehouse`, `review`, `ledger` and `findings` folders in `root`."""
        return cls(
            Warehouse(spark, f"{root}/warehouse"),
            ReviewCopies(spark, f"{root}/review"),
            Ledger(spark, f"{root}/ledger"),
            Findings(spark, f"{root}/findings"),
        )


@dataclass(frozen=True)
class LoadSummary:
    """Counts of loaded, failed and skipped files for a run, plus the snapshot dates written."""

    processed: int
    errors: int
    skipped: int
    dates: tuple[date, ...] = ()


class LoadStage(Enum):
    """Completed stages of a load, reported to the progress callback."""

    VALIDATED = "reports validated"
    SNAPSHOTS_STORED = "snapshots and review copies stored"
    DERIVED_TABLES_STORED = "dimensions and findings stored"
    LOGGED = "attempts logged"


def _log_progress(stage: LoadStage) -> None:
    _log.info(stage.value)


def _store_snapshots(
    rows: DataFrame,
    latest_files: DataFrame,
    outputs: Outputs,
    profile: SiteProfile,
    force: bool,
) -> list[StoredSnapshot]:
    """Write each date's snapshot and review copy, reusing valid output from an interrupted run."""
    receipts = LoadReceipts(
        outputs.warehouse, outputs.review, rows, latest_files, profile
    )
    stored_snapshots = [] if force else receipts.valid()
    remaining_files = latest_files.filter(
        ~col("fecha_corte").isin([s.fecha_corte for s in stored_snapshots])
    )
    if not (stored_snapshots and remaining_files.isEmpty()):
        snapshots = build_fact_snapshots(rows, remaining_files, profile)
        stored_snapshots += outputs.warehouse.replace_snapshots(
            snapshots, remaining_files, outputs.review.write
        )
        receipts.write(stored_snapshots)
    return sorted(stored_snapshots)


def run_load(
    inbox: Inbox,
    outputs: Outputs,
    capacity: DataFrame,
    *,
    force: bool = False,
    profile: SiteProfile = DEFAULT_PROFILE,
    run_time: datetime | None = None,
    run_name: str | None = None,
    on_progress: Callable[[LoadStage], None] = _log_progress,
) -> LoadSummary:
    """Load the reports not marked as loaded in the ledger, or all reports if `force` is set.

    Invalid reports are rejected in full. For each date, the last accepted report by file name
    overwrites the stored snapshot; other dates are unchanged. `run_time` is the ledger timestamp
    and defaults to now. Pass a unique `run_name` to read this run's ledger entries back later.
    `on_progress` is called after each stage and may raise to abort the run.
    """
    run_time = run_time or datetime.now()
    file_names = checkpoint(inbox.names())
    if force:
        file_statuses = file_names.withColumn("pending", lit(True))
    else:
        file_statuses = checkpoint(
            with_ledger_status(file_names, outputs.ledger.read())
        )
    file_count, pending_count = file_statuses.select(
        count("*"), count_if("pending")
    ).first()
    if not pending_count:
        return LoadSummary(processed=0, errors=0, skipped=file_count)

    reports = inbox.open(file_statuses.filter("pending").select("source_file"), profile)
    outcomes = checkpoint(file_outcomes(reports, profile))
    accepted_count, cell_error_file_count = outcomes.select(
        count_if(col("estado") == LOADED), count_if(col("reason").isin(*CELL_PROBLEMS))
    ).first()
    on_progress(LoadStage.VALIDATED)

    warehouse, stored_snapshots = outputs.warehouse, []
    if accepted_count:
        latest_files = checkpoint(get_latest_file_per_date(outcomes))
        stored_snapshots = _store_snapshots(
            reports.rows, latest_files, outputs, profile, force
        )
    dates = tuple(snapshot.fecha_corte for snapshot in stored_snapshots)
    on_progress(LoadStage.SNAPSHOTS_STORED)

    def write_dimensions() -> None:
        if dates or not warehouse.has_dimensions():
            update_dimensions(warehouse, capacity, profile)

    def write_findings() -> None:
        if cell_error_file_count or outputs.findings.exist():
            outputs.findings.replace(outcomes, cells_to_correct(reports.rows, outcomes))

    run_concurrently(warehouse.spark, write_dimensions, write_findings)
    on_progress(LoadStage.DERIVED_TABLES_STORED)

    supplied_dates = create_local_df(
        warehouse.spark, stored_snapshots, SUPPLIED_DATES_SCHEMA
    )
    outputs.ledger.append(
        build_ledger_entries(outcomes, run_time, supplied_dates), run_name
    )
    on_progress(LoadStage.LOGGED)
    return LoadSummary(
        accepted_count,
        pending_count - accepted_count,
        file_count - pending_count,
        dates,
    )


def import_history(
    outputs: Outputs,
    entries: DataFrame,
    ledger: DataFrame,
    capacity: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Import the `entries` of a desktop tool's fact folder, along with its `ledger`.

    Valid snapshots overwrite their dates, and rejected ones are skipped. Returns each file's
    validation result, which is also written to `adopted_files`. The import is idempotent.
    """
    warehouse = outputs.warehouse
    history = read_labelled_history(entries)
    warehouse.import_history(history.fact)
    validation_results, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_table("adopted_files", history.verdicts),
        lambda: update_dimensions(warehouse, capacity, profile),
    )
    outputs.ledger.adopt(ledger)
    return validation_results


def replay_arrivals(
    reports: Reports,
    outputs: Outputs,
    capacity: DataFrame,
    run_times: Sequence[datetime],
    profile: SiteProfile = DEFAULT_PROFILE,
) -> list[LoadSummary]:
    """Backfill by running a load for each of `run_times` on the reports that arrived before it.

    Unlike in a single batch, a late-arriving recount overwrites its date regardless of file name.
    """

    def load_as_of(run_time: datetime) -> LoadSummary:
        local_time = lit(run_time.isoformat()).cast("timestamp_ntz")
        available_reports = Reports(
            reports.files.filter(col("arrived_at") < local_time), reports.rows
        )
        return run_load(
            StagedReports(available_reports),
            outputs,
            capacity,
            profile=profile,
            run_time=run_time,
        )

    return [load_as_of(run_time) for run_time in run_times]
