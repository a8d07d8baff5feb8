"""Queries on the ledger, the audit log of load attempts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coldcount.analytics import ledger_audits
from coldcount.operators import attempts
from coldcount.operators.validation import file_outcomes
from coldcount.scratch import checkpoint, new_scratch_path
from coldcount.site_profile import DEFAULT_PROFILE
from coldcount.sources.inbox import StagedReports
from coldcount.sources.ledger import Ledger, parse_ledger_files
from coldcount.sources.tables import read_history, read_input, read_reports


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived ledger files, using each file's own header."""
    return parse_ledger_files(read_input(spark, data_dir, "ledger_archive"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged reports that the next run needs to process."""
    ledger = read_input(spark, data_dir, "load_ledger")
    return attempts.pending_files(read_input(spark, data_dir, "report_files"), ledger)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that a normal run and a forced run would load, reject and skip."""
    ledger = read_input(spark, data_dir, "load_ledger")
    return attempts.summarize_run(file_outcomes(read_reports(spark, data_dir)), ledger)


def append_ledger(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2026, 7, 15, 6)
) -> DataFrame:
    """Write the ledger as CSV, append an entry for each pending report, and return all entries."""
    existing_entries = read_input(spark, data_dir, "load_ledger")
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    ledger.append(existing_entries)
    inbox = StagedReports(read_reports(spark, data_dir))
    pending_df = checkpoint(
        attempts.pending_files(inbox.names(), existing_entries).select("source_file")
    )
    outcomes = file_outcomes(inbox.open(pending_df, DEFAULT_PROFILE))
    ledger.append(attempts.build_ledger_entries(outcomes, run_time))
    return ledger.read()


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored snapshot comes from the last file logged for its date."""
    ledger = read_input(spark, data_dir, "load_ledger")
    return ledger_audits.ledger_reconciliation(ledger, read_history(spark, data_dir))


def ledger_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's failure count, whether it was ever loaded, and its time to recovery."""
    return ledger_audits.retry_history(read_input(spark, data_dir, "load_ledger"))
