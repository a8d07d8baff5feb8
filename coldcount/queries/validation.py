"""Validation and data quality queries for staged reports."""

from pyspark.sql import DataFrame, SparkSession

from coldcount.analytics import report_audits
from coldcount.operators import snapshots, validation
from coldcount.plans.staging import quarantine_rejected_reports
from coldcount.scratch import new_scratch_path
from coldcount.sources.tables import read_input, read_reports, read_rows


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each readable report."""
    return validation.find_missing_columns(read_input(spark, data_dir, "report_files"))


def cutoff_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's cutoff date from its first parseable update timestamp."""
    return validation.get_cutoff_dates(read_reports(spark, data_dir)).drop("coded_rows")


def negative_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of negative cells and their sheet rows for operators to correct."""
    return validation.negative_cells(read_rows(spark, data_dir))


def negative_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's negative cells, per column and in total."""
    return validation.summarize_negative_cells(read_rows(spark, data_dir))


def fractional_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-integer box counts and slot coordinates, which make a report fail validation."""
    return validation.find_fractional_cells(read_rows(spark, data_dir))


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's validation status, first failure reason and cutoff date."""
    outcomes = validation.file_outcomes(read_reports(spark, data_dir))
    return outcomes.select("source_file", *validation.OUTCOME_COLUMNS)


def snapshot_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each report yields a non-empty, single-date snapshot, ignoring other errors."""
    reports = read_reports(spark, data_dir)
    fact_snapshots = snapshots.build_fact_snapshots(
        reports.rows, validation.get_cutoff_dates(reports)
    )
    return snapshots.validate_snapshots(fact_snapshots, reports.files)


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rows of rejected reports and return them with the rejection reason."""
    _, rejected = quarantine_rejected_reports(
        read_reports(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return rejected


def latest_file_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted report per date and the number of reports sharing that date."""
    outcomes = validation.file_outcomes(read_reports(spark, data_dir))
    return snapshots.get_latest_file_per_date(outcomes).drop("coded_rows")


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, parseable and unparseable date and numeric cells per report and column."""
    return report_audits.cell_quality_profile(read_rows(spark, data_dir))


def cutoff_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports that may be misdated by a stale or ambiguous first update timestamp."""
    return report_audits.cutoff_date_audit(read_reports(spark, data_dir))


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports saved under different names, which the ledger cannot detect."""
    return report_audits.duplicate_reports(read_rows(spark, data_dir))
