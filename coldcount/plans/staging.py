"""Jobs that process staged reports without modifying the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coldcount.analytics.lots import restatement_diff
from coldcount.operators import validation
from coldcount.operators.calendar import build_date_filter
from coldcount.operators.cleaning import clean_inventory, with_member_keys
from coldcount.operators.corrections import upsert_corrections
from coldcount.operators.snapshots import (
    build_fact_snapshots,
    get_latest_file_per_date,
    find_recounts,
)
from coldcount.operators.validation import Reports, file_outcomes
from coldcount.schemas import INVENTORY_SCHEMA
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources import csv_files
from coldcount.sources.parquet import write_table
from coldcount.sources.review import ReviewCopies


def write_findings(
    reports: Reports, output_dir: str, profile: SiteProfile = DEFAULT_PROFILE
) -> None:
    """Write each report's validation outcome and the cells operators must correct as CSV tables."""
    findings = {
        "outcomes": file_outcomes(reports, profile).select(
            "source_file", *validation.OUTCOME_COLUMNS
        ),
        "missing_columns": validation.find_missing_columns(reports.files),
        "negative_summary": validation.summarize_negative_cells(reports.rows),
        "negative_cells": validation.negative_cells(reports.rows),
        "fractional_cells": validation.find_fractional_cells(reports.rows),
    }
    for name, df in findings.items():
        sorted_df = df.orderBy(df.columns[:2])
        sorted_df.write.mode("overwrite").options(**csv_files.CSV_OPTIONS).csv(
            f"{output_dir}/{name}"
        )


def quarantine_rejected_reports(
    reports: Reports, output_dir: str, profile: SiteProfile = DEFAULT_PROFILE
) -> tuple[DataFrame, DataFrame]:
    """Write all rows of rejected reports, with the reason, to `quarantine` in `output_dir`.

    Returns the accepted reports' rows, unchanged, and the quarantine table.
    """
    accepted_df, rejected_df = validation.split_by_outcome(
        reports.rows, file_outcomes(reports, profile)
    )
    return accepted_df, write_table(rejected_df, f"{output_dir}/quarantine")


def stage_corrections(
    reports: Reports, corrections: DataFrame, output_dir: str
) -> Reports:
    """Upsert the operators' latest corrections into a copy of the report rows in `output_dir`."""
    corrected_df = upsert_corrections(reports.rows, corrections)
    return Reports(
        reports.files, write_table(corrected_df, f"{output_dir}/corrected_reports")
    )


def build_current_inventory(
    reports: Reports, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the cleaned rows of the latest accepted report for each date."""
    latest_files = get_latest_file_per_date(file_outcomes(reports, profile))
    return clean_inventory(reports.rows, latest_files, profile)


def preview_restatement(
    reports: Reports, fact: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the per-lot changes that the recounts in `reports` would make to `fact`."""
    recount_files = checkpoint(find_recounts(file_outcomes(reports, profile), fact))
    recounted_df = with_member_keys(
        clean_inventory(reports.rows, recount_files, profile)
    )
    published_df = fact.filter(build_date_filter(recount_files))
    return restatement_diff(published_df, recounted_df.withColumn("pallets", lit(1)))


def export_review(
    reports: Reports,
    review_copies: ReviewCopies,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> None:
    """Write a review copy for each date that has an accepted report."""
    latest_files = get_latest_file_per_date(file_outcomes(reports, profile))
    snapshots = build_fact_snapshots(reports.rows, latest_files, profile)
    review_copies.write(
        checkpoint(snapshots.select(*INVENTORY_SCHEMA.names, "source_row_num"))
    )
