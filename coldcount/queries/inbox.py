"""Queries that discover, ingest and validate the workbooks in `inbox_workbooks`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from coldcount.operators.validation import OUTCOME_COLUMNS, file_outcomes
from coldcount.sources import workbooks
from coldcount.sources.tables import read_input


def _discover_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.discover_workbooks(read_input(spark, data_dir, "inbox_workbooks"))


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inbox workbooks with their size and load order."""
    return workbooks.assign_load_order(_discover_workbooks(spark, data_dir))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all readable workbooks as strings, with source file and sheet row."""
    return workbooks.read_workbook_rows(_discover_workbooks(spark, data_dir))


def workbook_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning each workbook's readability, header, row count and outcome."""
    return file_outcomes(
        workbooks.stage_workbook_reports(_discover_workbooks(spark, data_dir))
    ).select(
        "source_file",
        isnull("read_error").alias("readable"),
        "header",
        col("rows_seen").alias("data_rows"),
        *OUTCOME_COLUMNS,
    )
