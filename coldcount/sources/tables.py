"""Readers for a folder of input tables, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from coldcount import schemas
from coldcount.operators.validation import Reports
from coldcount.sources.filesystem import escape_glob

INPUT_SCHEMAS = {
    "report_files": schemas.REPORT_FILES_SCHEMA,
    "report_rows": schemas.REPORT_ROWS_SCHEMA,
    "corrected_rows": schemas.CORRECTED_ROWS_SCHEMA,
    "inbox_workbooks": schemas.INBOX_SCHEMA,
    "fact_history": schemas.FACT_SCHEMA,
    "load_ledger": schemas.LEDGER_SCHEMA,
    "ledger_archive": schemas.LEDGER_FILES_SCHEMA,
    "chamber_capacity": schemas.CAPACITY_SCHEMA,
    "desktop_snapshots": schemas.DESKTOP_FILES_SCHEMA,
}
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{escape_glob(folder)}/{table}.parquet"
    )


def read_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data rows of the staged reports."""
    return read_input(spark, folder, "report_rows")


def read_reports(spark: SparkSession, folder: str) -> Reports:
    """Read the file metadata and data rows of the staged reports."""
    return Reports(read_input(spark, folder, "report_files"), read_rows(spark, folder))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the previously published snapshots."""
    return read_input(spark, folder, "fact_history")


def read_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chamber capacities of the company's own site."""
    return read_input(spark, folder, "chamber_capacity")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch, so a backlog is processed incrementally."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    # The file stream source rejects a single-file path but accepts a glob matching only that path.
    pattern = f"{escape_glob(folder)}/{{{table}.parquet}}"
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark)).parquet(
        pattern
    )
