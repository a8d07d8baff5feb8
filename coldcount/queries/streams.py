"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from coldcount.scratch import new_scratch_path
from coldcount.sources.tables import read_capacity, read_input, stream_input
from coldcount.streaming.ledger_monitor import LedgerMonitor
from coldcount.streaming.stock import LotRegister, StockTotals
from coldcount.streaming.verdicts import StreamingFileValidator
from coldcount.streaming.workbook_load import WorkbookLoad


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load inbox workbooks as they arrive and return the resulting fact table."""
    job = WorkbookLoad(
        spark, new_scratch_path(spark, "stream"), read_capacity(spark, data_dir)
    )
    return job.catch_up(stream_input(spark, data_dir, "inbox_workbooks"))


def stream_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each staged report's validation result as its rows arrive."""
    files = read_input(spark, data_dir, "report_files")
    job = StreamingFileValidator(spark, new_scratch_path(spark, "stream"), files)
    return job.catch_up(stream_input(spark, data_dir, "report_rows"))


def stream_stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stock and lot totals by date, warehouse group and family as facts are published."""
    job = StockTotals(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_input(spark, data_dir, "fact_history"))


def stream_current_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest stock for each lot from snapshots that may arrive out of order."""
    job = LotRegister(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_input(spark, data_dir, "fact_history"))


def stream_ledger_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day counts of loaded, blocked and failed attempts."""
    job = LedgerMonitor(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_input(spark, data_dir, "load_ledger"))
