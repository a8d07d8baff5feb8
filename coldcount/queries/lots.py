"""Queries on lot movements, traceability, ageing and expiry."""

from pyspark.sql import DataFrame, SparkSession

from coldcount.analytics import lots, summaries
from coldcount.plans import maintenance
from coldcount.plans.staging import preview_restatement
from coldcount.scratch import new_scratch_path
from coldcount.sources.tables import read_history, read_reports
from coldcount.sources.warehouse import Warehouse


def lot_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute receipts, dispatches and adjustments per lot between consecutive snapshots."""
    return lots.lot_movements(read_history(spark, data_dir))


def lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each lot's storage locations, stock states and dwell times."""
    return lots.lot_trace(read_history(spark, data_dir))


def expiry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expired and near-expiry stock by customer and date."""
    return lots.expiry_exposure(read_history(spark, data_dir))


def expiry_order_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dispatches that violated first-expired-first-out (FEFO) order."""
    return lots.expiry_order_breaches(read_history(spark, data_dir))


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-lot changes that staged recounts would make to published snapshots."""
    return preview_restatement(
        read_reports(spark, data_dir), read_history(spark, data_dir)
    )


def approx_distinct_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-date lot sketches and use them to estimate distinct lots by month and family."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    sketches = maintenance.store_lot_sketches(warehouse, read_history(spark, data_dir))
    return summaries.distinct_lots(sketches)


def approx_stock_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate stock age quantiles by product family and date."""
    return summaries.stock_age_quantiles(read_history(spark, data_dir))


def cycle_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of racked pallets per date and family for cycle counting."""
    return summaries.cycle_count_sample(read_history(spark, data_dir))
