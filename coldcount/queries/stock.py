"""Stock level queries by product, customer and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldcount.analytics import slots, stock
from coldcount.operators.dimensions import build_dim_location
from coldcount.plans.staging import build_current_inventory
from coldcount.sources.tables import read_capacity, read_history, read_reports


def reports_to_family_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock by date and product family directly from the raw reports."""
    inventory = build_current_inventory(read_reports(spark, data_dir))
    return stock.stock_by(inventory.withColumn("pallets", lit(1)), "producto")


def stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tonnes, boxes and pallets by date and product family."""
    return stock.stock_by(read_history(spark, data_dir), "producto")


def stock_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tonnes, boxes and pallets by date and warehouse (own or external)."""
    return stock.stock_by(read_history(spark, data_dir), "almacen_grupo", "almacen")


def stock_by_chamber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tonnes, boxes and pallets by date, warehouse and chamber name as stored."""
    return stock.stock_by(read_history(spark, data_dir), "almacen", "camara")


def stock_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock by date and product state (available or being repacked)."""
    return stock.stock_by(read_history(spark, data_dir), "estado_producto")


def stock_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by tonnes in stock on each date."""
    return stock.stock_by_customer(read_history(spark, data_dir))


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total stock per date and its change since the previous snapshot."""
    return stock.stock_history(read_history(spark, data_dir))


def production_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organic and conventional stock per date, with their shares of total tonnes."""
    return stock.production_mix(read_history(spark, data_dir))


def stock_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-date stock cube over warehouse group, family, production type and state."""
    return stock.stock_cube(read_history(spark, data_dir))


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly closing, average and peak tonnes per customer and family."""
    return stock.month_end_stock(read_history(spark, data_dir))


def customer_pallet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly pallet-days and tonne-days per customer, used for storage billing."""
    return stock.customer_pallet_days(read_history(spark, data_dir))


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their share of average stock."""
    return stock.product_abc(read_history(spark, data_dir))


def snapshot_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates when a warehouse's stock spikes or drops sharply, e.g. after a filtered export."""
    return stock.volume_anomalies(read_history(spark, data_dir))


def capacity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and operational slots, per chamber and overall."""
    return slots.capacity_totals(read_capacity(spark, data_dir))


def slot_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied and free slots by date and chamber."""
    locations = build_dim_location(read_capacity(spark, data_dir))
    return slots.slot_occupancy(read_history(spark, data_dir), locations)


def free_slot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of contiguous free slots where incoming lots can be stored together."""
    locations = build_dim_location(read_capacity(spark, data_dir))
    return slots.free_slot_runs(read_history(spark, data_dir), locations)


def slot_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock assigned to unknown, closed or shared slots, and external stock in own slots."""
    locations = build_dim_location(read_capacity(spark, data_dir))
    return slots.slot_exceptions(read_history(spark, data_dir), locations)
