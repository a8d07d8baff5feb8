"""Queries that parse and clean staged reports, from raw cells to fact rows."""

from pyspark.sql import DataFrame, SparkSession

from coldcount.analytics import report_audits
from coldcount.operators import cleaning
from coldcount.operators.snapshots import build_fact_snapshots
from coldcount.operators.validation import filter_accepted, file_outcomes
from coldcount.plans import staging
from coldcount.scratch import new_scratch_path
from coldcount.session import repartition_small_scan
from coldcount.sources.review import ReviewCopies
from coldcount.sources.tables import read_reports, read_rows

_ROW_KEY = ("source_file", "sheet_row")


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's quantity and weight into boxes and tonnes, keeping the raw values."""
    rows = cleaning.with_measures(repartition_small_scan(read_rows(spark, data_dir)))
    return rows.select(*_ROW_KEY, "quantity", "kg", "cantidad_cajas", "toneladas")


def parse_lot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's expiry and manufacture dates in day-first format."""
    rows = cleaning.with_lot_dates(repartition_small_scan(read_rows(spark, data_dir)))
    return rows.select(*_ROW_KEY, *cleaning.LOT_DATES)


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's location into chamber, rack, level, position and slot key."""
    rows = cleaning.with_slot_key(
        cleaning.with_location(repartition_small_scan(read_rows(spark, data_dir)))
    )
    return rows.select(*_ROW_KEY, "camara", *cleaning.COORDINATES, "ubicacion_key")


def classify_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's warehouse, stock state, group (own or external) and location type."""
    location_df = cleaning.with_location(
        cleaning.with_warehouse(repartition_small_scan(read_rows(spark, data_dir)))
    )
    rows = cleaning.with_placement(location_df)
    return rows.select(
        *_ROW_KEY, "almacen", "estado_producto", "almacen_grupo", "tipo_ubicacion"
    )


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the family, production type and pack description of each distinct product text."""
    products = cleaning.classify_product_texts(read_rows(spark, data_dir))
    return products.select(
        "raw_product", "producto", "tipo_produccion", "presentacion", "row_count"
    )


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted reports' rows that have a product code, in the 17 standard columns."""
    reports = read_reports(spark, data_dir)
    return cleaning.clean_inventory(
        reports.rows, filter_accepted(file_outcomes(reports))
    )


def fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows for accepted reports, with dimension keys, lineage and deterministic IDs."""
    reports = read_reports(spark, data_dir)
    return build_fact_snapshots(reports.rows, filter_accepted(file_outcomes(reports)))


def export_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each date's review copy, then read the copies back."""
    review_copies = ReviewCopies(spark, new_scratch_path(spark, "review"))
    staging.export_review(read_reports(spark, data_dir), review_copies)
    return review_copies.read()


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows and kilograms that cleaning drops, nulls or rounds per accepted report."""
    reports = read_reports(spark, data_dir)
    return report_audits.load_reconciliation(reports.rows, file_outcomes(reports))
