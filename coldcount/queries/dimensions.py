"""Queries that build and audit dimension tables from the fact history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldcount.analytics import aliases
from coldcount.operators import dimensions
from coldcount.operators.attempts import with_ledger_status
from coldcount.operators.calendar import collect_dates
from coldcount.operators.cleaning import extract_dimension_members
from coldcount.operators.dimensions import CUSTOMERS, PRODUCTS, MemberDimension
from coldcount.operators.snapshots import get_latest_file_per_date
from coldcount.operators.validation import Reports, file_outcomes
from coldcount.plans import maintenance
from coldcount.scratch import checkpoint, new_scratch_path
from coldcount.session import run_concurrently
from coldcount.sources.tables import (
    read_capacity,
    read_history,
    read_input,
    read_reports,
)
from coldcount.sources.warehouse import Warehouse


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _store_members(
    warehouse: Warehouse, dimension: MemberDimension, fact: DataFrame
) -> DataFrame:
    return warehouse.write_table(
        dimension.table, dimension.in_order(dimension.members(fact))
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension, including all name variants of each customer."""
    return _store_members(
        _new_warehouse(spark), CUSTOMERS, read_history(spark, data_dir)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension, including all descriptions of each product code."""
    return _store_members(
        _new_warehouse(spark), PRODUCTS, read_history(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension, with calendar attributes for each snapshot date."""
    dates = dimensions.build_dim_date(read_history(spark, data_dir))
    return _new_warehouse(spark).write_table("dim_fecha", dates.orderBy("fecha"))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension, with one row per physical pallet slot."""
    slots = dimensions.build_dim_location(read_capacity(spark, data_dir))
    return _new_warehouse(spark).write_table("dim_ubicacion", slots)


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four dimensions and return the row count per key."""
    fact = read_history(spark, data_dir)
    dims = dimensions.build_dimensions(fact, read_capacity(spark, data_dir))
    return dimensions.count_rows_per_key(_new_warehouse(spark).write_dimensions(dims))


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending reports into the customer and product dimensions and return the changes."""
    warehouse = _new_warehouse(spark)
    history = read_history(spark, data_dir)
    run_concurrently(
        spark,
        partial(_store_members, warehouse, CUSTOMERS, history),
        partial(_store_members, warehouse, PRODUCTS, history),
    )
    files, rows = read_reports(spark, data_dir)
    pending_files = with_ledger_status(
        files, read_input(spark, data_dir, "load_ledger")
    ).filter("pending")
    latest_files = checkpoint(
        get_latest_file_per_date(file_outcomes(Reports(pending_files, rows)))
    )
    incoming_df = extract_dimension_members(rows, latest_files)
    return maintenance.merge_dimensions(
        warehouse, history, incoming_df, collect_dates(latest_files)
    )


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each product's description."""
    versions = dimensions.build_description_history(read_history(spark, data_dir))
    return _new_warehouse(spark).write_table("dim_producto_historia", versions)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pallet to its date, customer, product and location dimensions."""
    fact = read_history(spark, data_dir)
    dims = dimensions.build_dimensions(fact, read_capacity(spark, data_dir))
    return dimensions.star_view(fact, dims)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and product dimension keys, which would cause join fan-out."""
    return dimensions.key_conflicts(read_history(spark, data_dir))


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product codes that refer to the same product."""
    return aliases.product_alias_groups(read_history(spark, data_dir))


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer keys that differ only by accents, punctuation or typos."""
    return aliases.customer_name_clusters(read_history(spark, data_dir))
