"""Jobs that correct or rebuild a warehouse between loads."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from coldcount.analytics.summaries import lot_sketches
from coldcount.functions.dates import year_month
from coldcount.operators import dimensions
from coldcount.operators.calendar import collect_dates, build_date_filter
from coldcount.operators.corrections import recode_bare_chambers
from coldcount.operators.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    Dimensions,
    MemberDimension,
)
from coldcount.operators.lookups import broadcast_if_small
from coldcount.operators.snapshots import build_fact_snapshots, find_recounts
from coldcount.operators.validation import Reports, file_outcomes
from coldcount.schemas import DATE, TEXT, schema
from coldcount.scratch import checkpoint
from coldcount.session import run_concurrently
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources.parquet import read_table, replace_partitions, create_local_df
from coldcount.sources.warehouse import Warehouse

_VERSIONS_SCHEMA = schema(fecha_corte=DATE, version=TEXT)
_MEMBER_LISTS_SCHEMA = schema(
    _VERSIONS_SCHEMA,
    **dict.fromkeys(
        ["dimension", *CUSTOMERS.columns, *PRODUCTS.columns, "anio_mes"], TEXT
    ),
)


def refresh_dimensions(
    warehouse: Warehouse, capacity: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> Dimensions:
    """Rebuild and overwrite all four dimensions from the full fact history."""
    rebuilt_dims = dimensions.build_dimensions(warehouse.read_fact(), capacity, profile)
    return warehouse.write_dimensions(rebuilt_dims)


def _refresh_member_lists(warehouse: Warehouse) -> DataFrame:
    """Refresh the dimension member lists of new or changed dates and return those of all dates.

    Each list records its source snapshot's version, so stale lists are detected regardless of
    which job wrote the date or where an earlier run was interrupted.
    """
    spark = warehouse.spark
    path = warehouse.path("member_lists")
    versions = warehouse.date_versions()
    versions_df = broadcast(create_local_df(spark, versions.items(), _VERSIONS_SCHEMA))

    def read_current_members() -> DataFrame:
        return read_table(spark, path, _MEMBER_LISTS_SCHEMA).join(
            versions_df, _VERSIONS_SCHEMA.names, "left_semi"
        )

    if changed_dates := versions.keys() - collect_dates(read_current_members()):
        month = year_month("fecha_corte").alias("anio_mes")
        new_df = dimensions.get_members_by_date(
            warehouse.read_dates(changed_dates)
        ).join(versions_df, "fecha_corte")
        unchanged_df = read_current_members().filter(
            col("anio_mes").isin({day.isoformat()[:7] for day in changed_dates})
        )
        member_lists = unchanged_df.unionByName(new_df.select("*", month))
        replace_partitions(member_lists.hint("rebalance", "anio_mes"), path, "anio_mes")
    return read_current_members()


def update_dimensions(
    warehouse: Warehouse, capacity: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> Dimensions:
    """Refresh the dimensions incrementally, reading only snapshots written since the last update."""
    rebuilt_dims = dimensions.build_dimensions(
        _refresh_member_lists(warehouse), capacity, profile
    )
    return warehouse.write_dimensions(rebuilt_dims)


def restate_snapshots(
    warehouse: Warehouse, reports: Reports, profile: SiteProfile = DEFAULT_PROFILE
) -> list[date]:
    """Overwrite published snapshots with the recounts in `reports` and return the affected dates.

    No new dates are added. Only the fact table changes, so call `update_dimensions` afterwards.
    """
    recount_files = checkpoint(
        find_recounts(file_outcomes(reports, profile), warehouse.read_fact())
    )
    snapshots = warehouse.replace_snapshots(
        build_fact_snapshots(reports.rows, recount_files, profile), recount_files
    )
    return [snapshot.fecha_corte for snapshot in snapshots]


def recode_chambers(warehouse: Warehouse, capacity: DataFrame) -> DataFrame:
    """Recode pallets with a bare chamber number, rewriting only the affected date partitions.

    Returns the updated rows as stored, each with its `old_camara`. Any interrupted rewrite is
    completed first.
    """
    warehouse.finish_rewrite()
    recoded_df = recode_bare_chambers(warehouse.read_fact(), capacity)
    join_keys = ["fecha_corte", "snapshot_row_id"]
    changes = checkpoint(
        recoded_df.filter(isnotnull("old_camara")).select(*join_keys, "old_camara")
    )
    date_filter = build_date_filter(changes)
    warehouse.rewrite_dates(recoded_df.filter(date_filter).drop("old_camara"))
    return (
        warehouse.read_fact()
        .filter(date_filter)
        .join(broadcast_if_small(changes), join_keys)
    )


def store_lot_sketches(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Overwrite the lot sketches for the dates in `snapshots` and return all stored sketches."""
    sketches = lot_sketches(snapshots)
    path = warehouse.path("lot_sketches")
    num_partitions = warehouse.spark.sparkContext.defaultParallelism
    replace_partitions(
        sketches.repartition(num_partitions, "fecha_corte"), path, "fecha_corte"
    )
    return read_table(warehouse.spark, path, sketches.schema)


def merge_dimensions(
    warehouse: Warehouse, history: DataFrame, incoming_df: DataFrame, dates: list[date]
) -> DataFrame:
    """Merge `incoming_df`, which replaces `dates`, into the customer and product dimensions.

    `history` is the fact table before the replacement. The result matches a full rebuild, usually
    without scanning the history. Returns every member with its `change` type.
    """
    incoming_df = checkpoint(incoming_df.select(*CUSTOMERS.columns, *PRODUCTS.columns))
    is_replaced = col("fecha_corte").isin(dates)

    def merge_dimension(dimension: MemberDimension) -> DataFrame:
        existing_df = warehouse.read_table(dimension.table)
        replaced_df = history.filter(is_replaced)
        remaining_df = history.filter(~is_replaced)
        changes = checkpoint(
            dimensions.diff_members(
                dimension, existing_df, incoming_df, replaced_df, remaining_df
            )
        )
        members = changes.filter(col("change") != "REMOVED").drop("change")
        warehouse.write_table(dimension.table, dimension.in_order(members))
        column_mapping = {
            dimension.key: "member_key",
            dimension.attributes[0]: "member_name",
        }
        labelled_changes = changes.select(lit(dimension.table).alias("dimension"), "*")
        return labelled_changes.withColumnsRenamed(column_mapping)

    products, customers = run_concurrently(
        warehouse.spark,
        partial(merge_dimension, PRODUCTS),
        partial(merge_dimension, CUSTOMERS),
    )
    return products.unionByName(customers, allowMissingColumns=True)
