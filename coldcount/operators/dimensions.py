"""Build the customer, product, date and location dimensions and join them to the fact table."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    date_format,
    dayofmonth,
    equal_null,
    explode,
    grouping,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    struct,
    weekofyear,
    when,
    year,
)

from coldcount.functions.dates import date_key, year_month
from coldcount.operators.calendar import get_snapshot_dates
from coldcount.operators.cleaning import COORDINATES, with_slot_key
from coldcount.operators.lookups import prepare_join
from coldcount.scratch import checkpoint
from coldcount.session import run_concurrently
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

DESCRIPTION_COLUMNS = ["producto", "presentacion", "tipo_produccion"]
_CHAMBER_FLAGS = ["camara_orden", "es_operativa", "es_estructural"]


class MemberDimension(NamedTuple):
    """A dimension built from the distinct values of a set of fact columns.

    Its key isn't unique: a customer with two spellings or a code with two descriptions has a row
    for each.
    """

    table: str
    key: str
    attributes: list[str]
    order: list[str]

    @property
    def columns(self) -> list[str]:
        """The key column followed by the attribute columns."""
        return [self.key, *self.attributes]

    def members(self, fact: DataFrame) -> DataFrame:
        """Return the distinct dimension members in `fact`."""
        return fact.select(self.columns).distinct()

    def in_order(self, members: DataFrame) -> DataFrame:
        """Sort `members` in storage order."""
        return members.orderBy(*(asc_nulls_last(name) for name in self.order))

    def one_per_key(self, members: DataFrame) -> DataFrame:
        """Deduplicate by key to avoid join fan-out, keeping the smallest row (nulls first)."""
        min_attributes = F.min(struct(*self.attributes)).alias("smallest")
        return (
            members.groupBy(self.key).agg(min_attributes).select(self.key, "smallest.*")
        )


CUSTOMERS = MemberDimension("dim_cliente", "cliente_key", ["cliente"], ["cliente"])
PRODUCTS = MemberDimension(
    "dim_producto",
    "producto_key",
    ["codigo", *DESCRIPTION_COLUMNS],
    ["producto", "codigo"],
)


class Dimensions(NamedTuple):
    """The four dimensions, with each field named after its table."""

    dim_cliente: DataFrame
    dim_producto: DataFrame
    dim_fecha: DataFrame
    dim_ubicacion: DataFrame


_DIMENSION_KEYS = dict(
    zip(
        Dimensions._fields,
        ["cliente_key", "producto_key", "fecha_key", "ubicacion_key"],
    )
)


def build_dim_date(fact: DataFrame) -> DataFrame:
    """Build one row per snapshot date. `semana` is the ISO week, but `anio` is the calendar year."""
    snapshot_date = col("fecha_corte")
    return get_snapshot_dates(fact).select(
        snapshot_date.alias("fecha"),
        date_key(snapshot_date).alias("fecha_key"),
        year(snapshot_date).alias("anio"),
        month(snapshot_date).alias("mes_numero"),
        date_format(snapshot_date, "MMMM").alias("mes"),
        year_month(snapshot_date).alias("anio_mes"),
        date_format(snapshot_date, "'T'Q").alias("trimestre"),
        weekofyear(snapshot_date).alias("semana"),
        dayofmonth(snapshot_date).alias("dia"),
    )


def _explode_range(count_col: str) -> Column:
    upper_bound = col(count_col).cast("long")
    return explode(when(upper_bound >= 1, sequence(lit(1), upper_bound)))


def build_dim_location(
    capacity: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Build one row per pallet slot at `profile.own_site`, including non-operational slots."""
    # A few input rows explode into every slot, so repartition by rack before exploding further.
    num_partitions = capacity.sparkSession.sparkContext.defaultParallelism
    racks = capacity.withColumn("rack", _explode_range("racks")).repartition(
        num_partitions, "camara", "rack"
    )
    return (
        racks.withColumn("nivel", _explode_range("niveles"))
        .withColumn("posicion", _explode_range("posiciones"))
        .withColumn("almacen", lit(profile.own_site))
        .transform(with_slot_key)
        .select("ubicacion_key", "almacen", "camara", *COORDINATES, *_CHAMBER_FLAGS)
    )


def build_dimensions(
    fact: DataFrame, capacity: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> Dimensions:
    """Build all dimensions in storage order from the fact table or `get_members_by_date` output."""

    def build_members(dimension: MemberDimension) -> DataFrame:
        has_dimension_col = "dimension" in fact.columns
        rows = (
            fact.filter(col("dimension") == dimension.table)
            if has_dimension_col
            else fact
        )
        return dimension.in_order(dimension.members(rows))

    dates = build_dim_date(fact).orderBy("fecha")
    return Dimensions(
        build_members(CUSTOMERS),
        build_members(PRODUCTS),
        dates,
        build_dim_location(capacity, profile),
    )


def get_members_by_date(fact: DataFrame) -> DataFrame:
    """Return the distinct customers and products per date in one scan, tagged by `dimension`."""
    grouping_sets = [
        ["fecha_corte", *dimension.columns] for dimension in (CUSTOMERS, PRODUCTS)
    ]
    table_name = when(grouping(CUSTOMERS.key) == 0, CUSTOMERS.table).otherwise(
        PRODUCTS.table
    )
    grouped = fact.groupingSets(
        grouping_sets, "fecha_corte", *CUSTOMERS.columns, *PRODUCTS.columns
    )
    return grouped.agg(table_name.alias("dimension"))


def count_rows_per_key(dimensions: Dimensions) -> DataFrame:
    """Count the rows per key in each dimension."""
    tables = [
        table.select(
            lit(name).alias("dimension"), col(_DIMENSION_KEYS[name]).alias("member_key")
        )
        for name, table in dimensions._asdict().items()
    ]
    keys = reduce(DataFrame.union, tables)
    return keys.groupBy("dimension", "member_key").agg(count("*").alias("member_rows"))


def star_view(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join dimension attributes to the fact table without dropping or duplicating fact rows."""
    date_columns = ["anio_mes", "trimestre", "semana"]
    slot_columns = ["ubicacion_key", "camara", "camara_orden", "es_operativa"]
    dims_by_key = {
        CUSTOMERS.key: CUSTOMERS.one_per_key(dimensions.dim_cliente),
        PRODUCTS.key: PRODUCTS.one_per_key(dimensions.dim_producto),
        "ubicacion_key": dimensions.dim_ubicacion.select(slot_columns),
    }

    def prepare_dim_join(key: str) -> Callable[[DataFrame], DataFrame]:
        return prepare_join(fact, checkpoint(dims_by_key[key]), [key], "left")

    joins = run_concurrently(
        fact.sparkSession, *(partial(prepare_dim_join, key) for key in dims_by_key)
    )
    # Safe to broadcast: at most one row per calendar day, regardless of fact table size.
    dates = broadcast(dimensions.dim_fecha.withColumnRenamed("fecha", "fecha_corte"))
    measures = ["toneladas", "cantidad_cajas", "pallets"]
    id_columns = ["snapshot_row_id", "fecha_corte"]
    view = fact.select(*id_columns, *dims_by_key, *measures).join(
        dates, "fecha_corte", "left"
    )
    for join in joins:
        view = join(view)
    member_columns = [*CUSTOMERS.columns, *PRODUCTS.columns]
    return view.select(
        *id_columns, *date_columns, *member_columns, *slot_columns, *measures
    )


def key_conflicts(fact: DataFrame) -> DataFrame:
    """Find duplicate dimension keys and the `extra_rows` that a join on the key alone would add."""

    def count_variants(dimension: MemberDimension) -> DataFrame:
        variant_count = count("*")
        row_count = F.sum("count")
        return (
            fact.filter(isnotnull(dimension.key))
            .groupBy(dimension.columns)
            .count()
            .groupBy(
                lit(dimension.table).alias("dimension"),
                col(dimension.key).alias("member_key"),
            )
            .agg(
                variant_count.alias("variants"),
                row_count.alias("fact_rows"),
                (row_count - F.max("count")).alias("minority_rows"),
                (row_count * (variant_count - 1)).alias("extra_rows"),
            )
        )

    return (
        count_variants(CUSTOMERS)
        .union(count_variants(PRODUCTS))
        .filter(col("variants") > 1)
    )


def diff_members(
    dimension: MemberDimension,
    stored: DataFrame,
    incoming: DataFrame,
    replaced: DataFrame,
    remaining: DataFrame,
) -> DataFrame:
    """Return every `stored` or `incoming` member with its `change`: ADDED, REMOVED or KEPT.

    Only members that are in a `replaced` snapshot but not in `incoming` can be removed. The
    `remaining` history is scanned only if such members exist, so loading new dates skips it.
    """

    def flag_sources(**sources: DataFrame) -> DataFrame:
        parts = [
            rows.select(*dimension.columns, lit(name).alias("source"))
            for name, rows in sources.items()
        ]
        tagged = reduce(DataFrame.union, parts)
        flags = [bool_or(col("source") == name).alias(name) for name in sources]
        return tagged.groupBy(dimension.columns).agg(*flags)

    members = checkpoint(
        flag_sources(stored=stored, incoming=incoming, replaced=replaced)
    )
    is_removal_candidate = col("replaced") & ~col("incoming")
    kept_or_added = members.filter(~is_removal_candidate).select(
        *dimension.columns,
        when(col("stored"), "KEPT").otherwise("ADDED").alias("change")
    )
    removal_candidates = members.filter(is_removal_candidate & col("stored"))
    if removal_candidates.isEmpty():
        return kept_or_added
    flagged_candidates = flag_sources(
        doubtful=removal_candidates, remaining=remaining
    ).filter("doubtful")
    return kept_or_added.union(
        flagged_candidates.select(
            *dimension.columns, when(col("remaining"), "KEPT").otherwise("REMOVED")
        )
    )


def build_description_history(fact: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of product descriptions, valid over [`valid_from`, `valid_to`).

    Each date uses its most frequent description, so each product's window has one row per date.
    """
    most_frequent = F.min(
        struct(-col("count"), struct(*DESCRIPTION_COLUMNS).alias("description"))
    )
    daily_descriptions = (
        fact.groupBy("producto_key", "fecha_corte", *DESCRIPTION_COLUMNS)
        .count()
        .groupBy("producto_key", "fecha_corte")
        .agg(most_frequent["description"].alias("description"))
    )
    product_window = Window.partitionBy("producto_key").orderBy("fecha_corte")
    return (
        daily_descriptions.withColumn(
            "earlier", lag("description").over(product_window)
        )
        .filter(~equal_null("description", "earlier"))
        .select(
            "producto_key",
            row_number().over(product_window).alias("version"),
            "description.*",
            col("fecha_corte").alias("valid_from"),
            lead("fecha_corte").over(product_window).alias("valid_to"),
        )
    )
