"""Transformations from raw cells to typed inventory columns and their keys.

Steps only add columns, including intermediate ones; column pruning drops any that the caller
doesn't select. A step is a list of projections, each building on the previous ones, so shared
subexpressions are evaluated once per row. Steps are cached because building their expressions
takes many JVM calls.
"""

from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, upper

from coldcount.functions import locations, numbers, products
from coldcount.functions.dates import parse_day_first_date
from coldcount.functions.text import strip
from coldcount.operators.lookups import join_lookup
from coldcount.schemas import INVENTORY_SCHEMA
from coldcount.scratch import checkpoint
from coldcount.session import repartition_small_scan
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

COORDINATES = ["rack", "nivel", "posicion"]
LOT_DATES = {"fecha_caducidad": "raw_expiry", "fecha_fabricacion": "raw_made"}
_IDENTIFIERS = {"cliente": "raw_company", "codigo": "raw_code", "lote": "raw_lot"}

_Step = list[dict[str, Column]]


def _add(rows: DataFrame, *steps: _Step) -> DataFrame:
    for projections in zip_longest(*steps, fillvalue={}):
        rows = rows.withColumns(
            {name: expr for columns in projections for name, expr in columns.items()}
        )
    return rows


@cache
def _identifiers_step(*names: str) -> _Step:
    return [{name: strip(col(_IDENTIFIERS[name])) for name in names}]


@cache
def _measures_step() -> _Step:
    return [
        {
            "quantity": numbers.parse_quantity(col("raw_qty")),
            "kg": numbers.parse_kilograms(col("raw_kg")),
        },
        {
            "cantidad_cajas": numbers.to_exact_long(col("quantity")),
            "toneladas": numbers.kg_to_tonnes(col("kg")),
        },
    ]


@cache
def _lot_dates_step(profile: SiteProfile) -> _Step:
    formats = profile.extra_date_formats
    return [
        {
            name: parse_day_first_date(col(raw_col), formats)
            for name, raw_col in LOT_DATES.items()
        }
    ]


@cache
def _location_step(profile: SiteProfile) -> _Step:
    raw_location = col("raw_location")
    return [
        {
            "camara": locations.extract_chamber(raw_location),
            **dict(zip(COORDINATES, locations.parse_coordinates(raw_location))),
        },
        {
            "camara": locations.normalize_chamber(col("camara"), profile),
            **{name: numbers.to_exact_long(col(name)) for name in COORDINATES},
        },
    ]


@cache
def _warehouse(profile: SiteProfile) -> _Step:
    raw_warehouse = col("raw_warehouse")
    warehouse_upper = col("warehouse_capitals")
    return [
        {"warehouse_capitals": upper(raw_warehouse)},
        {
            "almacen": coalesce(
                locations.match_site(warehouse_upper, profile), strip(raw_warehouse)
            ),
            "estado_producto": locations.stock_state(warehouse_upper, profile),
        },
    ]


@cache
def _product_step(profile: SiteProfile) -> _Step:
    text = strip(col("raw_product"))
    product_upper = col("product_capitals")
    family = col("producto")
    return [
        {"product_text": text, "product_capitals": upper(text)},
        {
            "producto": products.product_family(product_upper, profile),
            "tipo_produccion": products.production_type(product_upper),
        },
        {
            "presentacion": products.pack_description(
                col("product_text"), product_upper, family
            )
        },
    ]


@cache
def _slot_key_step() -> _Step:
    key = locations.slot_key(*map(col, ["chamber_capitals", *COORDINATES]))
    return [{"chamber_capitals": upper("camara")}, {"ubicacion_key": key}]


@cache
def _placement_step(profile: SiteProfile) -> _Step:
    group = locations.warehouse_group(col("almacen"), profile)
    location_type = locations.location_kind(
        col("ubicacion_key"), col("chamber_capitals"), group
    )
    return [
        *_slot_key_step(),
        {"almacen_grupo": group, "tipo_ubicacion": location_type},
    ]


def with_measures(rows: DataFrame) -> DataFrame:
    """Add the parsed `quantity` and `kg`, and the derived `cantidad_cajas` and `toneladas`."""
    return _add(rows, _measures_step())


def with_lot_dates(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `fecha_caducidad` and `fecha_fabricacion`."""
    return _add(rows, _lot_dates_step(profile))


def with_location(rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add `camara`, `rack`, `nivel` and `posicion`."""
    return _add(rows, _location_step(profile))


def with_warehouse(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `almacen` and `estado_producto`."""
    return _add(rows, _warehouse(profile))


def with_product(rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add `producto`, `tipo_produccion` and `presentacion`."""
    return _add(rows, _product_step(profile))


def with_clean_columns(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add every inventory column that is derived from the row's raw cells."""
    profile_steps = [
        step(profile)
        for step in (_lot_dates_step, _location_step, _warehouse, _product_step)
    ]
    return _add(
        rows, _identifiers_step(*_IDENTIFIERS), _measures_step(), *profile_steps
    )


def with_slot_key(rows: DataFrame) -> DataFrame:
    """Add `ubicacion_key` to rows that have a chamber and coordinates."""
    return _add(rows, _slot_key_step())


def with_placement(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Add `ubicacion_key`, `almacen_grupo` and `tipo_ubicacion` to rows with clean locations."""
    return _add(rows, _placement_step(profile))


def with_member_keys(inventory: DataFrame) -> DataFrame:
    """Add the customer and product dimension keys: the uppercased name and code."""
    return inventory.withColumns(
        {"cliente_key": upper("cliente"), "producto_key": upper("codigo")}
    )


def classify_product_texts(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Classify each distinct product text once and return it with its `row_count`."""
    return with_product(
        rows.groupBy("raw_product").agg(count("*").alias("row_count")), profile
    )


def select_coded_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Inner join the rows that have a product code to `files`, which should be materialized."""
    return join_lookup(
        rows.filter(products.has_code(col("raw_code"))), files, ["source_file"]
    )


def extract_dimension_members(
    rows: DataFrame, files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract the customers and products in `files`, deduplicating raw values before cleaning."""
    coded_rows = select_coded_rows(rows, checkpoint(files.select("source_file")))
    raw_members = coded_rows.select("raw_company", "raw_code", "raw_product").distinct()
    return with_member_keys(
        _add(
            raw_members, _identifiers_step("cliente", "codigo"), _product_step(profile)
        )
    )


def clean_inventory(
    rows: DataFrame, files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the cleaned inventory for `files`, which maps `source_file` to `fecha_corte`."""
    dated_rows = select_coded_rows(
        repartition_small_scan(rows),
        checkpoint(files.select("source_file", "fecha_corte")),
    )
    return with_clean_columns(dated_rows, profile).select(
        "source_file", "sheet_row", *INVENTORY_SCHEMA.names
    )
