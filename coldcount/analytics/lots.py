"""Lot tracking across snapshots.

Pallets are pre-aggregated by lot and date, so a window over one lot has at most one row per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    greatest,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from coldcount.analytics.stock import stock_by
from coldcount.functions.measures import stock_measures, total
from coldcount.functions.text import first_match
from coldcount.operators.calendar import with_calendar
from coldcount.operators.lookups import lookup
from coldcount.scratch import checkpoint

# Lot names are not unique across products, so a lot needs a composite key.
LOT_KEYS = ["producto_key", "lote"]
# Band -> maximum days to expiry, inclusive.
_EXPIRY_BANDS = {"EXPIRED": -1, "DAYS_0_30": 30, "DAYS_31_90": 90}
_CHANGE_COLUMNS = {
    "pallets": "pallets_change",
    "cantidad_cajas": "cajas_change",
    "toneladas": "toneladas_change",
}


def has_lot() -> Column:
    """Return whether a fact row has a non-empty lot name."""
    return col("lote") != ""


def _diff_measures(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return new minus old measures by null-safe `keys`, with `in_old` and `in_new` flags."""

    def apply_sign(df: DataFrame, sign: int) -> DataFrame:
        measures = [(col(name) * sign).alias(name) for name in _CHANGE_COLUMNS]
        return df.select(*keys, *measures, lit(sign > 0).alias("is_new"))

    presence_flags = [
        bool_or(~col("is_new")).alias("in_old"),
        bool_or("is_new").alias("in_new"),
    ]
    deltas = (
        apply_sign(old, -1)
        .union(apply_sign(new, 1))
        .groupBy(keys)
        .agg(*stock_measures(), *presence_flags)
    )
    return deltas.withColumnsRenamed(_CHANGE_COLUMNS)


def _change_type(added_label: str, removed_label: str) -> Column:
    return (
        when(~col("in_old"), added_label)
        .when(~col("in_new"), removed_label)
        .otherwise("CHANGED")
    )


def lot_movements(fact: DataFrame) -> DataFrame:
    """Return lots' pallet and box changes since the previous snapshot: ARRIVED, LEFT or CHANGED."""
    lots = with_calendar(stock_by(fact, *LOT_KEYS), fact)
    previous_lots = lots.withColumns(
        {"previous_date": col("fecha_corte"), "fecha_corte": col("next_date")}
    )
    keys = ["fecha_corte", *LOT_KEYS, "previous_date"]
    return (
        _diff_measures(previous_lots, lots, keys)
        .dropna(subset=["fecha_corte", "previous_date"])
        .filter((col("pallets_change") != 0) | (col("cajas_change") != 0))
        .select(
            *keys,
            _change_type("ARRIVED", "LEFT").alias("movement"),
            "pallets_change",
            "cajas_change",
        )
    )


def restatement_diff(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return lots that were ADDED, REMOVED or CHANGED between published and restated snapshots."""
    keys = ["fecha_corte", *LOT_KEYS]
    return (
        _diff_measures(published, restated, keys)
        .filter(greatest(*(col(name) != 0 for name in _CHANGE_COLUMNS.values())))
        .select(
            *keys,
            _change_type("ADDED", "REMOVED").alias("change"),
            *_CHANGE_COLUMNS.values(),
        )
    )


def lot_trace(fact: DataFrame) -> DataFrame:
    """Return each lot's runs of consecutive snapshots in the same warehouse, chamber and state."""
    keys = [*LOT_KEYS, "almacen", "camara", "estado_producto"]
    lot_window = Window.partitionBy(keys).orderBy("fecha_corte")
    return (
        with_calendar(stock_by(fact.filter(has_lot()), *keys), fact)
        .withColumn("stay", col("snapshot_number") - row_number().over(lot_window))
        .groupBy(*keys, "stay")
        .agg(
            F.min("fecha_corte").alias("first_date"),
            F.max("fecha_corte").alias("last_date"),
            count("*").alias("snapshots"),
            F.max("pallets").alias("peak_pallets"),
            bool_or(isnull("next_date")).alias("still_there"),
        )
        .drop("stay")
    )


def expiry_exposure(fact: DataFrame) -> DataFrame:
    """Aggregate stock by customer, product family and expiry band as of each snapshot date."""
    days_to_expiry = datediff("fecha_caducidad", "fecha_corte")
    band_cases = first_match(
        (days_to_expiry <= max_days, name) for name, max_days in _EXPIRY_BANDS.items()
    )
    band = (
        band_cases.when(days_to_expiry.isNull(), "UNKNOWN")
        .otherwise("LATER")
        .alias("band")
    )
    return fact.groupBy("fecha_corte", "cliente_key", "producto", band).agg(
        *stock_measures(), F.min("fecha_caducidad").alias("earliest_expiry")
    )


def expiry_order_breaches(fact: DataFrame) -> DataFrame:
    """Find first-expired, first-out (FEFO) violations.

    A lot is flagged if pallets were picked from it while none were picked from an unexpired,
    earlier-expiring lot of the same customer and product.
    """
    customer_lot_keys = ["cliente_key", *LOT_KEYS]
    lots = (
        fact.dropna(subset=customer_lot_keys)
        .groupBy("fecha_corte", *customer_lot_keys)
        .agg(
            total("pallets").alias("pallets"), F.min("fecha_caducidad").alias("expiry")
        )
    )
    lot_window = Window.partitionBy(customer_lot_keys).orderBy("fecha_corte")
    in_next_snapshot = lead("fecha_corte").over(lot_window) == col("next_date")
    remaining = when(in_next_snapshot, lead("pallets").over(lot_window)).otherwise(0)
    movements = checkpoint(
        with_calendar(lots, fact)
        .select(
            col("next_date").alias("fecha_corte"),
            *customer_lot_keys,
            (col("pallets") - remaining).alias("pallets_drawn"),
            "expiry",
        )
        .dropna()
    )
    is_picked = col("pallets_drawn") > 0
    join_keys = ["fecha_corte", "cliente_key", "producto_key"]
    unpicked_expiry = (
        movements.filter(~is_picked & (col("expiry") >= col("fecha_corte")))
        .groupBy(join_keys)
        .agg(F.min("expiry").alias("earliest_waiting_expiry"))
    )
    joined = movements.filter(is_picked).join(lookup(unpicked_expiry), join_keys)
    return joined.filter(col("earliest_waiting_expiry") < col("expiry"))
