"""On-site pallet slot utilization. `slots` always refers to the location dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    least,
    row_number,
    struct,
    when,
    zeroifnull,
)

from coldcount.functions.locations import is_own_stock
from coldcount.functions.measures import total
from coldcount.operators.calendar import latest_snapshot_date, cross_join_dates
from coldcount.operators.lookups import broadcast_if_small, lookup
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile


def capacity_totals(capacity: DataFrame) -> DataFrame:
    """Count total and operational slots per chamber, plus a grand total with a null `camara`."""
    racks = col("racks").cast("long")
    levels = col("niveles")
    positions = col("posiciones")
    slot_count = when(
        least(racks, levels, positions) >= 1, racks * levels * positions
    ).otherwise(0)
    counts = {
        "slots": slot_count,
        "operational_slots": when(col("es_operativa") == 1, slot_count).otherwise(0),
    }
    chambers = capacity.withColumns(counts).select("camara", *counts)
    grand_total = chambers.agg(*(total(name).alias(name) for name in counts))
    return chambers.unionByName(grand_total, allowMissingColumns=True)


def _filter_own_slot_stock(fact: DataFrame, profile: SiteProfile) -> DataFrame:
    """Return the date and slot key of on-site stock assigned to a slot.

    Slot keys do not include the site, so external stock can have the key of an on-site slot.
    """
    slotted_stock = fact.filter(is_own_stock(profile) & isnotnull("ubicacion_key"))
    return slotted_stock.select("fecha_corte", "ubicacion_key")


def slot_occupancy(
    fact: DataFrame, slots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count occupied and free slots per chamber and date. A shared slot counts once."""
    slots = checkpoint(slots.select("ubicacion_key", "camara", "es_operativa"))
    chambers = slots.groupBy("camara", "es_operativa").agg(count("*").alias("slots"))
    occupancy = (
        _filter_own_slot_stock(fact, profile)
        .distinct()
        .join(broadcast_if_small(slots), "ubicacion_key")
        .groupBy("fecha_corte", "camara")
        .count()
    )
    occupied_count = zeroifnull("count")
    return (
        cross_join_dates(chambers, fact)
        .join(occupancy, ["fecha_corte", "camara"], "left")
        .withColumns(
            {
                "occupied": occupied_count,
                "free": col("slots") - occupied_count,
                "occupied_share": occupied_count / col("slots"),
            }
        )
        .drop("count")
    )


def free_slot_runs(
    fact: DataFrame, slots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Find contiguous runs of free operational slots in the latest snapshot."""
    current_stock = _filter_own_slot_stock(fact, profile).filter(
        col("fecha_corte") == latest_snapshot_date(fact)
    )
    shelf_keys = ["camara", "rack", "nivel"]
    # Gaps and islands: position minus row number is constant within a run of free slots.
    run_id = col("posicion") - row_number().over(
        Window.partitionBy(shelf_keys).orderBy("posicion")
    )
    return (
        slots.filter(col("es_operativa") == 1)
        .join(
            current_stock.select("ubicacion_key").distinct(),
            "ubicacion_key",
            "left_anti",
        )
        .withColumn("stretch", run_id)
        .groupBy(*shelf_keys, "stretch")
        .agg(
            F.min("posicion").alias("first_posicion"),
            F.max("posicion").alias("last_posicion"),
            count("*").alias("slots"),
        )
        .drop("stretch")
    )


def slot_exceptions(
    fact: DataFrame, slots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per date, slot key and `problem`, with counts of affected pallets and lots."""
    slot_usage = (
        fact.filter(isnotnull("ubicacion_key"))
        .groupBy("fecha_corte", "ubicacion_key", is_own_stock(profile).alias("own"))
        .agg(
            count("*").alias("rows"),
            total("pallets").alias("pallets"),
            count_distinct(struct("producto_key", "lote")).alias("lots"),
        )
    )
    known_slots = lookup(slots.select("ubicacion_key", "es_operativa"))
    is_on_site = col("own")
    slot_exists = isnotnull("es_operativa")
    problems = array(
        when(is_on_site & ~slot_exists, "UNKNOWN_SLOT"),
        when(is_on_site & (col("es_operativa") == 0), "CLOSED_CHAMBER"),
        when(is_on_site & slot_exists & (col("rows") > 1), "SHARED_SLOT"),
        when(~is_on_site & slot_exists, "EXTERNAL_STOCK"),
    )
    return (
        slot_usage.join(known_slots, "ubicacion_key", "left")
        .withColumn("problem", explode(problems))
        .filter(isnotnull("problem"))
        .select("fecha_corte", "ubicacion_key", "problem", "pallets", "lots")
    )
