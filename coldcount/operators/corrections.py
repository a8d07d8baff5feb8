"""Apply operators' manual corrections to staged reports and stored history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    nvl2,
    struct,
    substr,
    upper,
)

from coldcount.functions.locations import CHAMBER, IN_SLOT, slot_key
from coldcount.operators.cleaning import COORDINATES
from coldcount.operators.lookups import broadcast_if_small
from coldcount.schemas import RAW_COLUMNS

_ROW_KEY = ["source_file", "sheet_row"]


def upsert_corrections(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each sheet row, overwriting all cells, even with nulls."""
    latest_cells = max_by(struct(*RAW_COLUMNS), "saved_at").alias("cells")
    corrected = (
        corrections.groupBy(_ROW_KEY).agg(latest_cells).select(*_ROW_KEY, "cells.*")
    )
    return rows.join(corrections, _ROW_KEY, "left_anti").unionByName(corrected)


def recode_bare_chambers(fact: DataFrame, capacity: DataFrame) -> DataFrame:
    """Replace unprefixed chamber numbers, such as `04`, with the full name and update the slot.

    All rows are returned. The added `old_camara` column is null for unchanged rows.
    """
    prefix = f"{CHAMBER} "
    chambers = capacity.filter(col("camara").startswith(prefix)).select(
        substr("camara", lit(len(prefix) + 1)).alias("old_camara"),
        col("camara").alias("new_camara"),
    )
    join_condition = col("camara") == col("old_camara")
    joined = fact.join(broadcast_if_small(chambers), join_condition, "left")
    return (
        joined.withColumn("key", slot_key(upper("new_camara"), *map(col, COORDINATES)))
        .withColumns(
            {
                "camara": coalesce("new_camara", "camara"),
                "ubicacion_key": coalesce("key", "ubicacion_key"),
                "tipo_ubicacion": nvl2("key", lit(IN_SLOT), "tipo_ubicacion"),
            }
        )
        .drop("new_camara", "key")
    )
