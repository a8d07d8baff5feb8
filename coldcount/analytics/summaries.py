"""Sketches, quantiles and samples of the stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from coldcount.analytics.lots import LOT_KEYS, has_lot
from coldcount.functions.dates import year_month
from coldcount.functions.locations import IN_SLOT, is_own_stock
from coldcount.functions.measures import total
from coldcount.operators.lookups import lookup
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

# 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14
_STRATUM_COLUMNS = ["fecha_corte", "producto"]
_ROWS_PER_ID_RANGE = 1_000_000


def lot_sketches(fact: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of lots per date and product family, with exact `pallet_rows`.

    Dates without lots get empty sketches so they can still overwrite previously stored ones.
    """
    sketch = hll_sketch_agg(when(has_lot(), xxhash64(*LOT_KEYS)), _SKETCH_BITS).alias(
        "sketch"
    )
    return fact.groupBy(_STRATUM_COLUMNS).agg(
        count_if(has_lot()).alias("pallet_rows"), sketch
    )


def distinct_lots(sketches: DataFrame) -> DataFrame:
    """Estimate distinct lots per month and product family from `lot_sketches`.

    Includes subtotals and a grand total; null marks a rolled-up column.
    """
    aggregations = [
        total("pallet_rows").alias("pallet_rows"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    keys = ["anio_mes", "producto"]
    non_empty = sketches.filter(col("pallet_rows") > 0)
    monthly = (
        non_empty.withColumn("anio_mes", year_month("fecha_corte"))
        .groupBy(keys)
        .agg(*aggregations)
    )
    subtotals = monthly.groupingSets([keys, ["anio_mes"], ["producto"]], *keys).agg(
        *aggregations
    )
    # Add the grand total separately because a cube would omit it when there are no lots.
    totals = subtotals.unionByName(monthly.agg(*aggregations), allowMissingColumns=True)
    return totals.select(
        *keys, "pallet_rows", hll_sketch_estimate("sketch").alias("lots")
    )


def stock_age_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute quantiles of days since manufacture per date and product family.

    Ages are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    histogram = (
        fact.withColumn("age", datediff("fecha_corte", "fecha_fabricacion"))
        .filter(col("age") >= 0)
        .groupBy(*_STRATUM_COLUMNS, "age")
        .count()
    )
    stratum_window = Window.partitionBy(_STRATUM_COLUMNS)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("count").over(stratum_window.orderBy("age")),
            "n": F.sum("count").over(stratum_window),
        }
    )
    quantiles = [
        F.min(when(col("up_to") * 100 >= col("n") * p, col("age"))).alias(f"age_p{p}")
        for p in percentiles
    ]
    return cumulative_counts.groupBy(_STRATUM_COLUMNS).agg(
        F.sum("count").alias("aged_pallets"), F.max("age").alias("max_age"), *quantiles
    )


def cycle_count_sample(
    fact: DataFrame, sampling_interval: int = 20, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Sample 1 in `sampling_interval` racked on-site pallets, stratified by date and family.

    Selects the smallest row IDs, which are hashes, so the sample is pseudorandom and reproducible.
    Counts per ID prefix determine which ID ranges contribute to the sample. Only those ranges are
    shuffled, and each is ranked independently.
    """
    ranges_needed = fact.count() // _ROWS_PER_ID_RANGE
    id_prefix = substring("snapshot_row_id", 1, len(f"{ranges_needed:x}"))
    eligible = fact.filter(is_own_stock(profile) & (col("tipo_ubicacion") == IN_SLOT))
    eligible = eligible.withColumn("id_range", id_prefix)

    keys = [*_STRATUM_COLUMNS, "id_range"]
    stratum_window = Window.partitionBy(_STRATUM_COLUMNS)
    preceding_window = stratum_window.orderBy("id_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    population = F.sum("count").over(stratum_window)
    sample_size = ceil(population / sampling_interval)
    quotas = (
        eligible.groupBy(keys)
        .count()
        .select(
            *keys,
            (sample_size - zeroifnull(F.sum("count").over(preceding_window))).alias(
                "quota"
            ),
            (population / sample_size).alias("sample_weight"),
        )
        .filter(col("quota") > 0)
    )
    row_num = row_number().over(Window.partitionBy(keys).orderBy("snapshot_row_id"))
    return (
        eligible.join(lookup(quotas), keys)
        .withColumn("place", row_num)
        .filter(col("place") <= col("quota"))
        .select(
            "snapshot_row_id",
            *_STRATUM_COLUMNS,
            "ubicacion_key",
            *LOT_KEYS,
            "cantidad_cajas",
            "sample_weight",
        )
    )
