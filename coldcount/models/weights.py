"""Impute missing pallet weights and detect outliers from each product's weight per box."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, isnotnull, isnull, when

from coldcount.functions.measures import to_hundredths
from coldcount.operators.lookups import join_lookup
from coldcount.scratch import checkpoint

_PALLET_KEYS = ["snapshot_row_id", "fecha_corte", "producto_key"]
_GRAMS_PER_HUNDREDTH = 10_000


def _filter_weighed_rows(fact: DataFrame) -> DataFrame:
    return fact.filter((col("cantidad_cajas") > 0) & (col("toneladas") > 0))


def impute_pallet_weight(fact: DataFrame) -> DataFrame:
    """Estimate the tonnes of pallets that have boxes but no weight.

    Tonnes per box are a least-squares slope through the origin, fitted per product with the
    product family as a fallback.
    """
    boxes = col("cantidad_cajas").cast("double")
    rate = F.sum(boxes * to_hundredths()) / F.sum(boxes * boxes) / 100
    levels = ["producto_key", "producto"]
    rates = checkpoint(
        _filter_weighed_rows(fact)
        .groupingSets([[level] for level in levels], *levels)
        .agg(rate.alias("rate"))
    )
    unweighed = fact.filter(isnull("toneladas") & (col("cantidad_cajas") > 0))
    for level in levels:
        level_rates = rates.filter(isnotnull(level)).select(
            level, col("rate").alias(f"{level}_rate")
        )
        unweighed = join_lookup(unweighed, level_rates, [level], "left")
    product_rate, family_rate = (col(f"{level}_rate") for level in levels)
    basis = when(product_rate.isNotNull(), "PRODUCT").when(
        family_rate.isNotNull(), "FAMILY"
    )
    return unweighed.select(
        *_PALLET_KEYS,
        "cantidad_cajas",
        basis.otherwise("NONE").alias("basis"),
        (boxes * coalesce(product_rate, family_rate)).alias("estimated_toneladas"),
    )


def pallet_weight_outliers(fact: DataFrame, factor: int = 3) -> DataFrame:
    """Return pallets whose grams per box are over `factor` times above or below the product median.

    The median (the lower one for an even count) is computed from a histogram of whole grams, so
    each window partition holds a product's distinct box weights rather than all of its pallets.
    """
    total_grams = to_hundredths().cast("long") * _GRAMS_PER_HUNDREDTH
    grams_per_box = call_function("div", total_grams, col("cantidad_cajas"))
    pallets = _filter_weighed_rows(fact).select(
        *_PALLET_KEYS, grams_per_box.alias("grams_per_box")
    )

    grams = col("grams_per_box")
    median_grams = col("usual_grams")
    by_product = Window.partitionBy("producto_key")
    reaches_median = F.sum("count").over(by_product.orderBy(grams)) * 2 >= F.sum(
        "count"
    ).over(by_product)
    medians = (
        pallets.groupBy("producto_key", grams)
        .count()
        .withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy("producto_key")
        .agg(F.min(grams).alias("usual_grams"))
    )
    outlier_type = when(grams > median_grams * factor, "HEAVY").when(
        grams * factor < median_grams, "LIGHT"
    )
    return (
        join_lookup(pallets, checkpoint(medians), ["producto_key"])
        .select(*_PALLET_KEYS, grams, median_grams, outlier_type.alias("finding"))
        .filter(isnotnull("finding"))
    )
