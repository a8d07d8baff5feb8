"""Stock level analytics. Stock is semi-additive: levels are not additive across dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    get,
    lag,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from coldcount.functions.dates import year_month
from coldcount.functions.measures import (
    to_hundredths,
    stock_measures,
    total,
    total_tonnes,
)
from coldcount.functions.text import first_match
from coldcount.operators.calendar import (
    cross_join_dates,
    build_snapshot_calendar,
    get_snapshot_dates,
)
from coldcount.operators.lookups import join_lookup
from coldcount.operators.numbering import with_running_totals
from coldcount.scratch import checkpoint

CUBE_COLUMNS = ("almacen_grupo", "producto", "tipo_produccion", "estado_producto")
# Class -> exclusive upper bound on the cumulative stock percentage of higher-ranked products.
_ABC_LIMITS = {"A": 80, "B": 95}
_BASELINE_SNAPSHOTS = 7


def stock_by(fact: DataFrame, *columns: str) -> DataFrame:
    """Aggregate tonnes, boxes and pallets by date and `columns`."""
    return fact.groupBy("fecha_corte", *columns).agg(*stock_measures())


def stock_history(fact: DataFrame) -> DataFrame:
    """Return total stock per date and its change since the previous snapshot."""
    date_window = Window.orderBy("fecha_corte")
    measures = {
        "toneladas_change": to_hundredths(),
        "cajas_change": col("cantidad_cajas"),
        "pallets_change": col("pallets"),
    }
    changes = {
        name: measure - lag(measure).over(date_window)
        for name, measure in measures.items()
    }
    return (
        stock_by(fact)
        .withColumns({"previous_date": lag("fecha_corte").over(date_window), **changes})
        .withColumn("toneladas_change", col("toneladas_change") / 100)
    )


def production_mix(fact: DataFrame) -> DataFrame:
    """Return organic and conventional stock per date, with each type's share of total tonnes."""
    date_total = F.sum(to_hundredths()).over(Window.partitionBy("fecha_corte"))
    share = try_divide(to_hundredths(), date_total)
    return stock_by(fact, "tipo_produccion").withColumn("toneladas_share", share)


def stock_by_customer(fact: DataFrame) -> DataFrame:
    """Return stock per customer and date, with product count, tonnage share and rank.

    Ranks are computed over distinct tonnages rather than customers. A date totalling h hundredths
    of a tonne has at most sqrt(2h) + 1 distinct tonnages, so window partitions stay small.
    """
    product_count = count_distinct("producto_key").alias("products")
    per_customer = fact.groupBy("fecha_corte", "cliente_key")
    customer_stock = checkpoint(per_customer.agg(*stock_measures(), product_count))
    date_window = Window.partitionBy("fecha_corte")
    preceding_window = date_window.orderBy(desc("toneladas")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    date_total = F.sum(to_hundredths() * col("count")).over(date_window)
    join_keys = ["fecha_corte", "toneladas"]
    metrics = {
        "toneladas_share": try_divide(to_hundredths(), date_total),
        "toneladas_rank": zeroifnull(F.sum("count").over(preceding_window)) + 1,
    }
    ranks = customer_stock.groupBy(join_keys).count().withColumns(metrics)
    return join_lookup(customer_stock, checkpoint(ranks), join_keys).select(
        *customer_stock.columns, *metrics
    )


def stock_cube(fact: DataFrame) -> DataFrame:
    """Compute all subtotals of `CUBE_COLUMNS` per date; null marks a rolled-up column.

    A built-in cube with a distinct count would shuffle each customer's stock sixteen times.
    Repartitioning by date and customer lets the grouping sets be expanded and aggregated locally.
    """
    # An explicit partition count stops AQE from coalescing partitions before the explode.
    num_partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouping_masks = explode(sequence(lit(0), lit(2 ** len(CUBE_COLUMNS) - 1)))
    masked_columns = {
        name: when(bit_get("subset", lit(bit)) == 1, col(name))
        for bit, name in enumerate(CUBE_COLUMNS)
    }
    return (
        stock_by(fact, *CUBE_COLUMNS, "cliente_key")
        .repartition(num_partitions, "fecha_corte", "cliente_key")
        .withColumn("subset", grouping_masks)
        .withColumns(masked_columns)
        .transform(stock_by, *CUBE_COLUMNS, "cliente_key")
        .groupBy("fecha_corte", *CUBE_COLUMNS)
        .agg(*stock_measures(), count("cliente_key").alias("customers"))
    )


def month_end_stock(fact: DataFrame) -> DataFrame:
    """Return closing, average and peak tonnes per month, customer and product family.

    Stock missing from a snapshot counts as 0.
    """
    month = year_month("fecha_corte").alias("anio_mes")
    months = (
        get_snapshot_dates(fact)
        .groupBy(month)
        .agg(F.max("fecha_corte").alias("closing_date"), count("*").alias("snapshots"))
    )
    closing_tonnes = when(col("fecha_corte") == col("closing_date"), col("toneladas"))
    return (
        stock_by(fact, "cliente_key", "producto")
        .select("*", month)
        .join(broadcast(months), "anio_mes")
        .groupBy("anio_mes", "cliente_key", "producto", "closing_date")
        .agg(
            total(closing_tonnes).alias("closing_toneladas"),
            (total_tonnes() / F.max("snapshots")).alias("average_toneladas"),
            F.max("toneladas").alias("peak_toneladas"),
        )
    )


def customer_pallet_days(fact: DataFrame) -> DataFrame:
    """Compute monthly pallet-days and tonne-days, carrying each snapshot forward to the next.

    Each snapshot is weighted by the days it covers in each month to avoid exploding stock by day.
    """
    last_day = coalesce(date_sub("next_date", 1), "fecha_corte")
    coverage = (
        build_snapshot_calendar(fact)
        .withColumn("day", explode(sequence("fecha_corte", last_day)))
        .groupBy("fecha_corte", year_month("day").alias("anio_mes"))
        .agg(count("*").alias("days"))
    )
    days = col("days")
    return (
        stock_by(fact, "cliente_key", "almacen_grupo")
        .join(broadcast(coverage), "fecha_corte")
        .groupBy("anio_mes", "cliente_key", "almacen_grupo")
        .agg(
            F.sum(days).alias("days_with_stock"),
            F.sum(days * col("pallets")).alias("pallet_days"),
            (F.sum(days * to_hundredths()) / 100).alias("tonne_days"),
        )
    )


def product_abc(fact: DataFrame) -> DataFrame:
    """Rank products by average tonnes and assign ABC classes by cumulative share."""
    exact_weight = total(to_hundredths()).cast("decimal(24,0)").alias("weight")
    products = checkpoint(fact.groupBy("producto_key").agg(exact_weight))
    ranked = with_running_totals(
        products,
        [desc("weight"), "producto_key"],
        {"stock_rank": lit(1), "cumulative": col("weight")},
    ).withColumns(
        {
            "whole": products.select(F.sum("weight")).scalar(),
            "snapshots": fact.select(count_distinct("fecha_corte")).scalar(),
        }
    )
    weight = col("weight")
    cumulative_weight = col("cumulative")
    total_weight = col("whole")
    prior_weight = cumulative_weight - weight
    abc_class = first_match(
        (prior_weight * 100 < total_weight * limit, name)
        for name, limit in _ABC_LIMITS.items()
    )
    return ranked.select(
        "producto_key",
        (weight.cast("double") / 100 / col("snapshots")).alias("average_toneladas"),
        "stock_rank",
        try_divide(cumulative_weight.cast("double"), total_weight).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def volume_anomalies(fact: DataFrame) -> DataFrame:
    """Compare each warehouse's pallet count with its median over the seven preceding snapshots."""
    pallet_totals = fact.groupBy("fecha_corte", "almacen").agg(
        total("pallets").alias("pallets")
    )
    series = pallet_totals.groupBy("almacen").agg(
        map_from_entries(collect_list(struct("fecha_corte", "pallets"))).alias(
            "by_date"
        )
    )
    baseline_window = (
        Window.partitionBy("almacen")
        .orderBy("fecha_corte")
        .rowsBetween(-_BASELINE_SNAPSHOTS, -1)
    )
    pallets = col("pallets")
    baseline_pallets = col("usual_pallets")
    median = get(sort_array("baseline"), _BASELINE_SNAPSHOTS // 2)
    finding = (
        when(baseline_pallets.isNull(), "NO_BASELINE")
        .when(pallets * 2 < baseline_pallets, "LOW")
        .when(pallets > baseline_pallets * 2, "HIGH")
        .otherwise("NORMAL")
    )
    return (
        cross_join_dates(series, fact)
        .withColumn("pallets", zeroifnull(try_element_at("by_date", "fecha_corte")))
        .withColumn("baseline", collect_list(pallets).over(baseline_window))
        .withColumn(
            "usual_pallets", when(size("baseline") == _BASELINE_SNAPSHOTS, median)
        )
        .select(
            "fecha_corte",
            "almacen",
            pallets,
            baseline_pallets,
            finding.alias("finding"),
        )
    )
