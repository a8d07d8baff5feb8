"""A linear trend forecast of the pallet space that each product will need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    try_multiply,
    unix_date,
    when,
    zeroifnull,
)

from coldcount.analytics.stock import stock_by
from coldcount.operators.calendar import get_snapshot_dates

_EPSILON = 1e-6


def _to_decimal(value: Column) -> Column:
    return value.cast("decimal(18,0)")


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) > _EPSILON, value).otherwise(0)


def stock_trend_forecast(fact: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Fit each product's pallets over all snapshot dates by least squares, treating gaps as 0.

    Zeros add nothing to a product's sums, so missing dates are never generated. The sums are exact
    integers: in doubles, the residual of a large and steady stock would be mostly rounding error.
    """
    day = _to_decimal(unix_date("fecha_corte"))
    pallets = _to_decimal(col("pallets"))
    date_stats = get_snapshot_dates(fact).select(
        struct(
            count("*").alias("n"),
            F.sum(day).alias("x"),
            F.sum(day * day).alias("xx"),
            F.max(day).alias("newest"),
        )
    )
    sums = (
        stock_by(fact, "producto_key")
        .groupBy("producto_key")
        .agg(
            F.sum(pallets).alias("y"),
            F.sum(day * pallets).alias("xy"),
            F.sum(pallets * pallets).alias("yy"),
        )
        .withColumn("calendar", date_stats.scalar())
        .select("*", "calendar.*")
    )
    n, x, y, xx, xy, yy = map(col, ("n", "x", "y", "xx", "xy", "yy"))
    centred = sums.withColumns(
        {"xx": n * xx - x * x, "xy": n * xy - x * y, "yy": n * yy - y * y}
    )

    slope = zeroifnull(try_divide(xy.cast("double"), xx))
    fitted = (y + slope * (n * col("newest") - x)) / n
    scaled_rss = coalesce(
        try_multiply(yy, xx) - try_multiply(xy, xy),
        greatest(yy.cast("double") * xx - F.pow(xy, 2), lit(0)),
    )
    result_cols = {
        "pallets_per_day": slope,
        "fitted_pallets": fitted,
        "forecast_pallets": greatest(fitted + slope * horizon_days, lit(0)),
        "rmse": sqrt(zeroifnull(try_divide(scaled_rss, xx))) / n,
    }
    return centred.withColumns(result_cols).select(
        "producto_key",
        *(_zero_if_negligible(col(name)).alias(name) for name in result_cols),
    )
