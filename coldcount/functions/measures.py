"""Stock aggregations. Each snapshot is a full count, so measures are only additive within a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0))


def to_hundredths(tonnes_col: str = "toneladas") -> Column:
    """Convert tonnes to a whole number of hundredths.

    Integer-valued doubles sum exactly below 2^53, so totals don't depend on partitioning and the
    aggregation uses primitives instead of decimals.
    """
    return rint(col(tonnes_col) * 100)


def total_tonnes(tonnes_col: str = "toneladas") -> Column:
    """Return the exact sum of tonnes with two decimal places."""
    return total(to_hundredths(tonnes_col)) / 100


def stock_measures() -> list[Column]:
    """Return sums of tonnes, boxes and pallets, which can also re-aggregate their own output."""
    return [
        total_tonnes().alias("toneladas"),
        total("cantidad_cajas").alias("cantidad_cajas"),
        total("pallets").alias("pallets"),
    ]
