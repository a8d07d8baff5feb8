"""Snapshot date and calendar helpers.

There is at most one snapshot per calendar day, regardless of pallet volume. These tables are
therefore safe to collect, sort in a single partition and broadcast without a size check.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lag,
    lead,
    row_number,
)


def get_snapshot_dates(fact: DataFrame) -> DataFrame:
    """Return the distinct `fecha_corte` values."""
    return fact.select("fecha_corte").distinct()


def collect_dates(fact: DataFrame) -> list[date]:
    """Collect the distinct `fecha_corte` values to the driver."""
    return [row.fecha_corte for row in get_snapshot_dates(fact).collect()]


def build_date_filter(df: DataFrame) -> Column:
    """Build a filter for the dates in `df`, using literals to enable partition pruning."""
    return col("fecha_corte").isin(collect_dates(df))


def latest_snapshot_date(fact: DataFrame) -> Column:
    """Return the latest snapshot date as a scalar subquery."""
    return fact.select(F.max("fecha_corte")).scalar()


def build_snapshot_calendar(fact: DataFrame) -> DataFrame:
    """Return each snapshot date with its `snapshot_number`, `previous_date` and `next_date`."""
    by_date = Window.orderBy("fecha_corte")
    return get_snapshot_dates(fact).withColumns(
        {
            "snapshot_number": row_number().over(by_date),
            "previous_date": lag("fecha_corte").over(by_date),
            "next_date": lead("fecha_corte").over(by_date),
        }
    )


def with_calendar(df: DataFrame, fact: DataFrame) -> DataFrame:
    """Join `df` to the snapshot calendar of `fact` on `fecha_corte`."""
    return df.join(broadcast(build_snapshot_calendar(fact)), "fecha_corte")


def cross_join_dates(df: DataFrame, fact: DataFrame) -> DataFrame:
    """Repeat each row for every snapshot date, for reports that must include zeros."""
    dates = get_snapshot_dates(fact).select(collect_list("fecha_corte")).scalar()
    return df.withColumn("fecha_corte", explode(dates))
