"""Row numbers and running totals that avoid shuffling a whole group into one partition.

Ordered rows are split into consecutive blocks that are summed independently. The window that
computes each block's starting offset only processes one total per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, zeroifnull

from coldcount.scratch import checkpoint

_BLOCK_COLUMN = "_block"


def _accumulate(
    rows_with_block: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    keys = [*group_columns, _BLOCK_COLUMN]
    offset_columns = {name: f"_{name}_start" for name in amounts}
    rows = rows_with_block.withColumns(dict(amounts))
    offset_window = (
        Window.partitionBy(*group_columns)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*keys)
        .agg(*(F.sum(name).alias(offset) for name, offset in offset_columns.items()))
        .withColumns(
            {
                offset: zeroifnull(F.sum(offset).over(offset_window))
                for offset in offset_columns.values()
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.withColumns({name: F.sum(name).over(running_window) for name in amounts})
        .join(offsets, keys)
        .withColumns(
            {name: col(name) + col(offset) for name, offset in offset_columns.items()}
        )
        .drop(_BLOCK_COLUMN, *offset_columns.values())
    )


def number_rows(
    rows: DataFrame,
    name: str,
    group_columns: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add a 1-based row number column `name`, sorted by `order` within each non-null group.

    `block` must be non-decreasing along `order`. Rows in the same block go to the same partition.
    """
    return _accumulate(
        rows.withColumn(_BLOCK_COLUMN, block), group_columns, order, {name: lit(1)}
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total of each non-null amount. `order` must have no ties.

    Blocks come from range partitioning, so they are balanced for any distribution of values. They
    are checkpointed because resampling could produce different partition boundaries.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    return _accumulate(checkpoint(partitioned), [], order, amounts)
