"""Read and write Snappy-compressed Parquet tables."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldcount.session import with_setting
from coldcount.sources import filesystem

_SORTED_SPLIT_BYTES = 32 * 1024 * 1024
# Tasks read whole row groups, so tables read under `limit_split_size` need small row groups.
SMALL_ROW_GROUPS = {"parquet.block.size": str(_SORTED_SPLIT_BYTES // 4)}


def limit_split_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the input split size. Sorting a split for a partitioned write takes over 10x its stored size."""
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    max_bytes = str(min(current_max_bytes, _SORTED_SPLIT_BYTES))
    return with_setting(spark, "spark.sql.files.maxPartitionBytes", max_bytes)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path` in schema column order, or return an empty DataFrame if missing."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(filesystem.escape_glob(path))
        .select(schema.names)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    df.write.mode("overwrite").parquet(path, compression="snappy")
    return read_table(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

    Nothing is replaced until every task has finished, so the write is safe against executor loss.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path, compression="snappy")
