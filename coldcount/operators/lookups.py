"""Join strategies for lookup tables whose size is known only after they are materialized."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from coldcount.scratch import checkpoint

BROADCAST_SETTING = "spark.coldcount.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_WORD_BYTES = 8
_MAX_HOT_KEYS = 1000
_SALT_COLUMN = "_salt"


def _value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return word_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            word_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
        return word_bytes + zeroifnull(array_bytes)
    if isinstance(data_type, AtomicType):
        return word_bytes
    raise TypeError(f"Can't measure a column of type {data_type.simpleString()}.")


def _measure_table_bytes(table: DataFrame) -> int:
    return table.select(F.sum(_value_bytes(struct("*"), table.schema))).first()[0] or 0


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table`, which should be cheap to rescan, is within the broadcast limit."""
    return _measure_table_bytes(table) <= get_broadcast_limit(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a join hint based on the measured size of `table`, which should be cheap to rescan.

    Tables within `spark.coldcount.broadcastBytes` are broadcast to avoid shuffling the other side.
    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys.
    """
    return broadcast(table) if fits_broadcast(table) else table.hint("merge")


def lookup(table: DataFrame) -> DataFrame:
    """Materialize `table` and add a join hint based on its measured size.

    Spark overestimates the size of aggregates, causing an unnecessary shuffle of the large side,
    and underestimates exploded rows, risking an oversized broadcast.
    """
    return broadcast_if_small(checkpoint(table))


def prepare_join(
    key_source: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins rows to `table` with an inner, left or semi join.

    The rows should have the same join key values as `key_source`.

    A small table is broadcast. Otherwise, `key_source` is scanned for hot keys, including null,
    that exceed one partition's share of the rows. Those rows are salted by input partition ID, and
    the few matching rows of `table` are replicated for every salt. This needs no session config.
    """
    spark = key_source.sparkSession
    if fits_broadcast(table):
        return lambda rows: rows.join(broadcast(table), list(keys), how)
    num_salts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_HOT_KEYS)
    key_hash = xxhash64(*keys)
    (hot_hashes,) = (
        key_source.select(key_hash.alias("key"))
        .freqItems(["key"], 1 / num_salts)
        .first()
    )
    salt = when(key_hash.isin(hot_hashes), spark_partition_id() % num_salts).otherwise(
        0
    )
    salts = sequence(
        lit(0), when(key_hash.isin(hot_hashes), num_salts - 1).otherwise(0)
    )
    salted = table.withColumn(_SALT_COLUMN, explode(salts)).hint("merge")
    return (
        lambda rows: rows.withColumn(_SALT_COLUMN, salt)
        .join(salted, [*keys, _SALT_COLUMN], how)
        .drop(_SALT_COLUMN)
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` using `prepare_join`. Both should be cheap to rescan."""
    return prepare_join(rows, table, keys, how)(rows)
