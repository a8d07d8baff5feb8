"""Integrity checks for stored snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from coldcount.functions.measures import total
from coldcount.operators.cleaning import with_member_keys, with_slot_key
from coldcount.operators.snapshots import with_row_keys

_DIMENSION_KEYS = ["fecha_key", "cliente_key", "producto_key", "ubicacion_key"]
_COUNT_COLUMNS = ["fact_rows", "wrong_ids", "wrong_keys"]
_FIRST_ROW = 2


def verify_history(fact: DataFrame) -> DataFrame:
    """Count rows, source files, missing row numbers, and mismatched IDs and keys per date.

    IDs and keys are recomputed from the unmodified stored values. A date is `sound` if it has one
    source file and no gaps or mismatches. Row numbers are aggregated into bitmaps, so the check
    takes one scan and shuffles one bit per row.
    """
    stored_columns = {
        "stored_keys": struct(*_DIMENSION_KEYS),
        "stored_id": col("snapshot_row_id"),
    }
    recomputed = with_row_keys(
        with_member_keys(with_slot_key(fact.withColumns(stored_columns)))
    )
    row_num = col("source_row_num")
    bucket = when(row_num >= _FIRST_ROW, bitmap_bucket_number(row_num)).alias("block")
    bucket_stats = recomputed.groupBy("fecha_corte", bucket).agg(
        count("*").alias("fact_rows"),
        count_if(~equal_null("stored_id", "snapshot_row_id")).alias("wrong_ids"),
        count_if(col("stored_keys") != struct(*_DIMENSION_KEYS)).alias("wrong_keys"),
        bitmap_count(bitmap_construct_agg(bitmap_bit_position(row_num))).alias(
            "numbers"
        ),
        F.max(row_num).alias("last"),
        collect_set("source_file").alias("sources"),
    )
    is_first_source = zeroifnull("place") == 0
    has_bucket = isnotnull("block")
    expected_rows = zeroifnull(F.max(when(has_bucket, col("last") - _FIRST_ROW + 1)))
    error_counts = col("missing_rows"), col("wrong_ids"), col("wrong_keys")
    return (
        bucket_stats.select("*", posexplode_outer("sources").alias("place", "source"))
        .groupBy("fecha_corte")
        .agg(
            *(
                total(when(is_first_source, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            count_distinct("source").alias("source_files"),
            (
                expected_rows
                - total(when(is_first_source & has_bucket, col("numbers")))
            ).alias("missing_rows"),
        )
        .select("fecha_corte", "fact_rows", "source_files", *error_counts)
        .withColumn(
            "sound", (col("source_files") == 1) & (greatest(*error_counts) == 0)
        )
    )
