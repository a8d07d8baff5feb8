"""Range-partition documents on a hashed key into shards of nearly equal byte size.

A document's key is its text hash followed by its id hash, so shards are well mixed while identical
texts stay adjacent. Quantiles of a size-weighted sample of keys define many more ranges than
shards. Exact range sizes are then computed, oversized ranges are resampled and split, and
consecutive ranges are combined into shards. No task ever handles more than one range.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from coldcount.operators.lookups import broadcast_if_small
from coldcount.scratch import working_folder
from coldcount.sources.parquet import write_table

_HASH_DIGITS = 16
_SAMPLES_PER_RANGE = 16
_MAX_SKEW_FACTOR = 2
_GROUPS_PER_SHARD = 16
_AFTER_ALL_IDS = "G"


def _record_size() -> Column:
    return zeroifnull(octet_length("text")).cast("long") + 1


def _sort_key() -> Column:
    hashes = (xxhash64(coalesce("text", lit(""))), xxhash64("doc_id"))
    return concat(*(lpad(F.hex(value), _HASH_DIGITS, "0") for value in hashes))


def _range_index(key: Column, splitters: Iterable[str]) -> Column:
    """Return the key's range index: the number of splitters less than or equal to it."""
    boundaries = np.array(sorted(splitters), f"S{2 * _HASH_DIGITS}")

    @arrow_udf("long")
    def find_range(keys: pa.Array) -> pa.Array:
        key_bytes = keys.to_numpy(zero_copy_only=False).astype(boundaries.dtype)
        return pa.array(np.searchsorted(boundaries, key_bytes, "right"))

    return find_range(key)


def _sample_splitters(records: DataFrame, range_bytes: float, seed: int) -> set[str]:
    """Sample keys that split each range into subranges of about `range_bytes`.

    Records are sampled with probability proportional to size, giving a fixed expected number of
    keys per subrange. Sampling is hash-based, so it is deterministic across task retries.
    """
    bytes_per_sample = range_bytes / _SAMPLES_PER_RANGE
    uniform = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2**53
    grouped = records.filter(uniform * bytes_per_sample < col("size")).groupBy(
        "range", "key"
    )
    sample = sorted(
        grouped.agg(F.sum(greatest("size", lit(bytes_per_sample)))).collect()
    )
    splitters = set()
    for _, range_rows in itertools.groupby(sample, key=lambda row: row["range"]):
        _, keys, weights = zip(*range_rows)
        quantile = (np.cumsum(weights) - np.divide(weights, 2)) // range_bytes
        splitters.update(keys[i] for i in np.flatnonzero(np.diff(quantile, prepend=0)))
    return splitters


def _text_hash_prefix(key: str) -> str:
    return key[:_HASH_DIGITS]


def _balance_ranges(
    records: DataFrame, range_bytes: float, group_bytes: float
) -> tuple[set[str], list[Row]]:
    """Split ranges until none is oversized, and return the splitters and per-range totals.

    Ranges are split between distinct texts. Duplicates of one text are split across ranges only
    if their total size exceeds `group_bytes`.
    """

    def is_oversized(r: Row) -> bool:
        is_single_text = _text_hash_prefix(r.first) == _text_hash_prefix(r.last)
        return r.first < r.last and r.bytes > (
            group_bytes if is_single_text else _MAX_SKEW_FACTOR * range_bytes
        )

    initial_splitters = _sample_splitters(
        records.withColumn("range", lit(0)), range_bytes, seed=0
    )
    splitters = set(map(_text_hash_prefix, initial_splitters))
    for seed in itertools.count(1):
        with_range = records.withColumn("range", _range_index(col("key"), splitters))
        totals_df = with_range.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            count("*").alias("rows"),
            F.min("key").alias("first"),
            F.max("key").alias("last"),
        )
        totals = sorted(totals_df.collect())
        oversized = list(filter(is_oversized, totals))
        if not oversized:
            return splitters, totals
        oversized_df = with_range.filter(
            col("range").isin([r.range for r in oversized])
        )
        skewed_hashes = {
            _text_hash_prefix(r.last)
            for r in oversized
            if _text_hash_prefix(r.first) == _text_hash_prefix(r.last)
        }
        # Splitting at the last key guarantees progress even if the sample misses the range.
        for key in _sample_splitters(oversized_df, range_bytes, seed) | {
            r.last for r in oversized
        }:
            prefix = _text_hash_prefix(key)
            splitters |= (
                {key} if prefix in skewed_hashes else {prefix, prefix + _AFTER_ALL_IDS}
            )


def _assign_ranges_to_shards(totals: Sequence[Row], num_shards: int) -> pa.Table:
    """Assign each range to the shard containing its middle byte, and compute its first slot."""
    total_bytes = sum(r.bytes for r in totals)
    byte_offset = 0
    next_slot: dict[int, int] = defaultdict(int)
    assignments = []
    for r in totals:
        shard = (2 * byte_offset + r.bytes) * num_shards // (2 * total_bytes)
        assignments.append(
            {"range": r.range, "shard": shard, "first_slot": next_slot[shard]}
        )
        byte_offset += r.bytes
        next_slot[shard] += r.rows
    schema = pa.schema(
        {"range": pa.int64(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    return pa.Table.from_pylist(assignments, schema)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    ranges_per_shard: int = 128,
    max_range_bytes: int = 2 << 30,
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus one), `shard`, and `slot` (contiguous from zero).

    Identical texts share a shard, unless their total size exceeds both the largest document and the
    smaller of 1/16 of a shard and `max_range_bytes`. A shard's size differs from the mean by at
    most one range: one such duplicate group, or `2 / ranges_per_shard` of the mean. Every row is
    kept. Null ids are hashed like any other, and duplicate rows count as one large document and get
    consecutive slots. Input columns with the added names are replaced. The result doesn't depend on
    the input partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    keyed = docs.select(
        _sort_key().alias("key"), _record_size().alias("size"), *_as_payload(docs)
    )
    with working_folder(spark, "shard-keys") as folder:
        records = write_table(keyed.select("key", "size"), folder)
        total_bytes, max_doc_bytes = (
            n or 1 for n in records.agg(F.sum("size"), F.max("size")).first()
        )
        range_bytes = min(total_bytes / num_shards / ranges_per_shard, max_range_bytes)
        group_bytes = max(
            min(total_bytes / num_shards / _GROUPS_PER_SHARD, max_range_bytes),
            max_doc_bytes,
        )
        splitters, totals = _balance_ranges(records, range_bytes, group_bytes)

    ranges = broadcast_if_small(
        spark.createDataFrame(_assign_ranges_to_shards(totals, num_shards))
    )
    offset_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    assigned = (
        keyed.withColumn("range", _range_index(col("key"), splitters))
        .withColumn("place", offset_in_range)
        .join(ranges, "range")
    )
    payload = [
        col(f"column_{i}").alias(name) for i, name in enumerate(_payload_columns(docs))
    ]
    slot = (col("first_slot") + col("place")).alias("slot")
    return assigned.select(*payload, "size", "shard", slot)


def _payload_columns(docs: DataFrame) -> list[str]:
    return docs.drop("size", "shard", "slot").columns


def _as_payload(docs: DataFrame) -> list[Column]:
    quoted = (f"`{name.replace('`', '``')}`" for name in _payload_columns(docs))
    return [col(name).alias(f"column_{i}") for i, name in enumerate(quoted)]


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
