"""Bloom filter pre-filtering to avoid shuffling texts in joins to a table too large to broadcast.

The table's join keys populate a 16 MiB Bloom filter, and only rows that pass it are shuffled. There
are no false negatives. The false positive rate is about 1 in 14 at ten million keys and rises as
the filter fills, so an exact join always follows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from coldcount.llm.texts import share
from coldcount.operators.lookups import fits_broadcast
from coldcount.scratch import checkpoint

_FILTER_BITS = 1 << 27


def build_bloom_filter(df: DataFrame, hashed_key: Column) -> Broadcast:
    """Build and broadcast a Bloom filter of the 64-bit `hashed_key` of every row in `df`."""
    bit = hashed_key.bitwiseAND(_FILTER_BITS - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    masks_by_index = df.groupBy(shiftright(bit, 6)).agg(bit_or(mask)).toArrow()
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[masks_by_index[0].to_numpy()] = masks_by_index[1].to_numpy()
    return share(df.sparkSession, bitset)


def might_contain(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the Bloom filter. False positives are possible."""
    return (bitset[hashes >> 6 & (len(bitset) - 1)] >> (hashes & 63) & 1).astype(bool)


def join_back(
    rows: DataFrame, keys: Sequence[Column], results: DataFrame, how: str
) -> DataFrame:
    """Left, semi or anti join wide `rows`, each packed into the struct `row`, to `results`.

    The join `keys` must be non-null and named as in `results`. If `results` is small enough, it is
    broadcast. Otherwise `rows` is scanned twice, and rows that can't match bypass the shuffle.
    """
    packed = rows.select(*keys, struct(rows["*"]).alias("row"))
    key_names = packed.columns[:-1]
    checkpointed = checkpoint(results)
    if fits_broadcast(checkpointed):
        return packed.join(broadcast(checkpointed), key_names, how)

    hashed_key = xxhash64(*key_names)
    bloom_filter = build_bloom_filter(checkpointed, hashed_key)

    @arrow_udf("boolean")
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(hashes.to_numpy(), bloom_filter.value))

    joined = packed.filter(may_match(hashed_key)).join(
        checkpointed.hint("merge"), key_names, how
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(
        packed.filter(~may_match(hashed_key)), allowMissingColumns=True
    )
