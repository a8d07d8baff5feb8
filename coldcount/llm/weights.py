"""Sum the weights of each text's keys, using a lookup table of any size.

The most frequent keys are broadcast in sorted hash arrays, up to `spark.coldcount.broadcastBytes`.
The rest use a shuffle join. Because they are rare, they make up a small share of all occurrences
and cause no skew. The sums don't depend on where the table is split.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from coldcount.llm import arrays
from coldcount.llm.texts import Texts, map_texts, share
from coldcount.operators.lookups import get_broadcast_limit
from coldcount.scratch import materialize

_BUCKETS_PER_DOUBLING = 8


class ExtractedKeys(NamedTuple):
    """The keys found in a chunk of texts, each key's text index, and extra per-text columns."""

    keys: np.ndarray
    owners: np.ndarray
    facts: Mapping[str, np.ndarray]


def split_by_frequency(table: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the most frequent rows that fit in a broadcast, and the rest (None if all fit)."""
    remaining_capacity = get_broadcast_limit(table.sparkSession) // (
        8 * len(table.columns)
    )
    bucket = floor(log2(col("uses") + 1) * _BUCKETS_PER_DOUBLING)
    for bucket_id, key_count in sorted(
        table.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= key_count
        if remaining_capacity < 0:
            return table.filter(bucket > bucket_id), table.filter(bucket <= bucket_id)
    return table, None


def sum_weights(
    df: DataFrame,
    table: DataFrame,
    extract_keys: Callable[..., ExtractedKeys],
    facts_schema: str,
    *extra_cols: str,
) -> DataFrame:
    """Replace `text` with the `facts_schema` columns and each weight's sum over the text's keys.

    `table` is a materialized table with a unique `key`, its `uses` count, and weight columns.
    Missing keys have zero weight. `extract_keys(texts, *extra_cols)` returns the keys and the
    values of the `facts_schema` columns.
    """
    weight_cols = [name for name in table.columns if name not in ("key", "uses")]
    frequent, rare = split_by_frequency(table)
    fits_in_broadcast = rare is None
    broadcast_table = share(
        df.sparkSession, arrays.SortedTable.from_arrow(frequent.drop("uses").toArrow())
    )

    def sum_broadcast_weights(texts: Texts, *columns) -> dict:
        keys, text_idx, facts = extract_keys(texts, *columns)
        key_idx = broadcast_table.value.find(keys)
        missing = (
            np.empty(0, np.int64) if fits_in_broadcast else np.flatnonzero(key_idx < 0)
        )
        missing = missing[np.argsort(text_idx[missing], kind="stable")]
        rare_keys = arrays.to_list_array(
            keys[missing], np.bincount(text_idx[missing], minlength=len(texts))
        )
        weights = broadcast_table.value.columns
        sums = {
            name: np.bincount(text_idx, weights[name][key_idx], len(texts))
            for name in weight_cols
        }
        return {**facts, **sums, "rare_keys": rare_keys}

    output_schema = ", ".join(
        [
            facts_schema,
            *(f"{name} double" for name in weight_cols),
            "rare_keys array<long>",
        ]
    )
    summed = df.withColumn(
        "sums", map_texts(sum_broadcast_weights, output_schema, "text", *extra_cols)
    ).drop("text")
    with_row_id = summed.select(
        "*", "sums.*", monotonically_increasing_id().alias("row")
    )
    partial_sums = materialize(with_row_id.drop("sums"), "sums")
    if not fits_in_broadcast:
        rare_sums = (
            partial_sums.select("row", explode("rare_keys").alias("key"))
            .join(rare.hint("merge"), "key")
            .groupBy("row")
            .agg(
                struct(*(F.sum(name).alias(name) for name in weight_cols)).alias("rest")
            )
        )
        totals = {
            name: col(name) + zeroifnull(col("rest")[name]) for name in weight_cols
        }
        partial_sums = partial_sums.join(
            rare_sums.hint("merge"), "row", "left"
        ).withColumns(totals)
    return partial_sums.drop("row", "rare_keys", "rest")
