"""Interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), estimated in Spark.

A token is a small positive integer or a word hash, and an n-gram's key is a hash of its model and
its tokens, so vocabulary size is unbounded. A model is stored as a table of additive weights. Since

    log p(w | h) = log p(w | shorter h) + log backoff(h) + gain(h, w)

where the gain is zero for an unseen n-gram and the log backoff is zero for an unseen context, a
text's log probability is the sum of the weights of its n-grams of every order. The table can
therefore be partitioned arbitrarily, with a different lookup strategy for each partition.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    xxhash64,
)

from coldcount.llm import arrays
from coldcount.operators.lookups import join_lookup, prepare_join
from coldcount.scratch import checkpoint, materialize

START, END, FIRST_TOKEN = 1, 2, 3
_SPARK_SEED = 42


def _keys(models: np.ndarray, token_arrays: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute `_ngram_key` in NumPy for each prefix of `token_arrays`, empty prefix first."""
    seeds = np.full(len(models), _SPARK_SEED)
    return list(accumulate([models, *token_arrays], arrays.xxh64_longs, initial=seeds))[
        1:
    ]


def _ngram_key(token_cols: Sequence[str]) -> Column:
    return xxhash64("model", *token_cols)


@dataclass(frozen=True)
class NGrams:
    """N-grams of up to `order` tokens.

    A model's vocabulary has `tokens` IDs starting at `FIRST_TOKEN`, plus all observed hashes.
    Methods take a batch's concatenated tokens, the token count per text, and each text's model.
    """

    order: int
    tokens: int

    def __post_init__(self):
        if self.order < 1:
            raise ValueError("An n-gram must have a token.")

    @property
    def places(self) -> list[str]:
        """The names of an n-gram's token columns, last token first."""
        return [f"back_{lag}" for lag in range(self.order)]

    def padded(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Pad each text with `order - 1` START tokens and one END. No n-gram ends with START."""
        offsets = arrays.group_offsets(counts + self.order)
        ends = offsets[1:]
        padded = np.full(offsets[-1], START)
        is_token = np.ones(offsets[-1], bool)
        is_token[(ends - counts - 1)[:, None] - np.arange(1, self.order)] = False
        is_token[ends - 1] = False
        padded[is_token], padded[ends - 1] = tokens, END
        return padded

    def _longest(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return the highest-order n-gram ending at each token or END, and its text index."""
        padded = self.padded(tokens, counts)
        positions = np.flatnonzero(padded != START)
        return [
            padded[positions - lag] for lag in range(self.order)
        ], arrays.group_indices(counts + 1)

    def counted(
        self, tokens: np.ndarray, counts: np.ndarray, models: np.ndarray
    ) -> dict:
        """Count each distinct highest-order n-gram, returning `model`, token columns and `uses`."""
        token_arrays, text_indices = self._longest(tokens, counts)
        unique_indices, frequencies = arrays.unique_counts(
            _keys(models[text_indices], token_arrays)[-1]
        )
        distinct = {
            name: values[unique_indices]
            for name, values in zip(self.places, token_arrays)
        }
        return {
            "model": models[text_indices[unique_indices]],
            **distinct,
            "uses": frequencies,
        }

    def weighed(
        self, tokens: np.ndarray, counts: np.ndarray, models: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and text index of every n-gram that contributes to a text's score."""
        token_arrays, text_indices = self._longest(tokens, counts)
        parts = [
            (keys, text_indices) for keys in _keys(models[text_indices], token_arrays)
        ]
        start_context = [np.full(len(counts), START)] * (self.order - 1)
        parts += [
            (keys, np.arange(len(counts))) for keys in _keys(models, start_context)[1:]
        ]
        return tuple(map(np.concatenate, zip(*parts)))


def _adjusted_counts(counts: DataFrame, ngrams: NGrams) -> list[DataFrame]:
    """Return the adjusted counts for each n-gram order, starting with unigrams.

    The highest order uses raw counts; lower orders use continuation counts (the number of distinct
    preceding tokens).
    """
    levels = [materialize(counts, "ngram-counts").withColumn("count", col("uses"))]
    for length in range(ngrams.order - 1, 0, -1):
        by_suffix = levels[0].groupBy("model", *ngrams.places[:length])
        level = by_suffix.agg(F.sum("uses").alias("uses"), F.count("*").alias("count"))
        levels.insert(0, materialize(level, "adjusted-counts"))
    return [
        level.select(
            "model",
            "uses",
            "count",
            lit(length).alias("length"),
            col(ngrams.places[0]).alias("token"),
            _ngram_key(ngrams.places[:length]).alias("key"),
            _ngram_key(ngrams.places[1:length]).alias("context"),
            _ngram_key(ngrams.places[: length - 1]).alias("suffix"),
        )
        for length, level in enumerate(levels, 1)
    ]


def estimate_discounts(count_of_counts: Callable[[int], Column]) -> Column:
    """Estimate discounts for counts 1, 2 and 3+, using half the count if an estimate is invalid."""
    n = {count: count_of_counts(count) for count in range(1, 5)}
    ratio = try_divide(n[1], n[1] + 2 * n[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * ratio * try_divide(n[count + 1], n[count])
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return array(estimate_discount(1), estimate_discount(2), estimate_discount(3))


def discount_for_count(count_col: str) -> Column:
    """Return the element of the `discounts` column that applies to the count in `count_col`."""
    return element_at("discounts", least(count_col, lit(3)).cast("int"))


def uniform_probability(ngrams: NGrams) -> Column:
    """Return 1 / vocabulary size, as an aggregate over a model's distinct `token` values."""
    hash_count = count_if(~col("token").between(END, FIRST_TOKEN + ngrams.tokens - 1))
    return 1 / (hash_count + ngrams.tokens + 1)


def _discounts(levels: DataFrame) -> DataFrame:
    discounts = estimate_discounts(lambda count: count_if(col("count") == count)).alias(
        "discounts"
    )
    return checkpoint(levels.groupBy("model", "length").agg(discounts))


def _apply_discounts(
    level: DataFrame, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Return n-grams with discounted probability (`own`) and `backoff` mass, and their contexts."""
    discount = discount_for_count("count")
    contexts = level.groupBy("context").agg(
        F.sum("uses").alias("uses"),
        F.sum("count").alias("total"),
        (F.sum(discount) / F.sum("count")).alias("backoff"),
        *extra_aggs,
    )
    contexts = materialize(contexts, "ngram-contexts")
    discounted = level.withColumn("own", col("count") - discount)
    terms = join_lookup(discounted, contexts.drop("uses"), ["context"])
    return terms.withColumn("own", col("own") / col("total")), contexts


def estimate_weights(counts: DataFrame, ngrams: NGrams) -> DataFrame:
    """Estimate and materialize the natural-log weights of one model per `model` value.

    `counts` has the `uses` of each distinct `model` (a hash) and highest-order n-gram, whose tokens
    are the long columns in `ngrams.places`. The result has columns `key`, `uses` and `log_prob`.
    """
    levels = _adjusted_counts(counts, ngrams)
    all_levels = functools.reduce(DataFrame.union, levels)
    join_discounts = prepare_join(
        all_levels, _discounts(all_levels), ["model", "length"]
    )

    def select_weights(df: DataFrame, key_col: str, log_prob: Column) -> DataFrame:
        return df.select(col(key_col).alias("key"), "uses", log_prob.alias("log_prob"))

    backoff_prob = col("backoff") * col("lower")
    gain = log1p(col("own") / backoff_prob)
    uniform_prob = uniform_probability(ngrams).alias("lower")
    terms, contexts = _apply_discounts(join_discounts(levels[0]), uniform_prob)
    lower_weights = select_weights(contexts, "context", log(backoff_prob))
    for level in levels[1:]:
        terms = materialize(
            terms.select("key", "uses", "own", "backoff", "lower"), "ngram-terms"
        )
        lower_weights = lower_weights.union(select_weights(terms, "key", gain))
        lower_probs = terms.select("key", col("own") + backoff_prob).toDF(
            "suffix", "lower"
        )
        terms, contexts = _apply_discounts(join_discounts(level))
        lower_weights = lower_weights.union(
            select_weights(contexts, "context", log("backoff"))
        )
        terms = prepare_join(level, lower_probs, ["suffix"])(terms)

    # Lower-order n-grams are also contexts, so sum their two weights. The many highest-order
    # n-grams are never contexts and can skip the aggregation.
    merged = lower_weights.groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("uses", "log_prob"))
    )
    return materialize(
        merged.union(select_weights(terms, "key", gain)), "ngram-weights"
    )
