"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon behind the features is learned from the labelled documents, so it covers the same
languages. A document's score depends only on its text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from coldcount.llm import arrays
from coldcount.llm.copies import find_duplicates, document_key
from coldcount.llm.texts import Texts, flat_map_texts, map_texts, share
from coldcount.llm.toxicity_features import (
    LIFT_THRESHOLDS,
    extract_dense_features,
    compute_lift,
    normalize_words,
    hash_stems,
)
from coldcount.operators.lookups import lookup
from coldcount.scratch import checkpoint, materialize

_CALIBRATION_FOLDS = 3
_TIE_BREAK = 1e-3
_ROWS_PER_TASK = 50_000
_LEXICON_CHUNK_BYTES = 1 << 21


class Lexicon(NamedTuple):
    """Toxic and clean document counts per predictive term, and the base rate of toxicity."""

    counts: Broadcast
    base_rate: float


class ToxicityModel(NamedTuple):
    """The model returned by `fit_toxicity`. It has no trees unless both classes were present."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, so duplicates don't inflate toxic term counts."""
    doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = checkpoint(doc_labels.agg(F.max("toxic").cast("int").alias("label")))
    # Downsample first so that only about 2 * max_examples rows reach the single-partition limit.
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    sampled_labels = doc_labels.filter(
        sample_key * doc_labels.count() < 2 * max_examples
    ).orderBy(sample_key)
    labelled = docs.select("doc_id", "text").join(
        broadcast(sampled_labels.limit(max_examples)), "doc_id"
    )
    sample = materialize(labelled, "labelled-texts").withColumn(
        "ticket", document_key()
    )
    return sample.join(lookup(find_duplicates(sample)), "ticket", "left_anti")


def _count_terms(texts: Texts, labels: pa.Array) -> dict:
    words, _ = normalize_words(texts)
    word_idx, terms = map(
        np.concatenate, zip((np.arange(len(words)), words.hashes()), *hash_stems(words))
    )
    distinct = arrays.distinct_per_group(terms, words.owners[word_idx])
    keys, key_idx, counts = np.unique(
        terms[distinct], return_inverse=True, return_counts=True
    )
    is_toxic = labels.to_numpy()[words.owners[word_idx[distinct]]] == 1
    toxic_counts = np.bincount(key_idx[is_toxic], minlength=len(keys))
    return {"key": keys, "toxic": toxic_counts, "clean": counts - toxic_counts}


def _fit_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    output_schema = "key long, toxic long, clean long"
    term_counts = flat_map_texts(
        examples, _count_terms, output_schema, "label", chunk_bytes=_LEXICON_CHUNK_BYTES
    )
    totals = term_counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    # Include terms that reach the lowest lift threshold once leave-one-out drops a clean document.
    max_lift = compute_lift(col("toxic"), greatest(col("clean") - 1, lit(0)), base_rate)
    top_terms = (
        totals.filter(max_lift >= min(LIFT_THRESHOLDS))
        .orderBy(desc("toxic"), "key")
        .limit(max_terms)
    )
    table = arrays.SortedTable.from_arrow(top_terms.toArrow())
    return Lexicon(share(examples.sparkSession, table), base_rate)


def _features(lexicon: Lexicon, training_label: Column) -> Column:
    counts, base_rate = lexicon

    def compute_features(texts: Texts, labels: pa.Array) -> dict:
        matrix = extract_dense_features(
            texts, labels.to_numpy(), counts.value, base_rate
        )
        return {
            "values": arrays.to_list_array(
                matrix.ravel(), np.full(len(matrix), matrix.shape[1])
            )
        }

    values = map_texts(
        compute_features, "values array<double>", "text", training_label
    )["values"]
    return array_to_vector(values).alias("features")


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array(col("probability"))[1].alias("raw")
    return trees.transform(df).select(*df.columns, raw_score)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_terms: int = 500_000,
    tree_count: int = 16,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_examples` labels are used, sampled by a hash of their id, and the lexicon keeps at
    most `max_terms` terms. Invalid and null labels are ignored, and conflicts resolve to 1. A
    third of the examples is held out from tree training and used for calibration.
    """
    examples = _select_training_examples(docs, labels, max_examples)
    is_holdout = pmod("ticket", lit(_CALIBRATION_FOLDS)) == 0
    example_count, toxic_count, class_count = examples.agg(
        count("*"),
        count_if(col("label") == 1),
        size(collect_set(when(~is_holdout, col("label")))),
    ).first()
    lexicon = _fit_lexicon(examples, toxic_count / (example_count + 1), max_terms)
    if class_count < 2:
        return ToxicityModel(lexicon, None, None)

    featurized = examples.select("ticket", "label", _features(lexicon, col("label")))
    partition_count = example_count // _ROWS_PER_TASK + 1
    dataset = checkpoint(
        checkpoint(featurized).coalesce(partition_count).sortWithinPartitions("ticket")
    )
    classifier = GBTClassifier(
        maxIter=tree_count,
        maxDepth=3,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    trees = classifier.fit(dataset.filter(~is_holdout))
    # Add endpoints at 0 and 1 so the curve is defined outside the range of the holdout scores.
    endpoints = docs.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS raw", "int(id) AS label"
    )
    holdout = (
        _with_raw_score(dataset.filter(is_holdout), trees)
        .select("raw", "label")
        .union(endpoints)
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        holdout
    )
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score`, the toxicity probability, for every row regardless of its id.

    Null and empty texts are scored as texts without words. A model without trees gives every
    document its base rate, which is zero if it had no labels at all. No shuffle is required.
    """
    if model.trees is None:
        return docs.select("doc_id", lit(model.lexicon.base_rate).alias("score"))
    featurized = docs.select("doc_id", _features(model.lexicon, lit(-1)))
    calibrated = model.calibration.transform(_with_raw_score(featurized, model.trees))
    # Blend in a small fraction of the raw score to break ties where the calibration curve is flat.
    score = col("score") + _TIE_BREAK * (col("raw") - col("score"))
    return calibrated.select("doc_id", score.alias("score"))
