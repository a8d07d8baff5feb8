"""Suggest a family for product texts that the keyword rules leave in OTROS.

Texts are compared by character skip-grams (`fragment`): 5-grams with one character removed. Some
survive transpositions, deletions and insertions, so MNAGO still matches MANGO.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    floor,
    get,
    least,
    length,
    lit,
    max_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    upper,
    zeroifnull,
)

from coldcount.functions.products import OTHER_FAMILY
from coldcount.functions.text import strip, strip_accents
from coldcount.operators.cleaning import classify_product_texts
from coldcount.operators.lookups import broadcast_if_small
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

_NGRAM_SIZE = 5
# Added to each family's text count, so that families with few examples aren't overweighted.
_SMOOTHING_TEXT_COUNT = 10
# The weight of an n-gram found in all of one family's texts and no others. Integer weights make
# sums independent of order, which keeps suggestions deterministic.
_WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class FamilyModel:
    """The `family` and `weight` of each `fragment`, and a fallback family for unmatched texts."""

    fragments: DataFrame
    fallback: str


def _words(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    normalized = regexp_replace(strip_accents(upper("raw_product")), r"\p{M}", "")
    words = array_distinct(regexp_extract_all(normalized, lit(r"\p{L}{3,}"), 0))
    return texts.select(*passthrough_cols, explode(words).alias("word"))


def _extract_ngrams(words: DataFrame) -> DataFrame:
    starts = sequence(lit(1), length("word") - _NGRAM_SIZE + 1)
    skip_grams = [
        overlay("window", lit(""), pos, 1) for pos in range(1, _NGRAM_SIZE + 1)
    ]
    return (
        words.withColumn("word", concat(lit(" "), "word", lit(" ")))
        .withColumn("start", explode(starts))
        .withColumn("window", substr("word", "start", lit(_NGRAM_SIZE)))
        .withColumn("fragment", explode(array(*skip_grams)))
    )


def train_family_model(
    labelled: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> FamilyModel:
    """Train on distinct `raw_product` texts, each labelled with its `producto`.

    Each n-gram is assigned to the family where its coverage is highest, weighted by the squared
    margin over the runner-up. Squaring keeps small, noisy margins from accumulating in long texts.
    """
    family_counts = dict(labelled.groupBy("producto").count().collect())
    count_map = create_map(
        *(
            lit(item)
            for name in profile.families
            for item in (name, family_counts.get(name, 0))
        )
    )
    coverage = least(
        F.sum("count") / (count_map[col("producto")] + _SMOOTHING_TEXT_COUNT), lit(1)
    )
    ranked = sort_array(collect_list(struct("coverage", "producto")), asc=False)
    best = get("ranked", 0)
    runner_up = get("ranked", 1)
    margin = best["coverage"] - zeroifnull(runner_up["coverage"])
    ngram_weights = (
        _extract_ngrams(
            _words(labelled, "producto").groupBy("producto", "word").count()
        )
        .groupBy("fragment", "producto")
        .agg(coverage.alias("coverage"))
        .groupBy("fragment")
        .agg(ranked.alias("ranked"))
        .select(
            "fragment",
            best["producto"].alias("family"),
            floor(margin * margin * _WEIGHT_SCALE).alias("weight"),
        )
        .filter(col("weight") > 0)
    )
    most_common_family = max(
        profile.families, key=lambda name: family_counts.get(name, 0)
    )
    return FamilyModel(checkpoint(ngram_weights), most_common_family)


def predict_family(model: FamilyModel, texts: DataFrame) -> DataFrame:
    """Add `suggested_family` and `confidence` to distinct `raw_product` texts.

    Confidence is the top family's share of the total score, shrunk when the total is small.
    """
    # Texts can be thousands of characters long, so n-gram rows are keyed by a hash instead.
    texts = texts.withColumn("text_id", unhex(sha2("raw_product", 256)))
    predictions = (
        _extract_ngrams(_words(texts, "text_id"))
        .join(broadcast_if_small(model.fragments), "fragment")
        .groupBy("text_id", "family")
        .agg(F.sum("weight").alias("score"))
        .groupBy("text_id")
        .agg(
            max_by("family", struct("score", "family")).alias("suggested_family"),
            (F.max("score") / (F.sum("score") + _WEIGHT_SCALE)).alias("confidence"),
        )
    )
    defaults = {"suggested_family": model.fallback, "confidence": 0.0}
    return texts.join(predictions, "text_id", "left").drop("text_id").fillna(defaults)


def suggest_product_family(
    raw_df: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Train on the texts that the rules classify, and suggest a family for each of the others."""
    texts = checkpoint(
        classify_product_texts(raw_df, profile).select(
            "raw_product", "row_count", "producto"
        )
    )
    is_unclassified = col("producto") == OTHER_FAMILY
    model = train_family_model(texts.filter(~is_unclassified), profile)
    unclassified = texts.filter(is_unclassified & (strip(col("raw_product")) != ""))
    return predict_family(model, unclassified.drop("producto"))
