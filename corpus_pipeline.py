"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.

Stages share executors, which retain much of the memory allocated by earlier stages, so each stage
caps the session's Arrow batch size. The setting is not restored because results are evaluated lazily.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from coldcount.llm import bpe, decontamination, line_dedup, quality, simhash
from coldcount.llm.queries import BPE_FILE, read_corpus, token_digests
from coldcount.llm.texts import BATCH_SETTING, batch_bytes
from coldcount.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Encoding uses roughly 40x the batch size in memory.
_MAX_BATCH_BYTES = 2_000_000


def _with_batch_size_limit(stage: Stage) -> Stage:
    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, batch_bytes(spark, _MAX_BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_batch_size_limit
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity range."""
    return quality.drop_low_quality(docs)


@_with_batch_size_limit
def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and drop documents that lose all their words.

    Recomputes `n_chars`. Null texts stay null, and duplicate rows get the same result.
    """
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


@_with_batch_size_limit
def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest ID. Empty texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@_with_batch_size_limit
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


@_with_batch_size_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` with digests of the IDs and decoded text. Null text yields no tokens."""
    encoded_df = bpe.encode_documents(
        docs, bpe.tokenizer_file(BPE_FILE), round_trip=True
    )
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
