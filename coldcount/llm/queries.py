"""Corpus jobs, each taking a Spark session and a directory of `<table>.parquet` inputs.

The operators return texts, spans and token ids. Where those are large, these queries return counts
and digests instead, so that two runs are cheap to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from coldcount.llm import (
    bpe,
    decontamination,
    html_extraction,
    lattice,
    line_dedup,
    lm_scoring,
    quality,
    sharding,
    simhash,
    toxicity,
)
from coldcount.session import repartition_small_scan
from coldcount.sources.filesystem import escape_glob

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SHARDS = 8
_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark`, `labels` or `pages` table."""
    df = spark.read.parquet(f"{escape_glob(sf_dir)}/{table}.parquet")
    return (
        repartition_small_scan(df, [_ID_COLUMNS[table]]) if table in _ID_COLUMNS else df
    )


def reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for query `name`, which tests compare results against."""
    return (
        Path(__file__)
        .with_name("sql")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to the given fold out of five. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in benchmark 13-grams; 5% overlap marks it as contaminated."""
    benchmark = read_corpus(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(
        read_corpus(spark, sf_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus(spark, sf_dir)
    tokenizer = bpe.tokenizer_file(BPE_FILE)
    return bpe.encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    """Return `n_tokens` and the SHA-256 of the comma-joined `token_ids` and of `decoded`."""
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_corpus(spark, sf_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "group_rows",
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards balanced by bytes.

    Changing the shard count requires a full reassignment, so `grown_shard` is null.
    """
    checksum = crc32(coalesce("text", lit("")))
    docs = read_corpus(spark, sf_dir).withColumn("text_crc32", checksum)
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained with one fold held out."""
    pieces = lattice.read_pieces(bpe.tokenizer_file(PIECE_FILE))
    return lm_scoring.score_documents(
        read_corpus(spark, sf_dir), pieces, held_out=_in_fold(1)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's main text, its length, and the path of its container element."""
    extracted = html_extraction.extract_main_text(read_corpus(spark, sf_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base-rule counts, whether it is kept, and its perplexity."""
    return quality.evaluate_quality(read_corpus(spark, sf_dir)).select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", *quality.BAND_COLUMNS
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding one fold's labels out of training."""
    docs = read_corpus(spark, sf_dir)
    held_out = _in_fold(0)
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without duplicates of earlier lines, and which were removed."""
    deduplicated = line_dedup.remove_repeated_lines(read_corpus(spark, sf_dir))
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))
