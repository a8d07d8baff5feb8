"""Duplicate detection for model fitting, so that frequently repeated text is counted once.

A model that counted every duplicate would memorize that text. Deduplication only affects the
counts: every document is still scored.

Documents that share a MinHash signature form a bucket. Its representative (`original`) has the
smallest document key (`ticket`). Sharing a bucket only makes documents candidates: a duplicate
either has the same text as a document with a smaller key, or has a Jaccard similarity of at least
0.8 over five-word shingles with the representative of one of its buckets.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    size,
    xxhash64,
)

from coldcount.llm import arrays
from coldcount.llm.documents import text_hash
from coldcount.llm.sieve import join_back
from coldcount.llm.texts import Texts, Words, map_texts
from coldcount.operators.components import find_component_roots
from coldcount.operators.lookups import join_lookup, prepare_join
from coldcount.scratch import checkpoint, materialize, working_folder
from coldcount.sources.parquet import write_table

_SHINGLE_SIZE = 5
_NUM_SIGNATURES = 4
_MIN_JACCARD_PERCENT = 80


def _minhash_signatures(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute per-text signatures of two MinHash values each. Near-duplicates usually share one."""
    doc_hashes = np.diff(arrays.group_offsets(hashes)[words.bounds])
    starts = words.shingle_starts(_SHINGLE_SIZE)
    doc_starts = np.flatnonzero(arrays.run_start_mask(words.owners[starts]))
    shingles = arrays.rolling_hashes(hashes, _SHINGLE_SIZE)[starts]
    factors = arrays.mix64(np.arange(2 * _NUM_SIGNATURES)) | 1
    minhashes = np.outer(doc_hashes, factors)
    for column, factor in zip(minhashes.T, factors):
        column[words.counts >= _SHINGLE_SIZE] = np.minimum.reduceat(
            shingles * factor, doc_starts
        )
    return minhashes[:, 0::2] + minhashes[:, 1::2]


def document_key() -> Column:
    """Return the document key, `ticket`. Among duplicates, the smallest is the representative."""
    return xxhash64("doc_id", "text").alias("ticket")


def _build_signature_table(docs: DataFrame) -> DataFrame:
    """Materialize one row per document and signature `key`, with `ticket` and `text_hash`."""

    def compute_signatures(texts: Texts) -> dict:
        words = texts.words(lower=False)
        rows = _minhash_signatures(words, words.hashes())
        return {
            "keys": arrays.to_list_array(
                rows.ravel(), np.full(len(rows), _NUM_SIGNATURES)
            )
        }

    keys = map_texts(compute_signatures, "keys array<long>", "text")["keys"].alias(
        "keys"
    )
    keyed = docs.select(document_key(), text_hash(), keys)
    return materialize(
        keyed.withColumn("key", explode_outer("keys")).drop("keys"), "signatures"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return rows in multi-document buckets, with the representative's key as `original`."""
    keys = signatures.groupBy("key").agg(
        F.min("ticket").alias("original"), count("*").alias("docs")
    )
    buckets = materialize(keys.filter(col("docs") > 1).drop("docs"), "floods")
    return join_lookup(signatures, buckets, ["key"])


def _shingle_sets(texts: Texts) -> dict:
    words = texts.words(lower=False)
    starts = words.shingle_starts(_SHINGLE_SIZE)
    hashes = arrays.rolling_hashes(words.hashes(), _SHINGLE_SIZE)[starts]
    doc_idx = words.owners[starts]
    unique = np.sort(arrays.distinct_per_group(hashes, doc_idx))
    return {
        "set": arrays.to_list_array(
            hashes[unique], np.bincount(doc_idx[unique], minlength=len(texts))
        )
    }


def _verify_pairs(docs: DataFrame, pairs: DataFrame, scratch_dir: str) -> DataFrame:
    """Keep the (`ticket`, `original`) pairs whose full shingle sets meet the Jaccard threshold."""
    doc_keys = pairs.select(
        explode(array("ticket", "original")).alias("ticket")
    ).distinct()
    candidates = join_back(
        docs.select("doc_id", "text"), [document_key()], doc_keys, "left_semi"
    )
    texts = candidates.select("ticket", "row.text").dropDuplicates(["ticket"])
    shingles = map_texts(_shingle_sets, "set array<long>", "text")["set"]
    sets = write_table(texts.select("ticket", shingles.alias("own")), scratch_dir)
    join_original = prepare_join(pairs, sets.toDF("original", "other"), ["original"])
    total = size("own") + size("other")
    overlap = size(array_intersect("own", "other")).cast("long")
    # Jaccard is overlap / (total - overlap). Spark recomputes `overlap` for each reference.
    is_similar = (total > 0) & (
        (100 + _MIN_JACCARD_PERCENT) * overlap >= _MIN_JACCARD_PERCENT * total
    )
    return (
        join_original(join_lookup(pairs, sets, ["ticket"]))
        .filter(is_similar)
        .select(*pairs.columns)
    )


def _match_duplicates(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each duplicate's `ticket` with every similar `original`, or null for exact matches."""
    # Identical texts share the same buckets, so only the one with the smallest key is compared.
    deduped = candidates.groupBy("text_hash", "original").agg(
        F.min("ticket").alias("ticket")
    )
    deduped = checkpoint(deduped.drop("text_hash"))
    exact_dups = candidates.select("ticket").subtract(deduped.select("ticket"))
    with working_folder(docs.sparkSession, "shingle-sets") as path:
        near_dups = _verify_pairs(
            docs, deduped.filter(col("original") != col("ticket")), path
        )
        return checkpoint(near_dups.unionByName(exact_dups, allowMissingColumns=True))


def _cluster_buckets(candidates: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Map each bucket `key` to its `family`: the smallest document key linked via `original`."""
    parents = candidates.groupBy("ticket").agg(F.min("original").alias("original"))
    edges = parents.unionByName(duplicates).filter(col("original") < col("ticket"))
    roots = find_component_roots(edges.toDF("node", "parent")).toDF("original", "root")
    buckets = candidates.filter(col("original") == col("ticket")).select(
        "key", "original"
    )
    joined = buckets.distinct().join(roots.hint("merge"), "original", "left")
    return materialize(
        joined.select("key", coalesce("root", "original").alias("family")), "families"
    )


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Return the document key (`ticket`) of every duplicate."""
    return (
        _match_duplicates(docs, _find_shared_buckets(_build_signature_table(docs)))
        .select("ticket")
        .distinct()
    )


def mark_duplicates(
    docs: DataFrame, buckets: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return `docs` with `ticket`, `family` and the duplicate flag `copy`, plus the bucket table.

    A `family` is a cluster of documents that share much of their text, even if not duplicates. If
    `buckets` from another corpus is given, its clusters are reused instead of building new ones.
    """
    signatures = _build_signature_table(docs)
    candidates = _find_shared_buckets(signatures)
    duplicates = _match_duplicates(docs, candidates)
    if buckets is None:
        buckets = _cluster_buckets(candidates, duplicates)
    labels = (
        join_lookup(signatures, buckets, ["key"])
        .unionByName(duplicates.withColumn("copy", lit(True)), allowMissingColumns=True)
        .groupBy("ticket")
        .agg(F.min("family").alias("family"), F.max("copy").alias("copy"))
        .filter(col("copy") | (col("family") != col("ticket")))
    )
    marked = join_back(docs, [document_key()], labels, "left").select(
        "row.*",
        "ticket",
        coalesce("family", "ticket").alias("family"),
        col("copy").isNotNull().alias("copy"),
    )
    return marked, buckets
