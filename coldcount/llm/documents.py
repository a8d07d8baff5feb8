"""Helpers for joining narrow result tables back to their source documents.

Ids may be null or duplicated, so a document is identified by a composite key of id and text hash.
Rows that match on both are duplicates of the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from coldcount.llm.sieve import join_back

IDENTITY_COLUMNS = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the hash of `text` as the `text_hash` column."""
    return xxhash64("text").alias("text_hash")


def _join_on_identity(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    # Join on the id's hash because, unlike the id, it is never null.
    id_hash = xxhash64("doc_id").alias("id_hash")
    join_keys = identities.select(id_hash, "text_hash")
    return join_back(docs, [id_hash, text_hash()], join_keys, how).select("row.*")


def without(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows of `docs` with no match in `identities`, unchanged (left anti join)."""
    return _join_on_identity(docs, identities, "left_anti")


def only(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return the rows of `docs` with a match in `identities`, unchanged (left semi join)."""
    return _join_on_identity(docs, identities, "left_semi")
