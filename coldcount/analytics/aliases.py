"""Entity resolution for product and customer keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    overlay,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    upper,
)

from coldcount.functions.text import strip_accents
from coldcount.operators.components import group_by_shared_token
from coldcount.operators.dimensions import DESCRIPTION_COLUMNS
from coldcount.operators.lookups import lookup
from coldcount.scratch import checkpoint

_WILDCARD = "*"


def product_alias_groups(fact: DataFrame) -> DataFrame:
    """Group product keys that share a description, directly or transitively."""
    products = checkpoint(fact.select("producto_key", *DESCRIPTION_COLUMNS).distinct())
    description = array("producto", upper("presentacion"), "tipo_produccion")
    token = to_json(description).alias("token")
    tokens = products.filter(col("presentacion") != "").select("producto_key", token)
    keys = products.select("producto_key").distinct()
    grouped = group_by_shared_token(keys, tokens, "producto_key")
    group_sizes = grouped.groupBy("group_key").agg(count("*").alias("group_size"))
    return grouped.join(lookup(group_sizes), "group_key").select(
        "producto_key", *group_sizes.columns
    )


def _fuzzy_match_tokens(customers: DataFrame, min_length: int) -> DataFrame:
    """Generate tokens that two keys share iff their normalized names are at most one edit apart.

    Names of at least `min_length` characters also emit variants with a wildcard substituted or
    inserted at each position. Names one substitution, insertion or deletion apart share a variant.
    Tokens are hashed so shuffle size grows only linearly with name length.
    """
    normalized = regexp_replace(strip_accents(col("cliente_key")), "[^A-Z0-9]", "")
    exact_tokens = customers.select("cliente_key", normalized.alias("token")).filter(
        col("token") != ""
    )
    patterns = [
        overlay("token", lit(_WILDCARD), "place", replace_len) for replace_len in (0, 1)
    ]
    wildcard_tokens = (
        exact_tokens.filter(length("token") >= min_length)
        .withColumn("place", explode(sequence(lit(1), length("token") + 1)))
        .select("cliente_key", explode(array(*patterns)))
    )
    return exact_tokens.union(wildcard_tokens).withColumn(
        "token", unhex(sha2("token", 256))
    )


def customer_name_clusters(fact: DataFrame, min_length: int = 10) -> DataFrame:
    """Cluster customer keys that differ by accents, punctuation or a chain of single edits.

    Names shorter than `min_length` must match exactly, since one letter can distinguish customers.
    A cluster's `main_key` is the member with the most fact rows.
    """
    customer_rows = fact.filter(isnotnull("cliente_key"))
    customers = checkpoint(
        customer_rows.groupBy("cliente_key").agg(count("*").alias("fact_rows"))
    )
    tokens = _fuzzy_match_tokens(customers, min_length)
    grouped = group_by_shared_token(customers, tokens, "cliente_key")
    clusters = grouped.groupBy("group_key").agg(
        min_by("cliente_key", struct(-col("fact_rows"), "cliente_key")).alias(
            "main_key"
        ),
        count("*").alias("cluster_size"),
    )
    return grouped.join(lookup(clusters), "group_key").drop("group_key")
