"""Connected components, for grouping transitively linked keys.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with path length.
An edge is a row `(node, parent)` with `parent < node`.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from coldcount.operators.lookups import lookup
from coldcount.scratch import checkpoint, working_folder
from coldcount.sources.parquet import write_table

_LINKS_PER_TASK = 500_000


def _compress_path_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on bounded chunks of edges, mapping each node to its smallest connected node."""
    parents: dict = {}
    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _LINKS_PER_TASK:
            yield _build_star_edges(parents, batch.schema)
            parents = {}
    if parents:
        yield _build_star_edges(parents, batch.schema)


def _build_star_edges(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    nodes = list(parents)
    return pa.record_batch(
        [nodes, [_find_root(parents, node) for node in nodes]], schema
    )


def _find_root(parents: dict, node: Hashable) -> Hashable:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _compress_paths(edges: DataFrame, path: str, num_partitions: int) -> DataFrame:
    """Apply path compression within each partition and write the result to `path`.

    A checkpoint would preserve Spark's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and query planning stalls. Writing a table
    resets it to the actual size.
    """
    compressed = (
        edges.distinct()
        .coalesce(num_partitions)
        .mapInArrow(_compress_path_batches, edges.schema)
    )
    return write_table(compressed, path)


def _get_min_parents(edges: DataFrame, key: str) -> DataFrame:
    return lookup(
        edges.groupBy(col("node").alias(key)).agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one.

    The result is checkpointed, so the source table of `edges` can safely be overwritten.
    """
    joined = edges.join(_get_min_parents(edges, "parent"), "parent", "left")
    return checkpoint(
        joined.select("node", coalesce("lowest", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.join(_get_min_parents(edges, "node"), "node").select(
        child.alias("node"), col("lowest").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its component."""
    with working_folder(edges.sparkSession, "links") as folder:
        edges = write_table(edges, f"{folder}/given")
        num_partitions = edges.count() // _LINKS_PER_TASK + 1
        edges = _compress_paths(edges, f"{folder}/current", num_partitions)
        while not _has_converged(edges):
            edges = _compress_paths(
                _small_star(_large_star(edges)), f"{folder}/current", num_partitions
            )
        return checkpoint(edges)


def group_by_shared_token(nodes: DataFrame, tokens: DataFrame, key: str) -> DataFrame:
    """Add `group_key` to `nodes`: the smallest `key` reachable through shared tokens.

    `tokens` has the string column `key` and a `token` column. Nodes that share a token are linked
    only to the smallest of them, so a token shared by n nodes produces O(n) edges, not O(n^2).
    """
    shared_tokens = (
        tokens.groupBy("token")
        .agg(F.min(key).alias("parent"), F.max(key).alias("last"))
        .filter(col("parent") < col("last"))
        .drop("last")
    )
    edges = tokens.join(lookup(shared_tokens), "token").select(
        col(key).alias("node"), "parent"
    )
    roots = find_component_roots(edges.filter(col("parent") < col("node")))
    return (
        nodes.join(roots.withColumnRenamed("node", key), key, "left")
        .withColumn("group_key", coalesce("parent", key))
        .drop("parent")
    )
