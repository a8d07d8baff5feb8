"""SimHash near-duplicate detection, using the anchor points of a covering code as buckets.

The algorithm follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). A fingerprint's primary bucket is its nearest anchor. It is replicated to every
anchor within the covering radius plus the distance threshold, so it appears in the primary bucket
of every fingerprint within that threshold.

A single code over all 64 bits would need thousands of replicas per fingerprint. The bits are
therefore split into enough blocks that matching fingerprints differ by at most one bit in some
block, and each block is covered by a perfect Hamming code of radius one. A distance of three uses
two codes of length 31, with 2**26 anchors each, and at most 32 replicas per fingerprint.
"""

import functools
import operator
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from coldcount.llm import arrays, documents
from coldcount.llm.texts import NON_SPACE, Texts, map_texts
from coldcount.llm.tiles import (
    TILE_ROWS,
    Columns,
    compare_by_key,
    assign_tiles,
    pair_blocks,
)
from coldcount.operators.components import find_component_roots
from coldcount.operators.lookups import join_lookup
from coldcount.scratch import checkpoint, materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_SUPPORTED_DISTANCE = 15


def _compute_fingerprints(texts: Texts, shingle_words: int) -> dict:
    words = texts.words()
    normalized = np.frombuffer(words.data, np.uint8).copy()
    normalized[words.ends] = ord(" ")
    keep_mask = texts.mask(NON_SPACE).copy()
    keep_mask[words.ends] = True
    offsets = arrays.group_offsets(words.ends - words.starts + 1)

    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_words = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        offsets[
            first_words
            + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    hashes = arrays.xxh64(
        normalized[keep_mask].tobytes(), offsets[first_words], ends, _SEED
    )

    nonblank = np.flatnonzero(shingle_counts)
    starts = arrays.group_offsets(shingle_counts)[nonblank]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(_FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[nonblank] |= (2 * votes > shingle_counts[nonblank]).astype(
            np.int64
        ) << bit
    return {"fingerprint": fingerprints}


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A to Z are lowercased, and repeated shingles count each
    time. A text shorter than `shingle_words` is a single shingle. Null and blank texts give zero.
    """
    compute = functools.partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(compute, "fingerprint long", text)["fingerprint"]


def assign_anchor_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each `fingerprint` into a row per anchor `key`; `seeker` marks its primary buckets.

    Bit `i` of a block (1-based) is covered by the parity checks given by the binary digits of `i`.
    Flipping bits `i` and `j` therefore gives a codeword if and only if `i ^ j` is the block's
    syndrome. Bit zero means no flip and yields the primary bucket.
    """
    num_blocks = max_distance // 2 + 1
    num_parity_bits = min((_FINGERPRINT_BITS // num_blocks + 1).bit_length() - 1, 5)
    length = 2**num_parity_bits - 1
    blocks = [
        shiftleft(
            shiftright("fingerprint", block * length).bitwiseAND(2**length - 1), 1
        )
        for block in range(num_blocks)
    ]

    def parity(digit: int) -> Column:
        parity_mask = sum(1 << bit for bit in range(length + 1) if bit >> digit & 1)
        return shiftleft(bit_count(col("bits").bitwiseAND(parity_mask)) % 2, digit)

    def flip_bit(bits: Column, bit: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), bit))

    first_bit = col("first")
    second_bit = first_bit.bitwiseXOR(col("syndrome"))
    codeword = shiftright(flip_bit(flip_bit(col("bits"), first_bit), second_bit), 1)
    return (
        fingerprints.select(
            "fingerprint", posexplode(array(*blocks)).alias("block", "bits")
        )
        .withColumn(
            "syndrome",
            functools.reduce(operator.add, map(parity, range(num_parity_bits))),
        )
        .withColumn("first", explode(lit(list(range(length + 1)))))
        .filter((first_bit == 0) | (first_bit < second_bit))
        .select(
            (codeword * num_blocks + col("block")).alias("key"),
            "fingerprint",
            (first_bit == 0).alias("seeker"),
            lit(True).alias("target"),
        )
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_edges(buckets: Columns, max_distance: int) -> Iterator[Columns]:
    """Yield a spanning forest of the matches in these buckets: fewer edges than fingerprints."""
    probes = np.flatnonzero(buckets["seeker"])
    candidates = np.flatnonzero(buckets["target"])
    anchors = buckets["key"]
    fingerprints = buckets["fingerprint"]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    starts = np.searchsorted(anchors[candidates], anchors[probes], "left")
    ends = np.searchsorted(anchors[candidates], anchors[probes], "right")
    for probe, candidate in pair_blocks(starts, ends):
        probe = probes[probe]
        candidate = candidates[candidate]
        is_match = (
            np.bitwise_count(
                (fingerprints[probe] ^ fingerprints[candidate]).view(np.uint64)
            )
            <= max_distance
        )
        roots = _union_components(
            roots, nodes[probe[is_match]], nodes[candidate[is_match]]
        )
    has_parent = roots != np.arange(len(roots))
    yield {"node": distinct[has_parent], "parent": distinct[roots[has_parent]]}


def fingerprint_roots(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Given distinct `fingerprint`s, add `root`: the minimum of each one's connected component."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_SUPPORTED_DISTANCE}.")
    buckets = assign_anchor_buckets(fingerprints, max_distance)
    edges = compare_by_key(
        assign_tiles(buckets, xxhash64("fingerprint"), tile_rows),
        functools.partial(_spanning_edges, max_distance=max_distance),
        "node long, parent long",
    )
    roots = find_component_roots(edges).toDF("fingerprint", "root").hint("merge")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint` (signed), `component_id`
    (the group's smallest id), `group_rows`, and `leads` (true for the group's canonical document).
    Blank texts have fingerprint zero and match like any other. Null ids sort last, so
    `component_id` is null only if all ids in the group are null. The text hash breaks ties between
    equal ids, and duplicate rows get identical results.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(
        docs.select("doc_id", documents.text_hash(), fingerprint_col), "fingerprints"
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), *documents.IDENTITY_COLUMNS
    )
    distinct = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    with_roots = checkpoint(
        fingerprint_roots(materialize(distinct, "distinct-fingerprints"), max_distance)
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("size")
    )
    members = join_lookup(
        with_roots, checkpoint(groups.filter(col("size") > 1)), ["root"]
    )
    members = checkpoint(members.select("fingerprint", "leader", "size"))
    canonical_key = coalesce("leader", sort_key)
    return join_lookup(rows, members, ["fingerprint"], "left").select(
        *documents.IDENTITY_COLUMNS,
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("group_rows"),
        (canonical_key == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, the canonical document, with all columns unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    counts = (
        groups.filter(col("group_rows") > 1)
        .groupBy(*documents.IDENTITY_COLUMNS, "leads")
        .count()
    )
    duplicates = materialize(
        counts.filter(~col("leads") | (col("count") > 1)), "duplicates"
    )
    deduplicated = documents.without(docs, duplicates)
    repeated_canonical = duplicates.filter("leads")
    if repeated_canonical.isEmpty():
        return deduplicated
    return deduplicated.union(
        documents.only(docs, repeated_canonical).dropDuplicates(["doc_id", "text"])
    )
