"""Test SimHash near-duplicate groups against a brute-force reference implementation."""

from random import Random

import pytest
import xxhash

from coldcount.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    prose,
    words_of,
)
from tests.support.compare import assert_same_rows, rows_of


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = words_of(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    bits = [
        "1" if 2 * votes.count("1") > len(hashes) else "0" for votes in zip(*hashes)
    ]
    return int("".join(bits) or "0", 2)


def reference_groups(fingerprints, max_distance=3):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({bits for _, bits in fingerprints})

    def get_min_doc_id(group):
        return min(
            (i for i, bits in fingerprints if bits in group and i is not None),
            default=None,
        )

    return [
        (doc_id, bits, get_min_doc_id(groups[bits])) for doc_id, bits in fingerprints
    ]


ORIGINAL = prose("original", 900)
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, replace_random_words(ORIGINAL, n, n % 4)) for n in range(30)),
    (None, ORIGINAL),
]


def test_groups_match_all_pairs_comparison(spark, tiny_broadcasts):
    groups_df = simhash.near_duplicate_groups(make_documents_df(spark, ROWS))
    expected = [
        (doc_id, signed(bits), min_id)
        for doc_id, bits, min_id in reference_components(ROWS)
    ]
    assert_same_rows(
        rows_of(groups_df, "doc_id", "fingerprint", "component_id"), expected
    )
    assert len({bits for _, bits, min_id in expected if min_id == 0}) > 3


@pytest.mark.parametrize(
    "distance, tile_rows", [(3, 2048), (3, 4), (1, 2048), (6, 2048)]
)
def test_connects_all_pairs_within_hamming_distance(
    spark, settings, distance, tile_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng, fingerprints = Random(distance), {0, 2**64 - 1}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for num_flips in rng.choices([1, distance, distance, distance + 1], k=10):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), num_flips))
            fingerprints.add(bits)
    fingerprints |= {1 << a | 1 << b for a in range(0, 64, 7) for b in range(0, 64, 9)}
    df = spark.createDataFrame(
        [(signed(bits),) for bits in fingerprints], "fingerprint long"
    )
    groups = reference_groups(fingerprints, distance)
    expected = [
        (signed(bits), min(map(signed, group))) for bits, group in groups.items()
    ]
    assert_same_rows(
        simhash.fingerprint_roots(df, distance, tile_rows).collect(), expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    components = reference_components(ROWS)
    groups = reference_groups({bits for _, bits, _ in components})
    actual = [
        (i, min(groups[reference_fingerprint(t)]))
        for i, t in rows_of(deduped_df, "doc_id", "text")
    ]
    assert_same_rows(
        actual, {(min_id, min(groups[bits])) for _, bits, min_id in components}
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
