"""Test word splitting, hashing, lookup tables and tiling."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, unhex, xxhash64

from coldcount.llm import arrays, tiles
from coldcount.llm.texts import Texts, chunks, map_texts

fast_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@fast_settings
@given(st.lists(st.text("aB é\n\t\x00", max_size=50), min_size=2, max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    texts = [*texts, "a" * 40, "a" * 39 + "b", "a" * 40]
    words = Texts(pa.array(texts).slice(1)).words()
    expected = [text.encode().lower().split() for text in texts[1:]]
    flat_words = [word.decode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_chunks_preserve_text_boundaries_and_order():
    texts = ["a" * size for size in (0, 7, 300, 1, 1, 60, 0)]
    text_chunks = list(chunks(pa.record_batch({"text": texts, "row": range(7)}), 50))
    assert len(text_chunks) > 2
    assert [
        text for chunk, _ in text_chunks for text in chunk.strings.to_pylist()
    ] == texts
    assert [row for _, rows in text_chunks for row in rows.to_pylist()] == list(
        range(7)
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The input is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    identity_col = map_texts(
        lambda texts: {"seen": texts.strings}, "seen string", "text"
    )
    assert invalid_df.select(identity_col["seen"]).first()[0] == "a�b"


def test_sorted_table_matches_only_existing_keys():
    keys = np.arange(-100_000, 100_000)
    table = arrays.SortedTable(keys[::2], {"value": keys[::2] + 1})
    assert (table.get("value", keys) == np.where(keys % 2, 0, keys + 1)).all()
    assert (
        not arrays.SortedTable(keys[:0], {"value": keys[:0]}).get("value", keys).any()
    )


def test_tiling_yields_each_join_pair_once_and_bounds_tile_size(spark):
    df = spark.range(300).select(
        least(col("id") % 30, lit(2)).alias("key"),
        "id",
        (col("id") % 7 < 4).alias("seeker"),
        (col("id") % 7 > 1).alias("target"),
    )

    def count_join_pairs(rows):
        probes = [r for r in rows if r.seeker]
        targets = [r for r in rows if r.target]
        return Counter((p.id, t.id) for p in probes for t in targets if p.key == t.key)

    tiled_rows = tiles.assign_tiles(df, xxhash64("id"), tile_rows=20).collect()
    assert count_join_pairs(tiled_rows) == count_join_pairs(df.collect())
    assert max(Counter(row.key for row in tiled_rows).values()) < 70
