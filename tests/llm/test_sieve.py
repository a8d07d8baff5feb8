"""Test that Bloom filter joins tolerate false positives and avoid shuffling filtered-out rows."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from coldcount.llm import sieve
from coldcount.llm.documents import only, text_hash, without
from coldcount.llm.line_dedup import remove_repeated_lines
from coldcount.operators.lookups import BROADCAST_SETTING
from coldcount.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.llm.test_line_dedup import families, reference_line_dedup
from tests.support.compare import assert_same_rows, rows_of

ROWS = [*((n, prose(n, 5)) for n in range(100)), *EDGE_CASE_ROWS]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(200_000).select("id", xxhash64("id").alias("hash"))
    bits = sieve.build_bloom_filter(hashes_df.filter("id < 100000"), col("hash")).value
    present, absent = np.split(
        sieve.might_contain(hashes_df.toArrow()["hash"].to_numpy(), bits), 2
    )
    assert present.all() and absent.mean() < 0.002


@pytest.mark.parametrize("filter_bits", [64, 1 << 20])
def test_semi_and_anti_joins_select_expected_documents(
    spark, settings, monkeypatch, filter_bits
):
    settings({BROADCAST_SETTING: "0"})
    monkeypatch.setattr(sieve, "_FILTER_BITS", filter_bits)
    docs_df = make_documents_df(spark, ROWS)
    selected_rows = ROWS[::2]
    keys_df = make_documents_df(spark, selected_rows).select("doc_id", text_hash())
    for filter_fn, keep_matches in ((only, True), (without, False)):
        result_df = filter_fn(docs_df, keys_df)
        assert result_df.dtypes == docs_df.dtypes
        expected = [row for row in ROWS if (row in selected_rows) == keep_matches]
        assert_same_rows(rows_of(result_df, "doc_id", "text"), expected)


def test_unmatched_rows_are_not_shuffled(spark, settings):
    settings(
        {
            BROADCAST_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    input_df = materialize(spark.range(0, 1000, 1, 1), "rows")
    results_df = spark.range(100).withColumn("result", lit(True))
    joined_df = sieve.join_back(input_df, [col("id")], results_df, "left")
    rows = joined_df.select("result", spark_partition_id()).collect()
    assert len(rows) == 1000
    assert len({partition_id for result, partition_id in rows if result}) > 1
    assert len({partition_id for result, partition_id in rows if not result}) == 1


def test_saturated_bloom_filter_does_not_affect_line_dedup(
    spark, tiny_broadcasts, monkeypatch
):
    monkeypatch.setattr(sieve, "_FILTER_BITS", 64)
    result_df = remove_repeated_lines(make_documents_df(spark, families()))
    assert_same_rows(result_df.collect(), reference_line_dedup(families()))
