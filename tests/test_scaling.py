"""Tests for data skew handling and query plan structure."""

import re
from itertools import accumulate
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from coldcount.analytics import summaries
from coldcount.analytics.stock import stock_by
from coldcount.operators.components import group_by_shared_token
from coldcount.operators.lookups import BROADCAST_SETTING, join_lookup, lookup
from coldcount.operators.numbering import with_running_totals
from coldcount.queries.catalogue import QUERIES
from coldcount.scratch import new_scratch_path, get_scratch_root
from coldcount.site_profile import DEFAULT_PROFILE
from coldcount.sources.inbox import StagedReports
from coldcount.sources.tables import read_reports
from tests.support.compare import assert_matches_sql, connect
from tests.support.rows import MARCH_12, make_fact_df, make_pallet


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_running_totals_span_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn("weight", greatest(col("id") % 9, lit(5)))
    rows = with_running_totals(
        df, [desc("weight"), "id"], {"so_far": col("weight")}
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (-row.weight, row.id))
    assert [row.so_far for row in sorted_rows] == list(
        accumulate(row.weight for row in sorted_rows)
    )
    assert len(sorted_rows) == 1000


def test_connected_components_merge_chains_and_hubs_across_batches(
    spark, settings, plan_of, monkeypatch
):
    monkeypatch.setattr("coldcount.operators.components._LINKS_PER_TASK", 20)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    names = [f"n{i:03}" for i in range(400)]
    Random(3).shuffle(names)
    chain = names[:100]
    sorted_chain = sorted(names[100:200])
    hub = names[200:399]
    isolated = names[399:]
    node_tokens = [(name, "hub") for name in hub]
    for path in (chain, sorted_chain):
        node_tokens += [
            (node, left)
            for left, right in zip(path, path[1:])
            for node in (left, right)
        ]

    nodes_df = spark.createDataFrame([(name,) for name in names], "name string")
    tokens_df = spark.createDataFrame(node_tokens, "name string, token string")
    expected = [
        (name, min(group))
        for group in (chain, sorted_chain, hub, isolated)
        for name in group
    ]
    components_df = group_by_shared_token(nodes_df, tokens_df, "name")
    assert not re.search(
        r"E\+\d{3,} B", plan_of(components_df, "cost")
    ), "size estimates compound"
    assert sorted(components_df.collect()) == sorted(expected)
    assert not any(Path(get_scratch_root(spark)).glob("links-*"))


def test_cycle_count_sample_is_unchanged_with_smaller_id_ranges(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(summaries, "_ROWS_PER_ID_RANGE", 1)
    sample_df = QUERIES["cycle_count_sample"](spark, odd_dir)
    assert_matches_sql(sample_df, connect(odd_dir), "cycle_count_sample")


@pytest.mark.parametrize(
    "width, join", [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, settings, plan_of, width, join
):
    settings({BROADCAST_SETTING: "1000"})
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), width))
    assert join in plan_of(spark.range(10).join(lookup(lookup_df), "id", "left"))


@pytest.mark.parametrize("hot", [7, None])
def test_skewed_join_key_is_split_without_aqe(spark, settings, hot):
    settings({BROADCAST_SETTING: "-1", "spark.sql.adaptive.enabled": "false"})
    join_key = (
        when(col("id") % 2 == 0, lit(hot)).otherwise(col("id") % 1000).alias("key")
    )
    skewed_df = spark.range(0, 20_000, 1, 16).select(join_key)
    lookup_df = spark.range(900)
    joined_df = join_lookup(
        skewed_df, lookup_df.withColumn("key", lookup_df.id), ["key"], "left"
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("id"))
        .collect()
    )
    assert max(count for _, count, _ in partition_counts) < 7000
    assert sum(count for _, count, _ in partition_counts) == 20_000
    assert sum(matched for _, _, matched in partition_counts) == (
        19_000 if hot else 9000
    )


@pytest.mark.parametrize(
    "name",
    [
        "star_view",
        "impute_pallet_weight",
        "pallet_weight_outliers",
        "stock_by_customer",
        "ledger_retry_history",
        "load_reconciliation",
    ],
)
def test_large_lookups_are_salted(spark, odd_dir, settings, plan_of, name):
    settings({BROADCAST_SETTING: "-1"})
    assert re.search(
        r"hashpartitioning\(.*_salt", plan_of(QUERIES[name](spark, odd_dir))
    )


def test_ledger_is_filtered_to_inbox_files_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["pending_files"](spark, odd_dir), "simple")
    assert re.search(r"(?s)partial_count.*BroadcastHashJoin [^\n]*LeftSemi", plan)


def test_date_resolution_joins_only_ambiguous_rows(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["resolve_ambiguous_dates"](spark, odd_dir))
    assert re.search(r"Condition : .*RLIKE\(raw_expiry", plan)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_stock_report_prunes_partitions_and_columns(spark, outputs, plan_of):
    outputs.warehouse.import_history(
        make_fact_df(spark, [make_pallet(), make_pallet(MARCH_12)])
    )
    report_df = stock_by(outputs.warehouse.read_fact(), "producto")
    plan = plan_of(report_df.filter(col("fecha_corte") == MARCH_12))
    assert re.search(r"PartitionFilters: .*= 2026-03-12", plan)
    assert (
        "struct<cantidad_cajas:bigint,toneladas:double,producto:string,pallets:bigint>"
        in plan
    )


def test_pending_file_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    inbox = StagedReports(read_reports(spark, odd_dir))
    pending = inbox.open(
        inbox.names().filter("source_file = 'b.xlsx'"), DEFAULT_PROFILE
    )
    assert "EqualTo(source_file,b.xlsx)" in plan_of(pending.rows)


def test_validation_scans_report_rows_once(spark, sample_dir, plan_of):
    assert (
        plan_of(QUERIES["file_outcomes"](spark, sample_dir)).count(
            "report_rows.parquet"
        )
        == 1
    )


def test_input_with_many_splits_is_cleaned_without_a_shuffle(
    spark, sample_dir, settings, plan_of
):
    settings({"spark.sql.files.maxPartitionBytes": "512"})
    assert "hashpartitioning" not in plan_of(
        QUERIES["clean_inventory"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name", ["clean_inventory", "fact_snapshot", "load_reconciliation"]
)
def test_cleaning_avoids_python_udfs_and_fits_jit_method_limit(
    spark, odd_dir, settings, plan_of, name
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "512",
        }
    )
    result_df = QUERIES[name](spark, odd_dir)
    assert not re.search("Python|Arrow", plan_of(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen"))
    assert max(map(int, method_sizes)) < 8000
