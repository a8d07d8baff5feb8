"""Test that shard assignments are complete, contiguous, balanced and deterministic."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from coldcount.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support.compare import assert_same_rows, rows_of
from tests.support.rows import list_data_files


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def sum_bytes_per_shard(assignments):
    totals = Counter()
    for row in assignments:
        totals[row.shard] += row.size
    return totals


def test_splits_heavily_duplicated_text_across_shards(spark):
    hot_text = prose("hot", 25)
    rows = [
        (n, prose(n // 3, n // 3 % 50) + str(n // 3) if n % 3 else hot_text)
        for n in range(9000)
    ]
    assignments = assign_shards(
        make_documents_df(spark, rows), 8, ranges_per_shard=32
    ).collect()
    assert_contiguous_positions(assignments)
    totals = sum_bytes_per_shard(assignments)
    assert totals.keys() == set(range(8))
    assert all(abs(size * 8 / totals.total() - 1) <= 2 / 32 for size in totals.values())
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    assert shards_per_text.pop(hot_text) >= 3
    assert set(shards_per_text.values()) == {1}


def test_assigns_all_edge_case_rows_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumnRenamed("row", "a.`b")
    sharded_df = assign_shards(docs_df, 3)
    assert_contiguous_positions(sharded_df.collect())
    expected = [
        (i, text, len((text or "").encode()) + 1, "key") for i, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(rows_of(sharded_df, "doc_id", "text", "size", "key"), expected)
    assert rows_of(assign_shards(docs_df.repartition(7), 3)) == rows_of(sharded_df)


def test_written_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents_df(spark, [(n, prose(n)) for n in range(200)]),
        f"{tmp_path}/out",
        4,
    )
    files = list_data_files(tmp_path)
    assert {file.parent.name for file in files} == {f"shard={n}" for n in range(4)}
    slots = [pq.ParquetFile(file).read(["slot"])["slot"].to_pylist() for file in files]
    assert sum(map(len, slots)) == 200 and all(part == sorted(part) for part in slots)


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 8).collect() == []
