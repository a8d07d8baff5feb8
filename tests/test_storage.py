"""Tests for file storage of the ledger, review exports and warehouse."""

import csv
import io
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    date_add,
    lit,
    raise_error,
    sha1,
    spark_partition_id,
)

from coldcount.plans.maintenance import refresh_dimensions
from coldcount.queries.ledger import read_ledger
from coldcount.schemas import DISPLAY_LABELS, FACT_SCHEMA, LEDGER_SCHEMA
from coldcount.sources import parquet
from coldcount.sources.ledger import Ledger
from coldcount.sources.tables import read_history
from coldcount.sources.warehouse import FACT_TABLE, SnapshotError
from tests.support.compare import assert_same_rows, in_order, rows_of
from tests.support.rows import (
    MARCH_11,
    MARCH_12,
    make_ledger_entry,
    make_fact_df,
    make_df,
    make_pallet,
    list_data_files,
)

# Synthetic values that CSV readers and writers often mishandle.
EDGE_CASE_STRINGS = [
    " a ",
    'b,"c"',
    '""',
    "\\",
    'd\\"',
    "e\r\nf\rg\n",
    "\r",
    "#h",
    "007",
    "null",
    "ñ",
]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_read_ledger_matches_python_csv_reader(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (file["ledger_file"], *(record.get(name) or "" for name in LEDGER_SCHEMA.names))
        for file in pq.read_table(Path(data_dir, "ledger_archive.parquet")).to_pylist()
        for record in csv.DictReader(
            io.StringIO(file["content"].decode("utf-8-sig"), newline="")
        )
    ]
    assert_same_rows(read_ledger(spark, data_dir).collect(), expected)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    notes=st.lists(st.text('a",\\\r\n #\x00ñ', max_size=6), min_size=100, max_size=200)
)
@example(notes=EDGE_CASE_STRINGS)
def test_ledger_notes_round_trip(spark, tmp_path_factory, notes):
    ledger = Ledger(spark, str(tmp_path_factory.mktemp("ledger")))
    ledger.append(
        make_df(
            spark,
            LEDGER_SCHEMA,
            [make_ledger_entry(note, None, note=note) for note in notes],
        )
    )
    actual = rows_of(ledger.read(), "archivo_original", "estado", "observacion")
    assert actual == in_order((note, "", note) for note in notes)


def test_append_preserves_existing_files_and_is_idempotent_per_named_run(
    spark, outputs
):
    ledger = outputs.ledger
    entries_df = make_df(spark, LEDGER_SCHEMA, [make_ledger_entry("a.xlsx", "ERROR")])
    ledger.append(entries_df)
    files_before = list_data_files(ledger.path)
    for _ in range(2):
        ledger.append(entries_df, run="second")
    assert files_before < list_data_files(ledger.path)
    assert ledger.read().count() == 2


def test_ledger_reads_legacy_file_copied_into_directory(spark, outputs):
    outputs.ledger.append(
        make_df(spark, LEDGER_SCHEMA, [make_ledger_entry("a.xlsx", "ERROR")])
    )
    Path(outputs.ledger.path, "old.csv").write_text(
        "estado,archivo_original\r\nPROCESADO,b.xlsx"
    )
    actual = rows_of(outputs.ledger.read(), "archivo_original", "estado")
    assert actual == [("a.xlsx", "ERROR"), ("b.xlsx", "PROCESADO")]


def test_failed_append_leaves_no_entries(spark, outputs):
    entries_df = make_df(spark, LEDGER_SCHEMA, [make_ledger_entry("a.xlsx", "ERROR")])
    with pytest.raises(SparkRuntimeException):
        outputs.ledger.append(
            entries_df.withColumn("estado", raise_error("failed").cast("string"))
        )
    assert outputs.ledger.read().isEmpty()


def test_missing_outputs_read_as_empty(outputs):
    assert outputs.warehouse.read_fact().schema == FACT_SCHEMA
    assert outputs.ledger.read().columns == LEDGER_SCHEMA.names
    for df in (
        outputs.warehouse.read_fact(),
        outputs.ledger.read(),
        outputs.review.read(),
    ):
        assert df.isEmpty()


def test_review_export_preserves_row_order_across_part_files(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr("coldcount.sources.review._SHEET_RECORDS", 7)
    lots = EDGE_CASE_STRINGS * 4
    fact_df = make_fact_df(spark, [make_pallet(lote=lot) for lot in lots])
    outputs.review.write(fact_df.orderBy("snapshot_row_id"))

    part_files = sorted(
        list_data_files(Path(outputs.review.path, "export_name=inventario_11-03-2026"))
    )
    texts = [part.read_bytes().decode() for part in part_files]
    tables = [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]
    assert [len(table) - 1 for table in tables] == [7] * 6 + [2]
    assert (
        len({part.name[:10] for part in part_files}) == 7
    ), "each part has a task of its own"
    assert all(table[0] == list(DISPLAY_LABELS.values()) for table in tables)
    lot_index = list(DISPLAY_LABELS).index("lote")
    assert [record[lot_index] for table in tables for record in table[1:]] == lots
    actual = outputs.review.read().select("record_number", "lote").collect()
    assert sorted(actual) == list(enumerate(lots, start=1))


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_review_export_within_sheet_limit_is_single_file(
    spark, outputs, settings, partitions
):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    outputs.review.write(
        make_fact_df(
            spark, [make_pallet()] * 700 + [make_pallet(MARCH_12)] * 300
        ).repartition(5)
    )
    assert len(list_data_files(outputs.review.path)) == 2


def get_writer_task_ids(output_dir):
    return {file.name.split("-")[1] for file in list_data_files(output_dir)}


def test_review_export_sort_tasks_scale_with_record_count(spark, outputs, monkeypatch):
    monkeypatch.setattr("coldcount.sources.review._RECORDS_PER_TASK", 1)
    num_days = spark.sparkContext.defaultParallelism + 3
    outputs.review.write(
        make_fact_df(
            spark, [make_pallet(MARCH_11 + timedelta(n)) for n in range(num_days)]
        )
    )
    assert len(get_writer_task_ids(outputs.review.path)) == num_days


def test_review_export_overwrites_only_matching_date_partition(spark, outputs):
    outputs.review.write(
        make_fact_df(spark, [make_pallet(), make_pallet(), make_pallet(MARCH_12)])
    )
    outputs.review.write(make_fact_df(spark, [make_pallet(lote="new")]))
    assert rows_of(outputs.review.read(), "export_name", "lote") == [
        ("inventario_11-03-2026", "new"),
        ("inventario_12-03-2026", "L-1"),
    ]


def test_history_round_trips_as_date_partitioned_snappy_parquet(
    spark, odd_dir, outputs
):
    history_df = read_history(spark, odd_dir)
    outputs.warehouse.import_history(history_df)
    assert rows_of(outputs.warehouse.read_fact()) == rows_of(history_df)
    files = list_data_files(outputs.warehouse.path(FACT_TABLE))
    partition_dirs = {
        f"fecha_corte={day}" for (day,) in rows_of(history_df, "fecha_corte")
    }
    assert {file.parent.name for file in files} == partition_dirs
    codecs = {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    }
    assert codecs == {"SNAPPY"}


def make_numbered_pallets_df(spark, num_rows, tasks):
    ids_df = spark.range(num_rows, numPartitions=tasks).select(
        sha1(col("id").cast("string"))
    )
    template_df = make_fact_df(spark, [make_pallet()]).drop("snapshot_row_id")
    return (
        ids_df.toDF("snapshot_row_id")
        .crossJoin(broadcast(template_df))
        .select(FACT_SCHEMA.names)
    )


@pytest.mark.parametrize("grouped", [True, False])
def test_import_shuffles_history_only_if_not_clustered_by_date(spark, outputs, grouped):
    day_offset = spark_partition_id() if grouped else crc32("snapshot_row_id") % 4
    snapshot_date = date_add(lit(MARCH_11), day_offset.cast("int"))
    history_df = make_numbered_pallets_df(spark, 400, tasks=4).withColumn(
        "fecha_corte", snapshot_date
    )
    outputs.warehouse.import_history(history_df)
    fact_dir = outputs.warehouse.path(FACT_TABLE)
    assert len(list_data_files(fact_dir)) == 4
    assert len(get_writer_task_ids(fact_dir)) == (4 if grouped else 1)
    assert rows_of(outputs.warehouse.read_fact()) == rows_of(history_df)


def test_rewrite_limits_rows_sorted_per_task(spark, outputs, settings, monkeypatch):
    monkeypatch.setattr("coldcount.sources.parquet._SORTED_SPLIT_BYTES", 200_000)
    monkeypatch.setitem(parquet.SMALL_ROW_GROUPS, "parquet.block.size", "50000")
    settings({"spark.sql.files.maxPartitionBytes": "1g"})
    outputs.warehouse.rewrite_dates(make_numbered_pallets_df(spark, 30_000, tasks=1))
    files = list_data_files(outputs.warehouse.path(FACT_TABLE))
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 30_000 and max(row_counts) < 15_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", None)],
        [("a", MARCH_11), ("a", None)],
        [("a", MARCH_11), ("a", MARCH_12)],
        [("a", MARCH_11), ("b", MARCH_11)],
        [("a", MARCH_12)],
    ],
    ids=[
        "empty",
        "undated",
        "partly dated",
        "two dates",
        "shared date",
        "undeclared date",
    ],
)
def test_replace_snapshots_rejects_invalid_snapshot_rows(spark, outputs, rows):
    declared_df = make_fact_df(spark, [make_pallet(source_file="a")]).select(
        "source_file", "fecha_corte"
    )
    snapshots_df = make_fact_df(
        spark, [make_pallet(source_file=name, fecha_corte=day) for name, day in rows]
    )
    with pytest.raises(SnapshotError):
        outputs.warehouse.replace_snapshots(snapshots_df, declared_df)
    assert not list_data_files(outputs.warehouse.root)


def test_refresh_dimensions_reflects_stored_history(spark, outputs, capacity):
    warehouse = outputs.warehouse
    refresh_dimensions(warehouse, capacity)
    initial_dims = warehouse.read_dimensions()
    assert [df.count() for df in initial_dims] == [0, 0, 0, 14]

    for names in (["gone"], ["b", None, "a", "B"]):
        warehouse.import_history(
            make_fact_df(spark, [make_pallet(cliente=name) for name in names])
        )
        refreshed_dims = refresh_dimensions(warehouse, capacity)
    customers = pq.read_table(warehouse.path("dim_cliente"))["cliente"]
    assert customers.to_pylist() == ["B", "a", "b", None]
    assert [df.dtypes for df in refreshed_dims] == [df.dtypes for df in initial_dims]
