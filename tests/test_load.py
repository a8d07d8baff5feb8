"""Tests for incremental loads across multiple runs and for warehouse maintenance jobs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from coldcount.analytics.summaries import distinct_lots
from coldcount.operators.dimensions import CUSTOMERS, diff_members
from coldcount.plans import maintenance
from coldcount.plans.load import LoadSummary, LoadStage, Outputs, run_load
from coldcount.sources import parquet
from coldcount.sources.inbox import StagedReports
from coldcount.sources.warehouse import FACT_TABLE
from tests.support.compare import rows_of
from tests.support.rows import (
    MARCH_11,
    MARCH_12,
    MARCH_13,
    make_fact_df,
    make_pallet,
    make_raw_row,
    make_reports,
    list_data_files,
)

RUN_TIME = datetime(2026, 3, 14, 6)
MIXED_INBOX = {
    "a.xlsx": [make_raw_row(company="Superseded")],
    "b.xlsx": [make_raw_row(), make_raw_row(code=None), make_raw_row()],
    "c.xlsx": [make_raw_row(qty="-1", kg="-1")],
    "d.xlsx": [make_raw_row(updated="3/12/2026")],
    "e.xlsx": [],
}


def load(outputs, capacity, rows_by_file, **options):
    inbox = StagedReports(make_reports(capacity.sparkSession, rows_by_file))
    return run_load(inbox, outputs, capacity, run_time=RUN_TIME, **options)


def get_source_files_by_date(outputs):
    return dict(rows_of(outputs.warehouse.read_fact(), "fecha_corte", "source_file"))


def collect_all_outputs(outputs):
    warehouse = outputs.warehouse
    tables = [warehouse.read_fact(), outputs.review.read(), outputs.ledger.read()]
    tables += [outputs.findings.read()]
    return list(map(rows_of, [*tables, *warehouse.read_dimensions()]))


def list_partition_files(warehouse, day):
    return list_data_files(Path(warehouse.path(FACT_TABLE), f"fecha_corte={day}"))


@pytest.fixture(scope="module")
def undisturbed(spark, capacity, tmp_path_factory):
    outputs = Outputs.under(spark, str(tmp_path_factory.mktemp("site")))
    return outputs, load(outputs, capacity, MIXED_INBOX)


def test_single_run_writes_all_outputs(undisturbed):
    outputs, summary = undisturbed
    assert summary == LoadSummary(
        processed=3, errors=2, skipped=0, dates=(MARCH_11, MARCH_12)
    )
    assert get_source_files_by_date(outputs) == {MARCH_11: "b.xlsx", MARCH_12: "d.xlsx"}
    assert rows_of(outputs.warehouse.read_table("dim_cliente")) == [("ACME", "Acme")]
    assert outputs.review.read().count() == 3
    ledger_df = outputs.ledger.read()
    assert rows_of(
        ledger_df.drop("fecha_procesamiento", "archivo_csv_salida", "observacion")
    ) == [
        ("a.xlsx", "2026-03-11", "PROCESADO", "inventario_11-03-2026.xlsx"),
        ("b.xlsx", "2026-03-11", "PROCESADO", "inventario_11-03-2026.xlsx"),
        ("c.xlsx", "2026-03-11", "ERROR_NEGATIVOS", ""),
        ("d.xlsx", "2026-03-12", "PROCESADO", "inventario_12-03-2026.xlsx"),
        ("e.xlsx", "", "ERROR", ""),
    ]
    assert set(rows_of(ledger_df, "fecha_procesamiento")) == {("2026-03-14 06:00:00",)}
    assert [
        note for _, note in rows_of(ledger_df, "archivo_original", "observacion")[:2]
    ] == [
        "OK: superseded by b.xlsx",
        "OK: stored 2 row(s) in fecha_corte=2026-03-11",
    ]


def test_rerun_recovers_from_interruption_at_any_stage(outputs, capacity, undisturbed):
    for failing_stage in LoadStage:

        def fail_at_stage(stage, failing_stage=failing_stage):
            if stage is failing_stage:
                raise InterruptedError

        assert outputs.ledger.read().isEmpty()
        with pytest.raises(InterruptedError):
            load(outputs, capacity, MIXED_INBOX, on_progress=fail_at_stage)
    assert collect_all_outputs(outputs) == collect_all_outputs(undisturbed[0])


def test_restart_rewrites_only_partitions_with_changed_report_or_outputs(
    outputs, capacity
):
    def fail_after_snapshots_stored(stage):
        if stage is LoadStage.SNAPSHOTS_STORED:
            raise InterruptedError

    inbox = {
        f"{day}.xlsx": [make_raw_row(updated=str(day))]
        for day in (MARCH_11, MARCH_12, MARCH_13)
    }
    with pytest.raises(InterruptedError):
        load(outputs, capacity, inbox, on_progress=fail_after_snapshots_stored)
    files_before = list_partition_files(outputs.warehouse, MARCH_11)
    inbox[f"{MARCH_12}.xlsx"] = [make_raw_row(updated=str(MARCH_12), company="Edited")]
    for file in list_data_files(
        Path(outputs.review.path, "export_name=inventario_13-03-2026")
    ):
        file.unlink()

    assert load(outputs, capacity, inbox).dates == (MARCH_11, MARCH_12, MARCH_13)
    assert list_partition_files(outputs.warehouse, MARCH_11) == files_before
    expected = [(MARCH_11, "Acme"), (MARCH_12, "Edited"), (MARCH_13, "Acme")]
    for df in (outputs.warehouse.read_fact(), outputs.review.read()):
        assert rows_of(df, "fecha_corte", "cliente") == expected


def test_backlog_above_name_filter_limit_produces_same_outputs(
    outputs, capacity, undisturbed, monkeypatch
):
    monkeypatch.setattr("coldcount.sources.inbox._MAX_FILTER_NAMES", 2)
    load(outputs, capacity, MIXED_INBOX)
    assert collect_all_outputs(outputs) == collect_all_outputs(undisturbed[0])


def test_empty_inbox_writes_nothing(outputs, capacity, tmp_path):
    assert load(outputs, capacity, {}) == LoadSummary(processed=0, errors=0, skipped=0)
    assert not any(tmp_path.iterdir())


def test_rerun_skips_loaded_file_names_and_retries_failed_files(outputs, capacity):
    load(
        outputs,
        capacity,
        {"a.xlsx": [make_raw_row()], "b.xlsx": [make_raw_row(qty="-1")]},
    )
    files_before = list_data_files(outputs.warehouse.root)

    edited_inbox = {
        "a.xlsx": [make_raw_row(updated="2026-03-12")],
        "b.xlsx": [make_raw_row(code=None)],
    }
    assert load(outputs, capacity, edited_inbox) == LoadSummary(
        processed=0, errors=1, skipped=1
    )
    assert list_data_files(outputs.warehouse.root) == files_before

    load(outputs, capacity, edited_inbox | {"b.xlsx": [make_raw_row()]})
    assert get_source_files_by_date(outputs) == {MARCH_11: "b.xlsx"}
    assert rows_of(outputs.ledger.read(), "archivo_original", "estado") == [
        ("a.xlsx", "PROCESADO"),
        ("b.xlsx", "ERROR"),
        ("b.xlsx", "ERROR_NEGATIVOS"),
        ("b.xlsx", "PROCESADO"),
    ]


def test_later_run_overwrites_snapshot_and_force_restores_file_name_precedence(
    outputs, capacity
):
    load(
        outputs,
        capacity,
        {
            "b.xlsx": [make_raw_row()] * 3,
            "removed.xlsx": [make_raw_row(updated="2026-03-12")],
        },
    )
    original_rows = rows_of(outputs.warehouse.read_fact())

    inbox = {"a.xlsx": [make_raw_row()], "b.xlsx": [make_raw_row()] * 3}
    load(outputs, capacity, inbox)
    assert rows_of(outputs.warehouse.read_fact(), "source_file") == [
        ("a.xlsx",),
        ("removed.xlsx",),
    ]

    assert load(outputs, capacity, inbox, force=True).processed == 2
    assert rows_of(outputs.warehouse.read_fact()) == original_rows
    assert outputs.ledger.read().count() == 5


def test_retry_overwrites_findings_per_file(outputs, capacity):
    inbox = {
        "a.xlsx": [
            make_raw_row(qty="-0.5"),
            make_raw_row(qty="-1", kg="-1"),
            make_raw_row(code=None, qty="0.5"),
        ],
        "b.xlsx": [make_raw_row(location="01,1.5,1,1")],
        "undated.xlsx": [make_raw_row(updated=None, qty="-1")],
    }
    load(outputs, capacity, inbox)
    assert outputs.warehouse.has_dimensions()
    load(outputs, capacity, {"a.xlsx": inbox["a.xlsx"]})
    findings_df = outputs.findings.read().drop("fecha_corte", "raw_code", "raw_product")
    assert rows_of(findings_df) == [
        ("a.xlsx", 2, "Cantidad", "FRACTION", -0.5, 1, 1),
        ("a.xlsx", 2, "Cantidad", "NEGATIVE", -0.5, 2, 3),
        ("a.xlsx", 3, "Cantidad", "NEGATIVE", -1.0, 2, 3),
        ("a.xlsx", 3, "Presentación", "NEGATIVE", -1.0, 1, 3),
        ("b.xlsx", 2, "Rack", "FRACTION", 1.5, 1, 1),
    ]
    load(outputs, capacity, {"a.xlsx": [make_raw_row()]})
    assert rows_of(outputs.findings.read_counts()) == [
        ("b.xlsx", "FRACTION", "Rack", 1),
        ("b.xlsx", "FRACTION", "TOTAL", 1),
    ]


def test_incremental_load_reads_only_changed_partitions_and_matches_rebuild(
    spark, outputs, capacity
):
    warehouse = outputs.warehouse
    load(
        outputs,
        capacity,
        {
            "a": [make_raw_row(company=None)],
            "b": [make_raw_row(updated="3/12/2026", code="Old")],
        },
    )
    warehouse.import_history(
        make_fact_df(spark, [make_pallet(MARCH_13, cliente="Imported")])
    )
    # Deliberately corrupt this partition so that the load fails if it reads it.
    (partition_file,) = list_partition_files(warehouse, MARCH_11)
    original_bytes = partition_file.read_bytes()
    partition_file.write_bytes(b"not Parquet")
    load(
        outputs,
        capacity,
        {
            "c": [make_raw_row(updated="3/12/2026")],
            "d": [make_raw_row(updated="4/1/2026")],
        },
    )
    partition_file.write_bytes(original_bytes)

    updated_dimensions = list(map(rows_of, warehouse.read_dimensions()))
    assert updated_dimensions == list(
        map(rows_of, maintenance.refresh_dimensions(warehouse, capacity))
    )
    assert list(map(len, updated_dimensions[:3])) == [3, 1, 4]


def test_restate_rewrites_only_recounted_partitions(spark, outputs):
    warehouse = outputs.warehouse
    warehouse.import_history(
        make_fact_df(spark, [make_pallet(), make_pallet(), make_pallet(MARCH_12)])
    )
    files_before = list_partition_files(warehouse, MARCH_12)
    rows_by_file = {
        "recount": [make_raw_row()],
        "failed recount": [make_raw_row(updated="2026-03-12", qty="-1")],
        "new date": [make_raw_row(updated="2026-03-13")],
    }
    assert maintenance.restate_snapshots(
        warehouse, make_reports(spark, rows_by_file)
    ) == [MARCH_11]
    source_files = rows_of(warehouse.read_fact(), "source_file")
    assert source_files == [("count 2026-03-12.xlsx",), ("recount",)]
    assert list_partition_files(warehouse, MARCH_12) == files_before


def test_recode_rewrites_only_affected_partitions_and_is_idempotent(
    spark, outputs, capacity
):
    warehouse = outputs.warehouse
    no_location = {"ubicacion_key": None, "tipo_ubicacion": "SIN_UBICACION"}
    pallets = [
        make_pallet(camara="04", **no_location),
        make_pallet(camara="4", **no_location),
        make_pallet(MARCH_12),
    ]
    warehouse.import_history(make_fact_df(spark, pallets))
    files_before = list_partition_files(warehouse, MARCH_12)

    assert rows_of(maintenance.recode_chambers(warehouse, capacity), "old_camara") == [
        ("04",)
    ]
    pallets[0] = make_pallet(camara="CÁMARA 04", ubicacion_key="CAM04-R001-N01-P01")
    assert rows_of(warehouse.read_fact()) == rows_of(make_fact_df(spark, pallets))
    assert list_partition_files(warehouse, MARCH_12) == files_before
    assert maintenance.recode_chambers(warehouse, capacity).isEmpty()


def test_recode_rerun_recovers_from_interrupted_partition_swap(
    spark, outputs, capacity, monkeypatch
):
    warehouse = outputs.warehouse
    warehouse.import_history(
        make_fact_df(spark, [make_pallet(camara="04"), make_pallet()])
    )

    def delete_partition_files_and_fail(*_):
        for file in list_partition_files(warehouse, MARCH_11):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(parquet, "replace_partitions", delete_partition_files_and_fail)
        maintenance.recode_chambers(warehouse, capacity)
    maintenance.recode_chambers(warehouse, capacity)
    assert rows_of(warehouse.read_fact(), "camara") == [("CÁMARA 01",), ("CÁMARA 04",)]


def test_dimension_merge_matches_full_rebuild(spark, outputs, capacity):
    warehouse = outputs.warehouse
    history_rows = [
        make_pallet(cliente="gone"),
        make_pallet(cliente=None),
        make_pallet(MARCH_12, cliente=None),
    ]
    history_df = make_fact_df(spark, history_rows)
    incoming_df = make_fact_df(spark, [make_pallet(cliente="")])
    warehouse.import_history(history_df)
    maintenance.refresh_dimensions(warehouse, capacity)

    changes_df = maintenance.merge_dimensions(
        warehouse, history_df, incoming_df, [MARCH_11]
    )
    assert rows_of(
        changes_df.filter("dimension = 'dim_cliente'"), "member_name", "change"
    ) == [
        ("", "ADDED"),
        ("gone", "REMOVED"),
        (None, "KEPT"),
    ]
    rerun_changes_df = maintenance.merge_dimensions(
        warehouse, history_df, incoming_df, [MARCH_11]
    )
    assert set(rows_of(rerun_changes_df, "change")) == {("KEPT",)}

    merged_dimensions = list(map(rows_of, warehouse.read_dimensions()))
    warehouse.import_history(incoming_df)
    assert (
        list(map(rows_of, maintenance.refresh_dimensions(warehouse, capacity)))
        == merged_dimensions
    )


def test_merging_new_date_does_not_read_history(spark):
    stored_df = make_fact_df(spark, [make_pallet()])
    incoming_df = make_fact_df(spark, [make_pallet(MARCH_12, cliente="new")])
    unreadable_df = stored_df.withColumn(
        "cliente", raise_error("history was read").cast("string")
    )
    changes_df = diff_members(
        CUSTOMERS, stored_df, incoming_df, stored_df.limit(0), unreadable_df
    )
    assert rows_of(changes_df, "cliente", "change") == [
        ("Acme", "KEPT"),
        ("new", "ADDED"),
    ]


def test_lot_sketches_are_overwritten_per_snapshot_date(spark, outputs):
    initial_df = make_fact_df(
        spark,
        [make_pallet(lote="a"), make_pallet(lote="b"), make_pallet(MARCH_12, lote="b")],
    )
    maintenance.store_lot_sketches(outputs.warehouse, initial_df)
    sketches_df = maintenance.store_lot_sketches(
        outputs.warehouse, make_fact_df(spark, [make_pallet(lote="")])
    )
    assert set(rows_of(distinct_lots(sketches_df), "pallet_rows", "lots")) == {(1, 1)}
