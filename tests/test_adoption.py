"""Tests for importing desktop tool history and verifying stored history. Corruption is synthetic."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coldcount.analytics.history_audit import verify_history
from coldcount.plans.load import import_history
from coldcount.queries import loads
from coldcount.schemas import DESKTOP_FILES_SCHEMA, LEDGER_SCHEMA
from coldcount.sources.tables import read_input
from tests.support.compare import assert_same_rows, rows_of
from tests.support.desktop import reference_adopted_rows, make_snapshot_file
from tests.support.rows import (
    MARCH_11,
    MARCH_12,
    MARCH_13,
    make_ledger_entry,
    make_fact_df,
    make_df,
    make_pallet,
)


def table(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def compute_row_id(row):
    lineage = f"{row['fecha_corte']}|{row['source_file']}|{row['source_row_num']}"
    return hashlib.sha1(lineage.encode()).hexdigest()


def keys(row):
    chamber = (row["camara"] or "").upper()
    slot = [row[c] for c in ("rack", "nivel", "posicion")]
    has_slot = chamber.startswith("CÁMARA") and None not in slot and min(slot) >= 0
    chamber_number = chamber.replace("CÁMARA", "").strip().rjust(2, "0")
    return {
        "fecha_key": f"{row['fecha_corte']:%Y%m%d}",
        "cliente_key": row["cliente"] and row["cliente"].upper(),
        "producto_key": row["codigo"].upper(),
        "ubicacion_key": (
            "CAM{}-R{:03}-N{:02}-P{:02}".format(chamber_number, *slot)
            if has_slot
            else None
        ),
    }


def reference_verification(fact_rows):
    rows_by_date = defaultdict(list)
    for row in fact_rows:
        rows_by_date[row["fecha_corte"]].append(row)
    for day, rows in rows_by_date.items():
        row_numbers = {row["source_row_num"] for row in rows}
        source_count = len({row["source_file"] for row in rows})
        error_counts = (
            len(set(range(2, max(row_numbers) + 1)) - row_numbers),
            sum(row["snapshot_row_id"] != compute_row_id(row) for row in rows),
            sum(row | keys(row) != row for row in rows),
        )
        yield day, len(
            rows
        ), source_count, *error_counts, source_count == 1 and not any(error_counts)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_history_import_and_verification_match_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    imported_rows = list(reference_adopted_rows(table(folder, "desktop_snapshots")))
    assert_same_rows(
        loads.adopt_history(spark, folder).collect(), map(dict.values, imported_rows)
    )

    history_rows = table(folder, "fact_history")
    existing_dates = {row["fecha_corte"] for row in history_rows}
    stored_rows = history_rows + [
        row for row in imported_rows if row["fecha_corte"] not in existing_dates
    ]
    assert_same_rows(
        loads.verify_stored_history(spark, folder).collect(),
        reference_verification(stored_rows),
    )


def test_import_reports_rejected_files_and_deduplicates_ledger(
    spark, odd_dir, outputs, capacity
):
    def run_import(snapshots_df, file_name):
        ledger_df = make_df(
            spark, LEDGER_SCHEMA, [make_ledger_entry(file_name, "PROCESADO")]
        )
        return import_history(outputs, snapshots_df, ledger_df, capacity)

    path = "fecha_corte=2026-03-12/data.parquet"
    valid_files = [
        {
            "file_path": path,
            "content": make_snapshot_file([make_pallet(MARCH_12, cliente="First")]),
        }
    ]
    run_import(make_df(spark, DESKTOP_FILES_SCHEMA, valid_files), "first.xlsx")
    for _ in range(2):
        results_df = run_import(
            read_input(spark, odd_dir, "desktop_snapshots"), "second.xlsx"
        )
    reasons = [reason for _, reason in rows_of(results_df, "file_path", "reason")]
    assert reasons == [
        "OK",
        *["UNREADABLE"] * 2,
        *["NO_DATE"] * 2,
        "OK",
        *["WRONG_DATE"] * 2,
    ]
    assert rows_of(outputs.warehouse.read_dates([MARCH_12]), "cliente") == [("First",)]
    assert ("First",) in rows_of(outputs.warehouse.read_table("dim_cliente"), "cliente")
    assert rows_of(outputs.ledger.read(), "archivo_original") == [
        ("first.xlsx",),
        ("second.xlsx",),
    ]


def test_verify_history_counts_each_corruption_type(spark):
    def make_row_with_id(day, row_num, **columns):
        row = make_pallet(day, source_row_num=row_num, **columns)
        return row | {"snapshot_row_id": compute_row_id(row)}

    rows = [
        make_row_with_id(MARCH_11, 2),
        make_row_with_id(MARCH_11, 3, cliente=None, cliente_key=None),
        make_row_with_id(MARCH_12, 1, source_file="other"),
        make_row_with_id(MARCH_12, 3, source_file="other", cliente=None, rack=2),
        make_row_with_id(MARCH_12, 3) | {"snapshot_row_id": "stale"},
        make_row_with_id(MARCH_12, 100_000),
        make_row_with_id(MARCH_13, -5),
    ]
    assert rows_of(verify_history(make_fact_df(spark, rows))) == [
        (MARCH_11, 2, 1, 0, 0, 0, True),
        (MARCH_12, 4, 2, 99_997, 1, 1, False),
        (MARCH_13, 1, 1, 0, 0, 0, True),
    ]
