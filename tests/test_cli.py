"""End-to-end CLI tests of the daily workflow, using workbook files on disk."""

import json
from pathlib import Path

import pytest

from coldcount.cli import main
from coldcount.plans.maintenance import refresh_dimensions
from coldcount.plans.reports import REPORTS
from coldcount.queries.catalogue import QUERIES
from coldcount.queries.statements import has_statement
from coldcount.site_profile import DEFAULT_PROFILE
from coldcount.sources.tables import read_capacity, read_history
from coldcount.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, connect, rows_of
from tests.support.desktop import make_snapshot_file
from tests.support.rows import make_fact_df, make_pallet, make_raw_row, list_data_files
from tests.support.workbooks import make_workbook

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
CAPACITY_ARGS = ("--capacity", EXAMPLES_DIR / "chambers.csv")


def run_cli(*args):
    main(list(map(str, args)))


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "conteo #1 100%.xlsx").write_bytes(
        make_workbook([make_raw_row(), make_raw_row(location="04,1,1,1")])
    )
    (folder / "almacén.XLSX").write_bytes(
        make_workbook([make_raw_row(updated="2026-03-12"), make_raw_row(qty="-54")])
    )
    return folder


def test_load_check_correct_and_report(spark, inbox, outputs, tmp_path, capsys):
    root = tmp_path / "site"
    profile_args = ("--profile", EXAMPLES_DIR / "site.json")
    run_cli("load", inbox, root, *CAPACITY_ARGS, *profile_args)
    summary = json.loads(capsys.readouterr().out)
    assert summary == {
        "processed": 1,
        "errors": 1,
        "skipped": 0,
        "dates": ["2026-03-11"],
    }
    assert outputs.warehouse.read_table("dim_ubicacion").count() == 1659

    def read_findings(table):
        findings_df = spark.read.csv(str(root / "findings" / table), header=True)
        return rows_of(findings_df, "source_file", "sheet_row", "value")

    assert read_findings("to_correct") == [("almacén.XLSX", "3", "-54.0")]
    run_cli("check", inbox, root)
    assert read_findings("negative_cells") == read_findings("to_correct")

    (inbox / "almacén.XLSX").write_bytes(
        make_workbook([make_raw_row(updated="2026-03-12")])
    )
    run_cli("load", inbox, root, *CAPACITY_ARGS, *profile_args)
    summary = json.loads(capsys.readouterr().out)
    assert summary == {
        "processed": 1,
        "errors": 0,
        "skipped": 1,
        "dates": ["2026-03-12"],
    }

    run_cli("report", "slot_occupancy", root, "--out", tmp_path / "occupancy")
    occupancy_df = spark.read.parquet(str(tmp_path / "occupancy")).filter(
        "occupied > 0"
    )
    assert rows_of(occupancy_df, "camara", "free") == [("CÁMARA 01", 749)] * 2 + [
        ("CÁMARA 04", 428)
    ]


def test_watch_handles_special_file_names_and_retries_corrected_workbook(
    inbox, outputs, tmp_path
):
    (inbox / "at 08:30.xlsx").write_bytes(
        make_workbook([make_raw_row(updated="2026-03-13")])
    )
    (inbox / "_stock.xlsx").write_bytes(
        make_workbook([make_raw_row(updated="2026-03-14")])
    )
    for _ in range(2):
        run_cli("watch", inbox, tmp_path / "site", *CAPACITY_ARGS)
    for name in ("almacén.XLSX", "_stock.xlsx"):
        (inbox / name).write_bytes(make_workbook([make_raw_row(updated="2026-03-12")]))
    run_cli("watch", inbox, tmp_path / "site", *CAPACITY_ARGS)

    fact_rows = rows_of(outputs.warehouse.read_fact(), "fecha_corte", "source_file")
    expected_files = ["conteo #1 100%.xlsx"] * 2 + [
        "almacén.XLSX",
        "at 08:30.xlsx",
        "_stock.xlsx",
    ]
    assert [name for _, name in fact_rows] == expected_files
    assert (
        rows_of(outputs.ledger.read(), "estado")
        == [("ERROR_NEGATIVOS",)] + [("PROCESADO",)] * 4
    )


def test_adopt_imports_ledger_and_snapshots_with_matching_partition_date(
    spark, outputs, tmp_path, capsys
):
    pallets = [make_pallet(ubicacion_key=None, fecha_caducidad=None)]
    for day in (11, 12):
        partition_dir = tmp_path / "old" / f"fecha_corte=2026-03-{day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "data.parquet").write_bytes(make_snapshot_file(pallets))
    ledger_path = tmp_path / "entries.csv"
    ledger_path.write_text(
        "estado,archivo_original\nPROCESADO,a.xlsx\n", encoding="utf-8-sig"
    )

    run_cli(
        "adopt", partition_dir.parent, ledger_path, tmp_path / "site", *CAPACITY_ARGS
    )
    assert json.loads(capsys.readouterr().out)["reason"] == "WRONG_DATE"
    assert rows_of(outputs.warehouse.read_fact()) == rows_of(
        make_fact_df(spark, pallets)
    )
    assert rows_of(outputs.ledger.read(), "archivo_original", "estado") == [
        ("a.xlsx", "PROCESADO")
    ]

    files_before = list_data_files(tmp_path / "site")
    run_cli("report", "verify_stored_history", tmp_path / "site")
    assert (
        "2026-03-11" in capsys.readouterr().out
        and list_data_files(tmp_path / "site") == files_before
    )


def test_query_prints_first_rows(spark, odd_dir, capsys):
    run_cli("query", "capacity_totals", odd_dir)
    assert "CÁMARA 118" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (EXAMPLES_DIR.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.import_history(read_history(spark, odd_dir))
    refresh_dimensions(warehouse, read_capacity(spark, odd_dir))
    return warehouse


@pytest.mark.parametrize("name", list(filter(has_statement, REPORTS)))
def test_warehouse_reports_match_reference_sql(stored, odd_dir, name):
    assert_matches_sql(REPORTS[name](stored, DEFAULT_PROFILE), connect(odd_dir), name)
