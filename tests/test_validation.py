"""Tests for file validation, invalid cell reporting and snapshots built from accepted files."""

from datetime import date

from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from coldcount.analytics.report_audits import duplicate_reports
from coldcount.operators.snapshots import build_fact_snapshots, get_latest_file_per_date
from coldcount.operators.validation import (
    filter_accepted,
    file_outcomes,
    negative_cells,
)
from coldcount.plans.staging import quarantine_rejected_reports
from coldcount.schemas import RAW_COLUMNS
from coldcount.sources.tables import read_reports
from tests.support.compare import rows_of
from tests.support.rows import MARCH_11, MARCH_12, MARCH_13, make_raw_row, make_reports


def test_first_matching_rule_determines_file_status(spark, odd_dir):
    actual = {
        row.source_file: (row.estado, row.reason, row.fecha_corte)
        for row in file_outcomes(read_reports(spark, odd_dir)).collect()
    }
    expected = {
        "unreadable.xlsx": ("ERROR", "UNREADABLE", None),
        "null header.xlsx": ("ERROR", "MISSING_COLUMNS", None),
        "two missing.xlsx": ("ERROR", "MISSING_COLUMNS", None),
        "no rows.xlsx": ("ERROR", "NO_DATE", None),
        "no date.xlsx": ("ERROR", "NO_DATE", None),
        "negative.xlsx": ("ERROR_NEGATIVOS", "NEGATIVE", MARCH_11),
        "fraction.xlsx": ("ERROR", "FRACTION", MARCH_12),
        "no codes.xlsx": ("ERROR", "NO_CODES", MARCH_11),
        "uncoded fraction.xlsx": ("PROCESADO", "OK", MARCH_13),
        "dated by footer.xlsx": ("PROCESADO", "OK", date(2026, 1, 2)),
    }
    assert {name: actual[name] for name in expected} == expected
    assert "unlisted.xlsx" not in actual


def test_negative_cells_are_ordered_by_column_then_row(spark):
    rows = [
        make_raw_row(location="01,-2,1,1", code=None),
        make_raw_row(qty="-54", kg="-540"),
        make_raw_row(qty="-1", kg="-0"),
    ]
    cells_df = negative_cells(make_reports(spark, {"a.xlsx": rows}).rows)
    assert rows_of(cells_df, "entry_number", "sheet_row", "column_name", "value") == [
        (1, 3, "Cantidad", -54.0),
        (2, 4, "Cantidad", -1.0),
        (3, 3, "Presentación", -540.0),
        (4, 2, "Rack", -2.0),
    ]


def test_quarantines_all_rows_of_rejected_file(spark, tmp_path):
    reports = make_reports(
        spark,
        {
            "good": [make_raw_row(), make_raw_row(code=None)],
            "bad": [make_raw_row(), make_raw_row(qty="-1")],
        },
    )
    accepted_df, rejected_df = quarantine_rejected_reports(
        reports, str(tmp_path / "quarantine")
    )
    assert rows_of(accepted_df) == rows_of(reports.rows.filter("source_file = 'good'"))
    assert rows_of(rejected_df, "source_file", "reason") == [("bad", "NEGATIVE")] * 2


def test_selects_last_accepted_file_by_name_per_date(spark):
    files = dict.fromkeys(["a.xlsx", "Z.xlsx", "z.xlsx", "É.xlsx"], [make_raw_row()])
    outcomes_df = file_outcomes(
        make_reports(spark, files | {"ü.xlsx": [make_raw_row(qty="-1")]})
    )
    latest_df = get_latest_file_per_date(outcomes_df)
    assert rows_of(latest_df, "source_file", "accepted_files") == [("É.xlsx", 4)]


def test_snapshot_assigns_date_row_numbers_and_keys_to_valid_rows(spark):
    rows = [
        make_raw_row(updated=None, company=" Acme ", code="pt-1"),
        make_raw_row(updated="2026-03-11 08:30:00", code=None),
        make_raw_row(updated="2026-03-10 08:30:00", code=" None "),
        make_raw_row(updated="2026-03-12 08:30:00", company=None),
        make_raw_row(updated="2026-03-12 08:30:00", company="Peña", code="NONE"),
    ]
    reports = make_reports(spark, {"reporte.xlsx": rows})
    fact_df = build_fact_snapshots(
        reports.rows, filter_accepted(file_outcomes(reports))
    )
    actual = rows_of(
        fact_df, "source_row_num", "fecha_key", "cliente_key", "producto_key"
    )
    assert actual == [
        (2, "20260311", "ACME", "PT-1"),
        (3, "20260311", None, "PT-1"),
        (4, "20260311", "PEÑA", "NONE"),
    ]
    first_row = fact_df.filter("source_row_num = 2").first()
    assert first_row.snapshot_row_id == "738c0af48653be3bf149714f195302df096da8d2"


def test_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = {name: lit(value) for name, value in make_raw_row().items()} | {
        "source_file": lit("long.xlsx"),
        "sheet_row": col("id") * 2,
        "raw_lot": col("id").cast("string"),
        "raw_code": when(col("id") % 7 != 0, "PT-1"),
    }
    reports = make_reports(spark, {"long.xlsx": []})._replace(
        rows=spark.range(20_000, 0, -1).withColumns(columns)
    )
    fact_df = build_fact_snapshots(
        reports.rows, filter_accepted(file_outcomes(reports))
    )
    rows = sorted(
        fact_df.select("source_row_num", "lote", spark_partition_id()).collect()
    )
    expected_lots = [str(n) for n in range(1, 20_001) if n % 7]
    assert [row[:2] for row in rows] == list(enumerate(expected_lots, start=2))
    assert len({partition_id for _, _, partition_id in rows}) > 1


def test_hash_collisions_do_not_produce_false_duplicates(spark):
    def hash_with_initial_collision(seed):
        return xxhash64(*RAW_COLUMNS) if seed else lit(0)

    row1 = make_raw_row(lot="1")
    row2 = make_raw_row(lot="2")
    reports = make_reports(
        spark,
        {"a": [row1, row1, row2], "b": [row2, row1, row1], "c": [row1, row2, row2]},
    )
    duplicates_df = duplicate_reports(reports.rows, hash_with_initial_collision)
    assert rows_of(duplicates_df) == [("a", "a", 2, 3), ("b", "a", 2, 3)]
