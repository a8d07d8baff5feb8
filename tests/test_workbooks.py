"""Tests for parsing workbooks from a table or a directory."""

import io
import os
from contextlib import suppress
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from coldcount.operators.validation import file_outcomes
from coldcount.queries import inbox, loads, streams
from coldcount.schemas import INBOX_SCHEMA, REPORT_FILES_SCHEMA, REPORT_ROWS_SCHEMA
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE
from coldcount.sources import xlsx
from coldcount.sources.inbox import WorkbookFolder
from coldcount.sources.workbooks import discover_workbooks, stage_workbook_reports
from tests.support.compare import assert_matches_sql, assert_same_rows, connect, rows_of
from tests.support.rows import make_arrow_table, make_df, make_raw_row
from tests.support.workbooks import (
    DATE_STYLE,
    TIME_STYLE,
    UNIT_STYLE,
    Cell,
    reference_reports,
    make_xlsx_package,
    render_sheet_data,
    make_workbook,
)

SHARED_STRINGS_XML = (
    '<si><t xml:space="preserve"> 007 </t></si>'
    "<si><r><t>MAN</t></r><r><rPr><b/></rPr><t>GO</t></r><rPh><t>man-go</t></rPh></si>"
)


def decoded(content):
    return dict(
        xlsx.first_tab(io.BytesIO(content), frozenset(DEFAULT_PROFILE.null_tokens))
    )


@pytest.mark.parametrize(
    "cell, text",
    [
        (Cell('t="s"', "<v>0</v>"), " 007 "),
        (Cell('t="s"', "<v>1</v>"), "MANGO"),
        ("a & b_x000D_\nc _x005F_x000D_", "a & b\r\nc _x000D_"),
        (Cell("", "<v>540.0</v>"), "540"),
        (Cell("", "<v>0.10000000000000001</v>"), "0.1"),
        (Cell("", "<v>1E-7</v>"), "0.0000001"),
        (Cell("", "<v>1.5E+22</v>"), "15000000000000000000000"),
        (Cell(f's="{UNIT_STYLE}"', "<f>2*3</f><v>6</v>"), "6"),
        (Cell('t="str"', "<f>A1</f><v>1.0</v>"), "1.0"),
        (Cell('t="b"', "<v>1</v>"), "True"),
        (Cell('t="b"', "<v>0</v>"), "False"),
        (Cell(f's="{DATE_STYLE}"', "<v>46092</v>"), "2026-03-11 00:00:00"),
        (Cell(f's="{TIME_STYLE}"', "<v>46092.354166</v>"), "2026-03-11 08:30:00"),
        (Cell(f's="{TIME_STYLE}"', "<v>46092.999999</v>"), "2026-03-12 00:00:00"),
        (Cell(f's="{DATE_STYLE}"', "<v>59</v>"), "1900-02-28 00:00:00"),
        (Cell(f's="{DATE_STYLE}"', "<v>61</v>"), "1900-03-01 00:00:00"),
        (Cell('t="d"', "<v>2026-03-11T08:29:59.7Z</v>"), "2026-03-11 08:30:00"),
        (Cell(f's="{DATE_STYLE}"', "<v>1e12</v>"), None),
        (Cell('t="e"', "<v>#REF!</v>"), None),
        (Cell(f's="{DATE_STYLE}"', ""), None),
        ("N/A", None),
        (" N/A", " N/A"),
    ],
)
def test_decodes_cell_to_text(cell, text):
    assert (
        decoded(make_xlsx_package(render_sheet_data({1: [cell]}), SHARED_STRINGS_XML))[
            1
        ].get(0)
        == text
    )


def test_supports_1904_date_system():
    sheet = render_sheet_data({1: [Cell(f's="{DATE_STYLE}"', "<v>44630</v>")]})
    assert decoded(make_xlsx_package(sheet, from_1904=True)) == {
        1: {0: "2026-03-11 00:00:00"}
    }


def test_infers_missing_cell_references_in_strict_ooxml():
    sheet = '<row r="7"><c r="AA7"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    content = make_xlsx_package(
        sheet, namespace="http://purl.oclc.org/ooxml/spreadsheetml/main"
    )
    assert decoded(content) == {7: {26: "1", 27: "2"}, 8: {0: "3"}}


def corrupt_bytes(content, rng):
    corrupted = bytearray(content)
    for _ in range(rng.randint(1, 4)):
        corrupted[rng.randrange(len(corrupted))] = rng.choice(b'\x00\x0c\x0e09Az"<>/- ')
    return bytes(corrupted)


def test_random_corruption_raises_only_decode_errors():
    # Inject synthetic corruption into either the archive or the XML inside a valid archive.
    cells = [
        "text",
        Cell('t="s"', "<v>1</v>"),
        Cell(f's="{DATE_STYLE}"', "<v>46092.5</v>"),
    ]
    sheet = render_sheet_data({1: cells, 2: cells})
    rng = Random(5)
    for _ in range(1500):
        corrupt_xml_package = make_xlsx_package(
            corrupt_bytes(sheet.encode(), rng).decode(), SHARED_STRINGS_XML
        )
        for content in (
            corrupt_xml_package,
            corrupt_bytes(make_xlsx_package(sheet, SHARED_STRINGS_XML), rng),
        ):
            with suppress(*xlsx.DECODE_ERRORS):
                decoded(content)


def test_maps_columns_by_header_and_isolates_corrupt_workbooks(spark):
    header = ["Lote", None, "Lote", "Nota"]
    sheet = render_sheet_data({1: header, 2: ["a", "x", "b"], 3: [None, "x"], 9: ["c"]})
    # The corrupt workbooks are synthetic test data.
    contents = {
        "sound.xlsx": make_xlsx_package(sheet),
        "blank.xlsx": make_xlsx_package(""),
        "broken late.xlsx": make_xlsx_package(sheet + "<row>"),
        "bad string.xlsx": make_xlsx_package(
            sheet + render_sheet_data({10: [Cell('t="s"', "<v>5</v>")]})
        ),
        "far row.xlsx": make_xlsx_package(sheet + render_sheet_data({10**20: ["d"]})),
        "far column.xlsx": make_xlsx_package(
            '<row r="1"><c r="ZZZZZZZZ1"><v>1</v></c></row>'
        ),
        "empty.xlsx": b"",
    }
    entries = [
        {"file_path": name, "content": content} for name, content in contents.items()
    ]
    files_df, rows_df = stage_workbook_reports(
        discover_workbooks(make_df(spark, INBOX_SCHEMA, entries))
    )
    assert rows_of(rows_df, "source_file", "sheet_row", "raw_lot", "raw_code") == [
        ("sound.xlsx", 2, "a", None),
        ("sound.xlsx", 9, "c", None),
    ]
    assert rows_of(files_df.filter("read_error is null"), "source_file", "header") == [
        ("blank.xlsx", []),
        ("sound.xlsx", ["Lote", None, "Lote", "Nota"]),
    ]
    assert files_df.count() == len(contents)


def test_allows_rows_before_header_and_keeps_last_duplicate_row_number(spark):
    sheet = render_sheet_data({3: ["old"], 2: ["a"], 1: ["Lote"]}) + render_sheet_data(
        {3: ["new"]}
    )
    entries_df = make_df(
        spark,
        INBOX_SCHEMA,
        [{"file_path": "a.xlsx", "content": make_xlsx_package(sheet)}],
    )
    rows_df = stage_workbook_reports(discover_workbooks(entries_df)).rows
    assert rows_of(rows_df, "sheet_row", "raw_lot") == [(2, "a"), (3, "new")]
    assert (
        all(file.endswith(".parquet") for file in rows_df.inputFiles())
        and rows_df.inputFiles()
    )


def test_folder_source_matches_table_source(spark, odd_dir, tmp_path):
    root = tmp_path / "in [box] #1 100%"
    for entry in pq.read_table(Path(odd_dir, "inbox_workbooks.parquet")).to_pylist():
        path = root / entry["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(entry["content"])
    folder = WorkbookFolder(spark, str(root))
    assert rows_of(folder.names()) == rows_of(
        inbox.discover_files(spark, odd_dir), "source_file"
    )
    reports = folder.open(folder.names(), DEFAULT_PROFILE)
    assert rows_of(reports.rows) == rows_of(inbox.ingest_workbooks(spark, odd_dir))


def test_folder_source_opens_only_requested_files(spark, tmp_path):
    for name in ("wanted.xlsx", "loaded.xlsx"):
        (tmp_path / name).write_bytes(make_workbook([make_raw_row()]))
    folder = WorkbookFolder(spark, str(tmp_path))
    requested_df = folder.names().filter("source_file = 'wanted.xlsx'")
    assert rows_of(folder.open(requested_df, DEFAULT_PROFILE).files, "source_file") == [
        ("wanted.xlsx",)
    ]


def test_folder_source_handles_special_file_names_and_isolates_read_errors(
    spark, tmp_path
):
    folder = WorkbookFolder(spark, str(tmp_path))
    assert folder.names().isEmpty()
    (tmp_path / "dir.xlsx").mkdir()
    valid_files = [".hidden.xlsx", "_stock.xlsx", "at 08:30.xlsx", "año 100%25?.xlsx"]
    for name in (
        *valid_files,
        "dir.xlsx/inner.xlsx",
        "vanished.xlsx",
        os.fsdecode(b"latin \xf1.xlsx"),
    ):
        (tmp_path / name).write_bytes(make_workbook([make_raw_row()]))
    (tmp_path / "empty.xlsx").touch()
    with open(tmp_path / "oversized.xlsx", "wb") as sparse_file:
        sparse_file.truncate(3 << 30)
    names_df = checkpoint(folder.names())
    (tmp_path / "vanished.xlsx").unlink()

    outcomes_df = file_outcomes(folder.open(names_df, DEFAULT_PROFILE))
    unreadable_files = [
        "empty.xlsx",
        "latin \ufffd.xlsx",
        "oversized.xlsx",
        "vanished.xlsx",
    ]
    expected = dict.fromkeys(valid_files, "OK") | dict.fromkeys(
        unreadable_files, "UNREADABLE"
    )
    assert dict(rows_of(outcomes_df, "source_file", "reason")) == expected


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def naively_staged(data_dir):
    """Return a connection with staging views of inbox workbooks parsed by the reference reader."""
    connection = connect(data_dir)
    entries = pq.read_table(Path(data_dir, "inbox_workbooks.parquet"))
    files, rows = reference_reports(entries.to_pylist())
    connection.from_arrow(make_arrow_table(REPORT_FILES_SCHEMA, files)).create_view(
        "report_files"
    )
    connection.from_arrow(make_arrow_table(REPORT_ROWS_SCHEMA, rows)).create_view(
        "report_rows"
    )
    return connection


def test_ingest_matches_reference_reader(spark, data_dir, naively_staged):
    expected = naively_staged.execute("SELECT * FROM report_rows").fetchall()
    assert_same_rows(inbox.ingest_workbooks(spark, data_dir).collect(), expected)


def test_manifest_matches_reference_reader(spark, data_dir, naively_staged):
    manifest_df = inbox.workbook_manifest(spark, data_dir)
    assert_matches_sql(manifest_df, naively_staged, "report_manifest")


def test_workbook_load_matches_staged_report_load(spark, data_dir, naively_staged):
    fact_df = loads.workbook_incremental_load(spark, data_dir)
    assert_matches_sql(fact_df, naively_staged, "incremental_load")


def test_load_stores_invalid_cells_of_rejected_workbooks(
    spark, data_dir, naively_staged
):
    findings_df = loads.load_findings(spark, data_dir)
    assert_matches_sql(findings_df, naively_staged, "cells_to_correct")


def test_stream_keeps_last_modified_workbook_per_date(spark, data_dir, naively_staged):
    fact_df = streams.stream_workbook_load(spark, data_dir)
    assert_matches_sql(fact_df, naively_staged, "last_arrived_snapshots")
