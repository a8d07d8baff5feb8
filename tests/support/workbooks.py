"""Builders for small xlsx files, and a naive reference reader for testing the ingest job."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np

from coldcount.schemas import RAW_COLUMNS, REPORT_TITLES
from coldcount.site_profile import DEFAULT_PROFILE
from tests.support.rows import HEADER

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
DATE_STYLE, TIME_STYLE, UNIT_STYLE = 1, 2, 3
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0\\ &quot;kg medidos&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class Cell(NamedTuple):
    """A cell's XML attributes and content, for values other than plain text."""

    attributes: str
    content: str


def _render_relationships(*targets):
    relationships = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets, start=1)
    )
    return f"<Relationships>{relationships}</Relationships>"


def _render_cell(address, value):
    if isinstance(value, str):
        value = Cell('t="inlineStr"', f"<is><t>{html.escape(value)}</t></is>")
    return f'<c r="{address}" {value.attributes}>{value.content}</c>'


def render_sheet_data(rows):
    """Render `rows`, a mapping from row number to cells, as XML. None cells are omitted."""
    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            _render_cell(f"{chr(65 + n)}{row_num}", v)
            for n, v in enumerate(cells)
            if v is not None
        )
        + "</row>"
        for row_num, cells in rows.items()
    )


def make_xlsx_package(
    sheet_xml, shared_strings_xml="", from_1904=False, namespace=MAIN_NAMESPACE
):
    """Build a workbook with `sheet_xml` on its first sheet, which is stored after the second."""
    sheets = '<sheet name="Saldos" r:id="rId2"/><sheet name="Notas" r:id="rId1"/>'
    parts = {
        "workbook": (
            "workbook",
            f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets}</sheets>',
        ),
        "worksheets/sheet1": (
            "worksheet",
            f"<sheetData>{render_sheet_data({1: ['Notas']})}</sheetData>",
        ),
        "worksheets/sheet2": ("worksheet", f"<sheetData>{sheet_xml}</sheetData>"),
        "styles": ("styleSheet", _STYLES_XML),
        "sharedStrings": ("sst", shared_strings_xml),
    }
    relationships = _render_relationships(
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _render_relationships(("officeDocument", "xl/workbook.xml"))
        )
        archive.writestr("xl/_rels/workbook.xml.rels", relationships)
        for name, (tag, body) in parts.items():
            opening_tag = (
                f'<{tag} xmlns="{namespace}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            )
            archive.writestr(f"xl/{name}.xml", f"{opening_tag}{body}</{tag}>")
    return buffer.getvalue()


def make_workbook(rows, header=HEADER):
    """Build a stock report workbook from rows created by `make_raw_row`."""
    sheet_rows = [header, *([row[name] for name in RAW_COLUMNS] for row in rows)]
    return make_xlsx_package(render_sheet_data(dict(enumerate(sheet_rows, start=1))))


def _extract_text(xml):
    return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))


def _reference_cell(attributes, body, shared_strings, epoch):
    raw_value = "".join(re.findall("<v>(.*?)</v>", body))
    if 't="inlineStr"' in attributes:
        return _extract_text(body)
    if not raw_value or 't="e"' in attributes:
        return ""
    if 't="s"' in attributes:
        return shared_strings[int(raw_value)]
    if re.search(f's="[{DATE_STYLE}{TIME_STYLE}]"', attributes):
        return str(epoch + timedelta(seconds=round(float(raw_value) * 86400)))
    return np.format_float_positional(float(raw_value), trim="-")


def _reference_sheet(content):
    """Parse the first sheet with regexes. Supports only the layouts used by the test inputs."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.split("/")[-1]: archive.read(name).decode()
            for name in archive.namelist()
        }
    rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_part = re.search(
        rf'Id="{rel_id}"[^>]*/(\w+\.xml)"', parts["workbook.xml.rels"]
    )[1]
    shared_strings = list(
        map(
            _extract_text,
            re.findall("(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")),
        )
    )
    from_1904 = 'date1904="1"' in parts["workbook.xml"]
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    rows = {}
    cell_pattern = r'(?s)<c r="([A-Z])(\d+)"([^>]*?)(?:/>|>(.*?)</c>)'
    for column_letter, row_num, attributes, body in re.findall(
        cell_pattern, parts[sheet_part]
    ):
        value = _reference_cell(attributes, body, shared_strings, epoch)
        if value not in ("", *DEFAULT_PROFILE.null_tokens):
            rows.setdefault(int(row_num), {})[ord(column_letter) - 65] = value
    return rows


def reference_reports(entries):
    """Decode inbox entries sequentially into the expected `report_files` and `report_rows`."""
    files, rows = [], []
    for entry in entries:
        name = entry["file_path"]
        if "/" in name or name.startswith("~$") or not name.lower().endswith(".xlsx"):
            continue
        file_metadata = {"source_file": name, "arrived_at": entry["modified_at"]}
        if not zipfile.is_zipfile(io.BytesIO(entry["content"])):
            files.append(file_metadata | {"read_error": "not a workbook"})
            continue
        sheet = _reference_sheet(entry["content"])
        titles = sheet.pop(1, {})
        header = [titles.get(column) for column in range(max(titles, default=-1) + 1)]
        files.append(file_metadata | {"header": header})
        first_column_by_title = {
            title: column for column, title in reversed(titles.items())
        }
        for row_num, values in sheet.items():
            cells = {
                field: values.get(first_column_by_title.get(title))
                for field, title in REPORT_TITLES.items()
            }
            if any(cells.values()):
                rows.append({"source_file": name, "sheet_row": row_num} | cells)
    return files, rows
