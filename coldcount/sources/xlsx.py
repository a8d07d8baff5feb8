"""Parse the cells of a workbook's first sheet as text (ECMA-376). Runs in ingest job tasks."""

import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when decoding a corrupt, encrypted or non-XLSX file.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    MemoryError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CONTROL = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_MAX_ROWS, _MAX_COLUMNS = 2**32, 2**14
_SECONDS_PER_DAY = 86_400
# Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
_EXCEL_1900_LEAP_DAY_SERIAL = 60


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Stream the elements matching `tag` without holding the part's whole XML tree in memory."""
    if part is not None:
        with archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _find_date_styles(stylesheet: Element) -> set[str]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in stylesheet.iterfind("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("(?i)[dmyhs]", symbols)
        )
    format_ids = (
        int(style.get("numFmtId", 0))
        for style in stylesheet.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile) -> None:
        main_part = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, main_part)
        root = ElementTree.fromstring(archive.read(main_part))
        self.ns = root.tag.removesuffix("workbook")
        sheet = root.findall("{*}sheets/{*}sheet")[0]
        self.first_tab = parts[
            {key.split("}")[-1]: value for key, value in sheet.items()}["id"]
        ]
        properties = root.findall("{*}workbookPr")
        self.from_1904 = any(
            prop.get("date1904") in ("1", "true") for prop in properties
        )
        shared_strings = _elements(archive, parts.get("sharedStrings"), self.ns + "si")
        self.strings = [self.joined_runs(item) for item in shared_strings]
        stylesheets = _elements(archive, parts.get("styles"), self.ns + "styleSheet")
        self.date_styles = {
            index
            for stylesheet in stylesheets
            for index in _find_date_styles(stylesheet)
        }

    def joined_runs(self, item: Element) -> str:
        runs = [item, *item.findall(self.ns + "r")]
        text = "".join([run.findtext(self.ns + "t", "") for run in runs])
        return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)

    def moment(self, serial: float) -> str | None:
        epoch = datetime(1904, 1, 1) if self.from_1904 else datetime(1899, 12, 30)
        if not self.from_1904 and 0 < serial < _EXCEL_1900_LEAP_DAY_SERIAL:
            serial += 1
        try:
            return str(
                epoch + timedelta(seconds=math.floor(serial * _SECONDS_PER_DAY + 0.5))
            )
        except OverflowError:
            return None

    def text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                [self.joined_runs(item) for item in cell.findall(self.ns + "is")]
            )
        raw_value = cell.findtext(self.ns + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "n" and cell.get("s", "0") in self.date_styles:
            return self.moment(float(raw_value))
        if cell_type == "n":
            return format(Decimal(repr(float(raw_value) + 0.0)), "f").removesuffix(".0")
        if cell_type == "b":
            return str(raw_value.strip() in ("1", "true"))
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value) + timedelta(milliseconds=500)
            return str(timestamp.replace(microsecond=0, tzinfo=None))
        return raw_value


def _parse_column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = index * 26 + int(letter, 36) - 9
    return index - 1


def first_tab(
    file: BinaryIO, null_tokens: frozenset[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and non-null cells by column index. May raise `DECODE_ERRORS`."""
    with zipfile.ZipFile(file) as archive:
        workbook, row_num = _Workbook(archive), 0
        for row in _elements(archive, workbook.first_tab, workbook.ns + "row"):
            row_num, col_index, cells = int(row.get("r", row_num + 1)), -1, {}
            for cell in row.findall(workbook.ns + "c"):
                cell_ref, text = cell.get("r"), workbook.text(cell)
                col_index = _parse_column_index(cell_ref) if cell_ref else col_index + 1
                if text and text not in null_tokens:
                    cells[col_index] = text
            if not 0 < row_num < _MAX_ROWS or max(cells, default=0) >= _MAX_COLUMNS:
                raise ValueError(f"row {row_num} has cells outside the sheet")
            yield row_num, cells
