"""The ingest job: decode inbox workbooks into reports with string-typed cells.

A workbook is a non-splittable compressed archive, so decoding is parallelized per file. Rows are
emitted only if the whole workbook decodes, so each task buffers one workbook's shared strings and
the eleven report columns of its sheet, the latter as Arrow batches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit
from pyspark.sql.pandas.types import to_arrow_schema

from coldcount.operators.numbering import with_running_totals
from coldcount.operators.snapshots import load_order
from coldcount.operators.validation import Reports
from coldcount.schemas import (
    REPORT_FILES_SCHEMA,
    REPORT_ROWS_SCHEMA,
    REPORT_TITLES,
    TEXT,
    schema,
)
from coldcount.scratch import checkpoint, materialize
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources import xlsx
from coldcount.sources.folders import open_entry, distribute_entries
from coldcount.sources.parquet import write_table

_HEADER_ROW = 1
_BATCH_ROWS = 10_000
# Each workbook yields a record for sheet row 1, with its header or error, and one per data row.
_DECODED_SCHEMA = schema(
    REPORT_ROWS_SCHEMA, header=REPORT_FILES_SCHEMA["header"].dataType, read_error=TEXT
)


def discover_workbooks(entries: DataFrame) -> DataFrame:
    """Return the inbox's top-level workbooks, excluding `~$` lock files of open spreadsheets."""
    is_workbook = col("file_path").rlike(r"(?i)\A(?!~\$)[^/]*\.xlsx\z")
    return entries.where(is_workbook).withColumnRenamed("file_path", "source_file")


def assign_load_order(workbooks: DataFrame) -> DataFrame:
    """Return each workbook's name, size and position in the load order."""
    sizes = workbooks.select(
        "source_file", length("content").cast("long").alias("size_bytes")
    )
    return with_running_totals(
        checkpoint(sizes), [load_order()], {"load_order": lit(1)}
    )


def _read_header_and_rows(
    file: pa.NativeFile, null_tokens: frozenset[str]
) -> tuple[list, Iterator]:
    rows = xlsx.first_tab(file, null_tokens)
    row_num, titles = next(rows, (_HEADER_ROW, {}))
    if row_num != _HEADER_ROW:
        titles = next((cells for row_num, cells in rows if row_num == _HEADER_ROW), {})
        rows = xlsx.first_tab(file, null_tokens)
    return [
        titles.get(col_index) for col_index in range(max(titles, default=-1) + 1)
    ], rows


def _decode_sheet(
    source_file: str,
    file: pa.NativeFile,
    null_tokens: frozenset[str],
    layout: pa.Schema,
):
    header, rows = _read_header_and_rows(file, null_tokens)
    col_indices = [
        header.index(title) if title in header else None
        for title in REPORT_TITLES.values()
    ]
    data_rows = (
        (row_num, [*map(row.get, col_indices)])
        for row_num, row in rows
        if row_num > _HEADER_ROW
    )
    records = chain(
        [(source_file, _HEADER_ROW, *[None] * len(col_indices), header, None)],
        (
            (source_file, row_num, *cells, None, None)
            for row_num, cells in data_rows
            if any(cells)
        ),
    )
    batches = []
    while chunk := list(islice(records, _BATCH_ROWS)):
        batches.append(
            pa.record_batch([list(column) for column in zip(*chunk)], schema=layout)
        )
    sheet = pa.Table.from_batches(batches)
    # Deduplicate by row number, keeping the last occurrence.
    _, reverse_indices = np.unique(
        sheet["sheet_row"].to_numpy()[::-1], return_index=True
    )
    return (
        sheet
        if len(reverse_indices) == len(sheet)
        else sheet.take(len(sheet) - 1 - reverse_indices)
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], null_tokens: frozenset[str], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source_file, entry in zip(batch[0].to_pylist(), batch[1]):
            try:
                with open_entry(entry) as file:
                    records = _decode_sheet(source_file, file, null_tokens, layout)
            except xlsx.DECODE_ERRORS as error:
                reason = f"{type(error).__name__}: {error}"
                error_record = {
                    "source_file": source_file,
                    "sheet_row": _HEADER_ROW,
                    "read_error": reason,
                }
                records = pa.Table.from_pylist([error_record], layout)
            yield from records.to_batches(_BATCH_ROWS)


def _decode_workbooks(workbooks: DataFrame, profile: SiteProfile) -> DataFrame:
    decoder = partial(
        _decode_batches,
        null_tokens=frozenset(profile.null_tokens),
        layout=to_arrow_schema(_DECODED_SCHEMA),
    )
    return distribute_entries(workbooks, "source_file").mapInArrow(
        decoder, _DECODED_SCHEMA
    )


def _select_data_rows(records: DataFrame) -> DataFrame:
    return records.where(col("sheet_row") > _HEADER_ROW).select(
        REPORT_ROWS_SCHEMA.names
    )


def read_workbook_rows(
    workbooks: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Read the data rows of each readable workbook's first sheet, matching columns by header."""
    return _select_data_rows(_decode_workbooks(workbooks, profile))


def stage_workbook_reports(
    workbooks: DataFrame,
    profile: SiteProfile = DEFAULT_PROFILE,
    folder: str | None = None,
) -> Reports:
    """Decode `workbooks` once and stage them as Parquet in `folder` or the shared scratch folder.

    A workbook that is unreadable or no longer exists yields a file record with a `read_error`.
    """
    decoded = _decode_workbooks(workbooks, profile)
    records = (
        write_table(decoded, folder)
        if folder
        else materialize(decoded, "workbook-cells")
    )
    files = records.where(col("sheet_row") == _HEADER_ROW)
    return Reports(
        files.select("source_file", "header", "read_error"), _select_data_rows(records)
    )
