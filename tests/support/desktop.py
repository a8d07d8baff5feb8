"""Builder and reference reader for snapshot files in the desktop tool's format."""

import io
import re
from datetime import datetime, time

import pyarrow as pa
import pyarrow.parquet as pq

from coldcount.schemas import DISPLAY_LABELS, FACT_SCHEMA, LONG
from tests.support.rows import make_arrow_table, with_ids


def make_snapshot_file(pallets, **overrides):
    """Return pandas-style Parquet bytes, with a timestamp cut-off and untyped all-null columns.

    `overrides` replace the pallets' columns; a value of None drops the column.
    """
    values = make_arrow_table(FACT_SCHEMA, with_ids(pallets)).to_pydict()
    values["fecha_corte"] = [
        day and datetime.combine(day, time()) for day in values["fecha_corte"]
    ]
    columns = {
        DISPLAY_LABELS.get(n, n): v
        for n, v in (values | overrides).items()
        if v is not None
    }
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def _coerce_value(value, field):
    if isinstance(value, datetime):
        return value.date()
    return int(value) if value is not None and field.dataType == LONG else value


def reference_adopted_rows(entries):
    """Yield fact rows as dictionaries from the valid snapshots among a directory's entries."""
    for entry in entries:
        path_match = re.fullmatch(
            r"fecha_corte=(\d{4}-\d\d-\d\d)/data\.parquet", entry["file_path"]
        )
        try:
            raw_rows = pq.read_table(io.BytesIO(entry["content"])).to_pylist()
        except (pa.ArrowInvalid, OSError):
            continue
        rows = [
            {
                f.name: _coerce_value(row.get(DISPLAY_LABELS.get(f.name, f.name)), f)
                for f in FACT_SCHEMA
            }
            for row in raw_rows
        ]
        dates = {row["fecha_corte"] for row in rows} - {None}
        if path_match and set(map(str, dates)) == {path_match[1]}:
            yield from (row | {"fecha_corte": min(dates)} for row in rows)
