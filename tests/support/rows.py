"""Builders for small input rows with valid defaults. All names and values are synthetic."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coldcount.operators.validation import Reports
from coldcount.schemas import (
    FACT_SCHEMA,
    REPORT_FILES_SCHEMA,
    REPORT_ROWS_SCHEMA,
    REPORT_TITLES,
)
from coldcount.sources.tables import INPUT_SCHEMAS

HEADER = list(REPORT_TITLES.values())
MARCH_11, MARCH_12, MARCH_13 = (date(2026, 3, day) for day in (11, 12, 13))


def make_raw_row(**cells):
    """Build a valid raw row dated 11 March 2026. Keyword overrides omit the `raw_` prefix."""
    defaults = {
        "updated": "2026-03-11 08:30:00",
        "company": "Acme",
        "warehouse": "ZORVALIN PLANTA DISPONIBLE",
        "location": "01,01,01,01",
        "code": "PT-1",
        "qty": "54",
        "kg": "540",
        "lot": "L-1",
        "expiry": "25/03/2028",
        "made": "25/02/2026",
        "product": "MANGO ORGÁNICO CUBOS 10KG",
    }
    return {f"raw_{name}": value for name, value in (defaults | cells).items()}


def report_file(name, **overrides):
    return {
        "source_file": name,
        "arrived_at": datetime(2026, 3, 11, 12),
        "header": HEADER,
    } | overrides


def number_sheet_rows(name, rows):
    """Add the source file `name` and a sheet row number, starting at 2, to each row."""
    return [
        {"source_file": name, "sheet_row": n} | row
        for n, row in enumerate(rows, start=2)
    ]


def make_pallet(day=MARCH_11, **columns):
    """Build a fact row without its row number and ID, which `with_ids` adds."""
    return {
        "fecha_corte": day,
        "cliente": "Acme",
        "almacen": "ZORVALIN",
        "estado_producto": "DISPONIBLE",
        "camara": "CÁMARA 01",
        "rack": 1,
        "nivel": 1,
        "posicion": 1,
        "codigo": "PT-1",
        "cantidad_cajas": 54,
        "toneladas": 0.54,
        "lote": "L-1",
        "fecha_fabricacion": date(2026, 2, 25),
        "fecha_caducidad": date(2028, 3, 25),
        "producto": "MANGO",
        "presentacion": "CUBOS 10KG",
        "tipo_produccion": "ORGÁNICO",
        "fecha_key": f"{day:%Y%m%d}",
        "cliente_key": "ACME",
        "producto_key": "PT-1",
        "ubicacion_key": "CAM01-R001-N01-P01",
        "almacen_grupo": "ZORVALIN",
        "tipo_ubicacion": "POSICION",
        "pallets": 1,
        "source_file": f"count {day}.xlsx",
    } | columns


def with_ids(pallets):
    return [
        {
            "source_row_num": n,
            "snapshot_row_id": hashlib.sha1(str(n).encode()).hexdigest(),
        }
        | row
        for n, row in enumerate(pallets, start=2)
    ]


def make_chamber(number, racks, levels, positions, operational=1):
    return {
        "camara": f"CÁMARA {number:02}",
        "racks": racks,
        "niveles": levels,
        "posiciones": positions,
        "camara_orden": number,
        "es_operativa": operational,
        "es_estructural": 1,
    }


def make_ledger_entry(
    name, status, time="2026-03-11 09:00:00", day="2026-03-11", note=""
):
    return {
        "archivo_original": name,
        "fecha_archivo": day,
        "fecha_procesamiento": time,
        "estado": status,
        "observacion": note,
    }


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_fact_df(spark, pallets):
    return make_df(spark, FACT_SCHEMA, with_ids(pallets))


def make_reports(spark, rows_by_file):
    """Build staged reports with complete headers."""
    rows = [
        row
        for name, file_rows in rows_by_file.items()
        for row in number_sheet_rows(name, file_rows)
    ]
    files_df = make_df(spark, REPORT_FILES_SCHEMA, map(report_file, rows_by_file))
    return Reports(files_df, make_df(spark, REPORT_ROWS_SCHEMA, rows))


def write_tables(folder, **tables):
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def list_data_files(folder):
    """Return the data files under `folder`. Spark generates new file names on every write."""
    return set(Path(folder).rglob("part-*"))
