"""Small edge-case input tables with many nulls, duplicates, ties and malformed values.

All data is synthetic, including the deliberately corrupted text.
"""

from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa

from tests.support.desktop import make_snapshot_file
from tests.support.rows import (
    HEADER,
    make_chamber,
    make_ledger_entry,
    number_sheet_rows,
    make_pallet,
    make_raw_row,
    report_file,
    with_ids,
)
from tests.support.workbooks import make_workbook

# Dirty cell values that don't cause their file to be rejected.
_NON_BLOCKING_CELL_CHOICES = {
    "updated": [
        None,
        "",
        "s/f",
        "2026-03-10",
        "05/03/2026 7:05",
        "13.3.2026",
        "2026-03-12 24:00",
    ],
    "company": [
        None,
        "",
        " ",
        "Acme",
        "\tACME\xa0",
        'Peña, "Sur" \\',
        "dos\nlíneas",
        "a\r\nb",
    ],
    "warehouse": [
        None,
        " ",
        "zorvalin reempaque",
        "Ex Marbruma ZORVALIN",
        "Gelidor",
        " Zorvalín ",
    ],
    "location": [
        *(
            None,
            "",
            ",,,",
            "01,1,1,1",
            " 02 ,\xa02, 1.0,3,-1",
            "04,1,1,1",
            "cámara 4,1,1,2",
        ),
        *(
            "CÁMARA,1,1,1",
            "CÁMARA 118,1234,0,-0",
            "03,1e30,1,1",
            "02,3F,1,1",
            "recepción",
            "03,5",
        ),
    ],
    "code": [None, " ", "nan", " None", "NONE", "PT-1", "pt-1 ", "007", "PT-Ñ"],
    "qty": [
        None,
        "",
        "54",
        "1\xa0200",
        "1,200",
        "+5e1",
        "12d",
        "inf",
        "-0",
        "-",
        "1e999",
        "0x1p3",
    ],
    "kg": [
        None,
        "125",
        "545",
        " 575\t",
        "\xa0540",
        "1 200",
        ".5",
        "5.",
        "NaN",
        "-0.0",
        "1e",
        "٣",
    ],
    "lot": [None, "", " ", "L-1", " L-1", "l-1", "0007"],
    "expiry": [
        None,
        "05/03/2028",
        "03/13/2028",
        "31/02/2028",
        "5/3/28",
        "0001-01-01",
        "1/1/0000",
    ],
    "made": [
        None,
        "2026-9-6 0:30",
        "29.2.2024 7:15:59",
        "29/2/2026",
        "2026/03/05",
        "3-5-2026\n",
    ],
    "product": [
        *(None, "", "MANGO", " fresas\xa0 orgánico  enteras\t"),
        *("OTROS INORGANICO", "PINA (organico)"),
        *(
            "FRESA Y MANGO",
            "piña convencional-organico_x éorganico",
            "PALTA " + "muy larga " * 400,
        ),
    ],
}
_FACT_CHOICES = {
    "cliente_key": [
        *(
            None,
            "",
            "...",
            "ACME",
            "A.C.M.E.",
            "ACMA",
            "FRUTOS PEÑA SA",
            "FRUTOS PENA S.A.",
        ),
        *(
            "FRUTOS PENA SAC",
            "FRUTAS PENA SAC",
            "RUTAS PENA SAC",
            "ABCDEFGHIJ",
            "ABCDEFGHI",
        ),
    ],
    "cliente": [None, "", "Acme", "ACME"],
    "almacen": [None, "ZORVALIN", "ZORVALIN", "ZORVALIN", "Frío"],
    "estado_producto": ["DISPONIBLE", "DISPONIBLE", "REEMPAQUE"],
    "camara": [None, "", "04", "4", "CÁMARA 01", "CÁMARA 01"],
    "rack": [None, 0, 1, 1],
    "cantidad_cajas": [None, 0, 1, 54, 54, 60],
    "toneladas": [None, 0.0, 0.1, 0.2, 0.3, 0.57, 5.4],
    "lote": [None, "", "L-1", "L-1", "L-2", "l-2"],
    "fecha_fabricacion": [None, date(2025, 1, 2), date(2025, 12, 30), date(2026, 2, 1)],
    "fecha_caducidad": [None, date(2026, 1, 1), date(2026, 1, 31), date(2026, 4, 1)],
    "producto": ["MANGO", "MANGO", "OTROS"],
    "presentacion": [None, "", "cubos", "CUBOS"],
    "tipo_produccion": ["ORGÁNICO", "CONVENCIONAL"],
    "producto_key": ["PT-1", "PT-1", "PT-2", "PT-Ñ"],
    "ubicacion_key": [
        None,
        "CAM01-R001-N01-P02",
        "CAM04-R001-N01-P01",
        "CAM09-R001-N01-P01",
    ],
    "almacen_grupo": ["ZORVALIN", "ZORVALIN", "EXTERNOS"],
}
_DAYS = [
    date(2025, 12, 1) + timedelta(n)
    for n in (0, 1, 15, 29, 30, 31, 32, 45, 59, 60, 100, 101)
]


def _sample_values(rng, choices):
    return {name: rng.choice(values) for name, values in choices.items()}


def _make_sheets(rng):
    def make_dirty_rows(report_date):
        return [
            make_raw_row(updated=report_date),
            *(
                make_raw_row(**_sample_values(rng, _NON_BLOCKING_CELL_CHOICES))
                for _ in range(60)
            ),
        ]

    duplicated_rows = make_dirty_rows("2026-03-12")
    return {
        "a #1 100%.xlsx": make_dirty_rows("2026-03-11") * 2,
        "B.XLSX": make_dirty_rows("03/11/2026"),
        "b.xlsx": make_dirty_rows("3-11-2026 8:00"),
        "Última.xlsx": duplicated_rows,
        "z copia.xlsx": [duplicated_rows[0], *reversed(duplicated_rows[1:])],
        "loaded before.xlsx": make_dirty_rows("2026-03-20"),
        "clock change.xlsx": [make_raw_row(updated="2026-09-06 00:30:00")],
        "dated by footer.xlsx": [
            make_raw_row(updated="x"),
            make_raw_row(updated="1/2/2026", code=None),
            make_raw_row(),
        ],
        "negative.xlsx": [
            make_raw_row(qty="- 5", kg=" -3e2"),
            make_raw_row(code=None, location="01,-1,-2.5,-3,-4"),
        ],
        "fraction.xlsx": [
            make_raw_row(updated="2026-03-12", qty="25e-1", location="01,1,1.5,1")
        ],
        "uncoded fraction.xlsx": [
            make_raw_row(updated="2026-03-13"),
            make_raw_row(code=None, qty="2.5"),
        ],
        "no codes.xlsx": [make_raw_row(code="nan", lot=None, company="x")],
        "moved cell.xlsx": [make_raw_row(code="nan", lot="x", company=None)],
        "no date.xlsx": [make_raw_row(updated="2026-02-30", qty="-1")],
        "no rows.xlsx": [],
    }


def _make_staged_tables(rng):
    sheets = _make_sheets(rng)
    arrivals = [
        datetime(2026, 3, 31, 23, 59),
        datetime(2026, 4, 1),
        datetime(2026, 9, 6, 0, 30),
    ]
    files = [report_file(name, arrived_at=rng.choice(arrivals)) for name in sheets]
    files += [
        report_file("unreadable.xlsx", read_error='bad: "zip"\n'),
        report_file("null header.xlsx", header=None),
        report_file(
            "two missing.xlsx", header=[None, "empresa", *HEADER[2:7], *HEADER[:1] * 2]
        ),
    ]
    for name in ("unreadable.xlsx", "two missing.xlsx", "unlisted.xlsx"):
        sheets[name] = [make_raw_row(kg="-1")]
    corrections = [
        ("negative.xlsx", 2, 9, make_raw_row(qty=None)),
        ("negative.xlsx", 2, 8, make_raw_row(qty="-9")),
        ("negative.xlsx", 3, 8, make_raw_row()),
        ("no codes.xlsx", 9, 8, make_raw_row()),
        ("no date.xlsx", 3, 8, make_raw_row()),
        ("b.xlsx", 2, 8, make_raw_row(qty="-1")),
    ]
    return {
        "report_files": files,
        "report_rows": [
            row
            | {
                "sheet_row": (
                    row["sheet_row"] ** 3 - 6 if len(rows) > 9 else row["sheet_row"]
                )
            }
            for name, rows in sheets.items()
            for row in number_sheet_rows(name, rows)
        ],
        "corrected_rows": [
            {
                "source_file": name,
                "sheet_row": row,
                "saved_at": datetime(2026, 7, 1, hour),
            }
            | cells
            for name, row, hour, cells in corrections
        ],
    }


def _make_inbox(rng):
    contents = {
        name: make_workbook(rows)
        for name, rows in _make_sheets(rng).items()
        if len(rows) < 9
    }
    contents |= {
        "a #1 100%.xlsx": make_workbook(
            [
                make_raw_row(),
                make_raw_row(),
                make_raw_row(code="N/A"),
                make_raw_row(lot=" 007 "),
            ]
        ),
        "Última [2].XLSX": make_workbook([make_raw_row(company="<Peña & Co>")]),
        "loaded before.xlsx": make_workbook([make_raw_row(updated="2026-03-20")]),
        "short header.xlsx": make_workbook(
            [make_raw_row()], header=["Lote", None, "Lote"]
        ),
        "cut off.xlsx": make_workbook([make_raw_row()])[:-40],
        "page+1 %20.xlsx": b"<html></html>",
    }
    for ignored_path in ("~$open.xlsx", "year=2025/old.xlsx", "x.xlsx.bak"):
        contents[ignored_path] = make_workbook([make_raw_row()])
    return [
        {
            "file_path": name,
            "modified_at": datetime(2026, 3, 20 - n),
            "content": content,
        }
        for n, (name, content) in enumerate(contents.items())
    ]


def _make_fact_history(rng):
    pallets = [
        make_pallet(day, **_sample_values(rng, _FACT_CHOICES))
        for day in _DAYS
        for _ in range(rng.choice([4, 90, 90]))
    ]
    overrides = {"cliente_key": "SOLO", "toneladas": None, "presentacion": None}
    return with_ids(
        [
            *pallets,
            *pallets[:9],
            make_pallet(
                date(2025, 11, 30), producto_key="PT-8", producto="PIÑA", **overrides
            ),
            make_pallet(date(2026, 3, 11), producto_key="PT-9", **overrides),
        ]
    )


def _make_ledger(rng):
    timestamps = [
        None,
        "",
        "11/03/2026 09:00",
        "2026-02-30 09:00:00",
        "2026-3-11 09:00:00",
    ]
    timestamps += [
        "2026-09-05 23:00:00",
        "2026-09-06 00:30:00",
        "2026-09-07 00:00:00",
    ] * 2
    statuses = [
        None,
        "procesado",
        "PROCESADO ",
        "PROCESADO",
        "ERROR",
        "ERROR_NEGATIVOS",
    ]
    random_entries = [
        make_ledger_entry(
            rng.choice([None, "", "gone.xlsx", "GONE.xlsx", "other.xlsx"]),
            rng.choice(statuses),
            rng.choice(timestamps),
            rng.choice(
                [None, "", "2026-03-11", "2026-3-12", "2026-02-30", "2026-05-01"]
            ),
            rng.choice([None, " a,b ", '"', '""', "\\", 'x\\"', "a\r\nb\rc\n", "#"]),
        )
        for _ in range(150)
    ]
    return [
        *random_entries,
        *random_entries[:20],
        make_ledger_entry("loaded before.xlsx", "PROCESADO"),
        make_ledger_entry("loaded before.xlsx", "ERROR", "2026-03-12 09:00:00"),
        make_ledger_entry("b.xlsx", "procesado"),
        make_ledger_entry("negative.xlsx", "ERROR_NEGATIVOS", "1969-12-31 23:59:59"),
        make_ledger_entry("count 2026-01-01.xlsx", "PROCESADO", day="2026-01-01"),
        make_ledger_entry("slow.xlsx", "ERROR", "2026-09-05 23:00:00"),
        make_ledger_entry("slow.xlsx", "PROCESADO", "2026-09-06 00:30:00"),
    ]


def _make_ledger_files():
    texts = [
        '\N{BYTE ORDER MARK}"estado",extra,observacion\r\nERROR,1,"a\r\nb ""c"", \\"\r\n\r\n,,\r\n',
        'observacion,archivo_original\n 5" tall ,año.xlsx\nshort\nshort',
        "archivo_original,estado\n",
        "",
    ]
    return [
        {"ledger_file": f"{n}.csv", "content": text.encode()}
        for n, text in enumerate(texts)
    ]


def _make_desktop_files():
    day = date(2025, 1, 1)
    end_of_day = datetime(2025, 1, 1, 23, 59, 59)
    schema_drift_file = make_snapshot_file(
        [
            make_pallet(day, cliente="nan", lote=""),
            make_pallet(day, ubicacion_key=None),
        ],
        fecha_corte=pa.array([end_of_day, None], pa.timestamp("ns")),
        fecha_caducidad=pa.array(
            [end_of_day, datetime(1969, 12, 31, 12)], pa.timestamp("ms")
        ),
        cantidad_cajas=[54.0, None],
        presentacion=[None, None],
        almacen=None,
        NOTA=["x", "y"],
    )
    contents = {
        "2025-01-01/data.parquet": schema_drift_file,
        "2025-01-01/data.parquet.bak": schema_drift_file,
        "2025-01-01 - copia/data.parquet": schema_drift_file,
        "2025-01-02/data.parquet": schema_drift_file[:-9],
        "2025-01-03/data.parquet": b"",
        "2025-01-04/data.parquet": make_snapshot_file([]),
        "2025-01-05/data.parquet": make_snapshot_file([make_pallet(fecha_corte=None)]),
        "2026-03-11/data.parquet": make_snapshot_file([make_pallet()]),
        "2026-03-12/data.parquet": make_snapshot_file(
            [make_pallet(), make_pallet(date(2026, 3, 12))]
        ),
        "2026-13-45/data.parquet": schema_drift_file,
    }
    return [
        {"file_path": f"fecha_corte={suffix}", "content": data}
        for suffix, data in contents.items()
    ]


def make_edge_case_tables(seed=7):
    """Return the rows of all input tables, keyed by table name."""
    rng = Random(seed)
    return _make_staged_tables(rng) | {
        "inbox_workbooks": _make_inbox(rng),
        "fact_history": _make_fact_history(rng),
        "load_ledger": _make_ledger(rng),
        "ledger_archive": _make_ledger_files(),
        "desktop_snapshots": _make_desktop_files(),
        "chamber_capacity": [
            make_chamber(1, 2, 1, 4),
            make_chamber(4, 1, 1, 2, operational=0),
            make_chamber(5, -1, -1, 3),
            make_chamber(118, 1, 1, 1),
        ],
    }
