"""Example-based tests for each cleaning rule, and property tests against a Python reference."""

import math
import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from coldcount.functions.text import WHITE_SPACE
from coldcount.operators.cleaning import with_clean_columns, with_placement
from coldcount.schemas import REPORT_ROWS_SCHEMA
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from tests.support.rows import make_df, number_sheet_rows, make_raw_row

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def clean_and_collect(spark, rows, columns, profile=DEFAULT_PROFILE):
    raw_df = make_df(spark, REPORT_ROWS_SCHEMA, number_sheet_rows("a.xlsx", rows))
    cleaned_df = with_placement(with_clean_columns(raw_df, profile), profile)
    return [tuple(row) for row in cleaned_df.select(columns).collect()]


def assert_examples(spark, input_field, columns, examples):
    results = clean_and_collect(
        spark, [make_raw_row(**{input_field: text}) for text in examples], columns
    )
    assert dict(zip(examples, results)) == examples


def test_classifies_warehouses_by_keyword(spark):
    examples = {
        "ZORVALIN PLANTA DISPONIBLE": ("ZORVALIN", "DISPONIBLE", "ZORVALIN"),
        " reempaque zorvalin ": ("ZORVALIN", "REEMPAQUE", "ZORVALIN"),
        "Ex Marbruma, hoy ZORVALIN": ("ZORVALIN", "DISPONIBLE", "ZORVALIN"),
        "MARBRUMA REEMPAQUE": ("MARBRUMA", "DISPONIBLE", "EXTERNOS"),
        "Gelidor Puerto": ("GELIDOR FRIO", "DISPONIBLE", "EXTERNOS"),
        "\tZorvalín Anexo\xa0": ("Zorvalín Anexo", "DISPONIBLE", "EXTERNOS"),
        None: (None, "DISPONIBLE", "EXTERNOS"),
    }
    assert_examples(
        spark, "warehouse", ["almacen", "estado_producto", "almacen_grupo"], examples
    )


def test_parses_locations_and_builds_slot_keys(spark):
    examples = {
        "03,16,03,04": ("CÁMARA 03", 16, 3, 4, "CAM03-R016-N03-P04", "POSICION"),
        " 01 , 2 ,\xa03,4,9": ("CÁMARA 01", 2, 3, 4, "CAM01-R002-N03-P04", "POSICION"),
        "04,01,01,01": ("04", 1, 1, 1, None, "SIN_UBICACION"),
        "cámara 4,1,1,1": ("cámara 4", 1, 1, 1, "CAM04-R001-N01-P01", "POSICION"),
        "CÁMARA 118,1234,0,1": (
            "CÁMARA 118",
            1234,
            0,
            1,
            "CAM118-R1234-N00-P01",
            "POSICION",
        ),
        "02,3F,1.5,-1": ("CÁMARA 02", None, None, -1, None, "SIN_UBICACION"),
        "02,1,1,-1": ("CÁMARA 02", 1, 1, -1, None, "SIN_UBICACION"),
        "Recepcion": ("RECEPCIÓN", None, None, None, None, "RECEPCION"),
        "recepción": ("recepción", None, None, None, None, "RECEPCION"),
        "recepcion": ("recepcion", None, None, None, None, "SIN_UBICACION"),
        " ": ("", None, None, None, None, "SIN_UBICACION"),
        None: (None, None, None, None, None, "SIN_UBICACION"),
    }
    columns = ["camara", "rack", "nivel", "posicion", "ubicacion_key", "tipo_ubicacion"]
    assert_examples(spark, "location", columns, examples)


def test_slot_and_receiving_area_take_precedence_over_external_location_type(spark):
    rows = [
        make_raw_row(warehouse="MARBRUMA", location=location)
        for location in ("01,1,1,1", "RECEPCION", "X")
    ]
    assert clean_and_collect(spark, rows, ["tipo_ubicacion"]) == [
        ("POSICION",),
        ("RECEPCION",),
        ("EXTERNO",),
    ]


def test_parses_product_descriptions(spark):
    decomposed = "PIN\N{COMBINING TILDE}A"
    examples = {
        "MANGO ORGÁNICO CUBOS 10KG": ("MANGO", "ORGÁNICO", "CUBOS 10KG"),
        "\tpalta \xa0convencional en\xa0mitades ": (
            "PALTA",
            "CONVENCIONAL",
            "en mitades",
        ),
        "PALTA ORGÁNICA DADOS": ("PALTA", "CONVENCIONAL", "ORGÁNICA DADOS"),
        "piña orgánico trozos": ("PIÑA", "ORGÁNICO", "trozos"),
        decomposed: ("OTROS", "CONVENCIONAL", decomposed),
        "MARACUYÁ PULPA": ("OTROS", "CONVENCIONAL", "MARACUYÁ PULPA"),
        "FRESA Y MANGO MIX": ("MANGO", "CONVENCIONAL", "FRESA Y MANGO MIX"),
        "FRESAS ENTERAS": ("FRESA", "CONVENCIONAL", "S ENTERAS"),
        "MANGOORGANICO (organico)": ("MANGO", "ORGÁNICO", "()"),
        "ORGANICO GRANADA ARILOS": ("GRANADA", "ORGÁNICO", "GRANADA ARILOS"),
        "OTROS INORGANICO ÑORGANICO": ("OTROS", "ORGÁNICO", "INORGANICO ÑORGANICO"),
        "x " * 5000 + "fresa organico": ("FRESA", "ORGÁNICO", "x " * 5000 + "fresa"),
        "MANGO": ("MANGO", "CONVENCIONAL", ""),
        None: ("OTROS", "CONVENCIONAL", None),
    }
    assert_examples(
        spark, "product", ["producto", "tipo_produccion", "presentacion"], examples
    )


def test_parses_box_counts(spark):
    valid_cases = {
        "54": 54,
        "1\xa0200": 1200,
        "+54.0": 54,
        "1e2": 100,
        "-0": 0,
        "- 7": -7,
    }
    invalid_cases = dict.fromkeys(
        ["1,200", "12d", "inf", "", "2.5", "1e30", "9223372036854775808"]
    )
    examples = {text: (boxes,) for text, boxes in (valid_cases | invalid_cases).items()}
    assert_examples(spark, "qty", ["cantidad_cajas"], examples)


def test_tonnes_are_rounded_in_double_arithmetic(spark):
    valid_cases = {
        "540": 0.54,
        "125": 0.12,
        "545": 0.55,
        "575": 0.57,
        "1015": 1.01,
        " 4\t": 0.0,
    }
    invalid_cases = dict.fromkeys(["1 200", "\xa0540", "1e999"])
    examples = {
        text: (tonnes,) for text, tonnes in (valid_cases | invalid_cases).items()
    }
    assert_examples(spark, "kg", ["toneladas"], examples)


def test_normalizes_negative_zero(spark):
    [values] = clean_and_collect(
        spark, [make_raw_row(qty="-0", kg="-4")], ["quantity", "toneladas"]
    )
    assert list(map(str, values)) == ["0.0", "0.0"]


def test_parses_lot_dates_day_first(spark):
    valid_cases = {
        "2026-03-11 08:30:00": date(2026, 3, 11),
        "05/03/2026": date(2026, 3, 5),
        "\xa05-3.2026 7:05 ": date(2026, 3, 5),
        "03/13/2026": date(2026, 3, 13),
    }
    invalid_cases = dict.fromkeys(
        ["31/02/2026", "5/3/26", "2026-03-11T08:30", "2026-03", "2026", ""]
    )
    examples = {text: (day,) for text, day in (valid_cases | invalid_cases).items()}
    assert_examples(spark, "expiry", ["fecha_caducidad"], examples)


def test_identifiers_keep_case_and_leading_zeros(spark):
    rows = [
        make_raw_row(company=" Acme\xa0", code="\tpt-007", lot=" 007"),
        make_raw_row(company=None, lot=" "),
    ]
    assert clean_and_collect(spark, rows, ["cliente", "codigo", "lote"]) == [
        ("Acme", "pt-007", "007"),
        (None, "PT-1", ""),
    ]


def test_site_profile_overrides_cleaning_rules(spark):
    profile = SiteProfile(
        own_site="Norte",
        families=["Lúcuma"],
        chamber_recodes={"04": "CÁMARA 04"},
        extra_date_formats=["d/M/yy"],
    )
    row = make_raw_row(
        warehouse="FRÍO NORTE",
        location="04,1,1,1",
        product="LÚCUMA pulpa",
        expiry="5/3/28",
    )
    columns = [
        "almacen_grupo",
        "ubicacion_key",
        "producto",
        "presentacion",
        "fecha_caducidad",
    ]
    assert clean_and_collect(spark, [row], columns, profile) == [
        ("Norte", "CAM04-R001-N01-P01", "Lúcuma", "pulpa", date(2028, 3, 5))
    ]


def reference_number(text):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


@few_examples
@given(
    st.lists(
        st.text("0123456789990.-+eEd, \t\xa0\x1f", max_size=6),
        min_size=200,
        max_size=300,
    )
)
def test_number_parsing_matches_python_reference(spark, cells):
    expected = [
        (
            reference_number("".join(char for char in cell if char not in WHITE_SPACE)),
            reference_number(cell.strip(" \t")),
        )
        for cell in cells
    ]
    rows = [make_raw_row(qty=cell, kg=cell) for cell in cells]
    assert clean_and_collect(spark, rows, ["quantity", "kg"]) == expected


def first_valid_date(year, *month_day_pairs):
    for month, day in month_day_pairs:
        try:
            return date(year, month, day)
        except ValueError:
            continue
    return None


def test_date_parsing_matches_python_reference_for_every_day_and_month(spark):
    date_parts = [
        (a, b, year) for a in range(33) for b in range(33) for year in (2024, 2100)
    ]
    rows = [
        make_raw_row(expiry=f"{a}/{b:02}/{year}", made=f"{year}-{a:02}-{b}")
        for a, b, year in date_parts
    ]
    assert clean_and_collect(spark, rows, ["fecha_caducidad", "fecha_fabricacion"]) == [
        (first_valid_date(year, (b, a), (a, b)), first_valid_date(year, (a, b)))
        for a, b, year in date_parts
    ]
