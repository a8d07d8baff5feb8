"""Tests for estimators and models, measuring accuracy on held-out data."""

import unicodedata
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    pmod,
    regexp_replace,
    replace,
    upper,
    when,
    xxhash64,
)

from coldcount.functions.dates import can_swap_day_month
from coldcount.models.date_order import resolve_ambiguous_dates
from coldcount.models.departures import predict_departures
from coldcount.models.families import (
    predict_family,
    suggest_product_family,
    train_family_model,
)
from coldcount.models.trend import stock_trend_forecast
from coldcount.operators.cleaning import classify_product_texts
from coldcount.queries import lots, models
from coldcount.queries.statements import load_statement
from coldcount.site_profile import DEFAULT_PROFILE
from coldcount.sources.tables import read_history, read_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, connect, rows_of
from tests.support.rows import (
    MARCH_11,
    make_fact_df,
    make_pallet,
    make_raw_row,
    make_reports,
)

SPLIT_DATE = date(2026, 1, 15)
parametrize_table_sets = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


@parametrize_table_sets
def test_approx_distinct_lots_is_close_to_exact_count(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = lots.approx_distinct_lots(spark, data_dir).collect()
    estimates = {tuple(row[:3]): row.lots for row in rows}
    exact = connect(data_dir).execute(load_statement("exact_distinct_lots")).fetchall()
    assert estimates == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact
    }


def test_linear_trend_with_large_values_has_zero_residual(spark):
    daily_counts = [(MARCH_11 + timedelta(n), 10**10 + 7 * n) for n in (0, 1, 5, 30)]
    fact_df = make_fact_df(
        spark, [make_pallet(day, pallets=count) for day, count in daily_counts]
    )
    assert rows_of(stock_trend_forecast(fact_df)) == [
        ("PT-1", 7.0, 1e10 + 210, 1e10 + 308, 0.0)
    ]


@parametrize_table_sets
def test_departure_labels_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = models.lot_departure_model(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("probability"), connect(data_dir), "lot_departures"
    )
    assert all(
        0 <= probability <= 1 for (probability,) in rows_of(scored_df, "probability")
    )


def test_departure_model_meets_auc_threshold_without_data_leakage(spark, sample_dir):
    history_df = read_history(spark, sample_dir)
    cutoff_filter = col("fecha_corte") <= date(2026, 1, 25)
    scored_df = predict_departures(history_df, SPLIT_DATE)
    labelled_df = scored_df.withColumn("label", col("departed").cast("double")).dropna()
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled_df
        )
        >= 0.7
    )

    backtest_df = predict_departures(history_df.filter(cutoff_filter), SPLIT_DATE).drop(
        "departed"
    )
    assert_same_rows(
        backtest_df.collect(),
        scored_df.filter(cutoff_filter).drop("departed").collect(),
    )


def test_family_model_classifies_held_out_texts_with_typos(spark, sample_dir):
    texts_df = classify_product_texts(read_rows(spark, sample_dir)).filter(
        "producto != 'OTROS'"
    )
    is_held_out = pmod(xxhash64(upper("presentacion")), lit(4)) == 0
    model = train_family_model(texts_df.filter(~is_held_out))
    # Inject a synthetic typo by swapping the second and third letters of the family name.
    typo = regexp_replace("producto", "^(.)(.)(.)", "$1$3$2")
    misspelled = replace(upper("raw_product"), "producto", typo).alias("raw_product")
    predictions_df = predict_family(
        model, texts_df.filter(is_held_out).select(misspelled, "producto").distinct()
    )
    is_correct = [
        row.suggested_family == row.producto for row in predictions_df.collect()
    ]
    assert len(is_correct) >= 20
    assert sum(is_correct) / len(is_correct) >= 0.9


def test_suggests_family_named_in_text_ignoring_accents(spark, sample_dir):
    def normalise(text):
        return unicodedata.normalize("NFD", text).encode("ascii", "ignore").upper()

    suggestions_df = models.suggest_product_family(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    is_correct = []
    for text, family in rows_of(suggestions_df, "raw_product", "suggested_family"):
        matches = [
            name
            for name in DEFAULT_PROFILE.families
            if normalise(name) in normalise(text)
        ]
        if len(matches) == 1:
            is_correct.append(matches == [family])
    assert len(is_correct) >= 10 and sum(is_correct) >= 0.85 * len(is_correct)


def test_family_suggestions_ignore_case_accents_and_padding(spark):
    training_texts = [
        f"{family} TROZOS {n}"
        for family in ("PIÑA", "MANGO", "PALTA")
        for n in range(20)
    ]
    variants = ["PINA TROZOS", "\tpina trozos\xa0", "pin\N{COMBINING TILDE}a trozos"]
    noisy_text = "sin datos " * 500 + "SUPERPINAS"
    texts = [*training_texts, "PALTA", *variants, noisy_text, "42", None, " "]
    rows_df = make_reports(
        spark, {"a.xlsx": [make_raw_row(product=text) for text in texts]}
    ).rows
    predictions = {
        text: prediction
        for text, _, *prediction in suggest_product_family(rows_df).collect()
    }
    assert predictions.keys() == {*variants, noisy_text, "42"}
    assert (
        predictions[variants[0]] == predictions[variants[1]] == predictions[variants[2]]
    )
    assert predictions[variants[0]][0] == predictions[noisy_text][0] == "PIÑA"
    assert predictions["42"] == ["PALTA", 0.0]


def test_suggests_family_without_training_data(spark):
    rows_df = make_reports(spark, {"a.xlsx": [make_raw_row(product="PINA")]}).rows
    assert rows_of(suggest_product_family(rows_df)) == [
        ("PINA", 1, DEFAULT_PROFILE.families[0], 0.0)
    ]


def test_each_evidence_type_resolves_ambiguous_date(spark):
    def make_ambiguous_row(code, **overrides):
        return make_raw_row(
            **{"code": code, "expiry": "05/03/2028", "made": None} | overrides
        )

    month_first_rows = [
        make_raw_row(code="X", lot=str(n), expiry="03/25/2028", made=None)
        for n in range(9)
    ]
    files = {
        "habit": [make_ambiguous_row("A"), *month_first_rows],
        "history": [make_ambiguous_row("B")],
        "shelf life": [make_ambiguous_row("C", made="2028-02-03")],
        "no evidence": [
            make_ambiguous_row(None, lot=None),
            make_raw_row(expiry="04/04/2028", made="s/f"),
        ],
    }
    may_3 = date(2028, 5, 3)
    shelf_life_90_days = {
        "fecha_fabricacion": date(2026, 1, 1),
        "fecha_caducidad": date(2026, 4, 1),
    }
    history_rows = [
        make_pallet(producto_key="B", fecha_caducidad=may_3),
        make_pallet(producto_key="C", lote="other", **shelf_life_90_days),
    ]
    resolved_df = resolve_ambiguous_dates(
        make_reports(spark, files).rows, make_fact_df(spark, history_rows)
    )
    assert rows_of(
        resolved_df, "source_file", "fecha_caducidad", "expiry_order", "basis"
    ) == [
        ("habit", may_3, "MONTH_FIRST", "FILE_HABIT"),
        ("history", may_3, "MONTH_FIRST", "LOT_HISTORY"),
        ("no evidence", date(2028, 3, 5), "DAY_FIRST", "DEFAULT"),
        ("shelf life", may_3, "MONTH_FIRST", "SHELF_LIFE"),
    ]


def test_recovers_iso_dates_rewritten_as_ambiguous(spark, sample_dir):
    # Inject synthetic ambiguity: rewrite some ISO dates as day-first or month-first, at random
    # within a file, so that a day-first baseline gets half of them right.
    true_date = when(
        col("raw_expiry").rlike(r"^\d{4}-"), col("raw_expiry").try_cast("date")
    )
    bucket = pmod(xxhash64("source_file", "sheet_row"), lit(8))
    reformatted = when(bucket == 0, date_format("truth", "dd/MM/yyyy")).when(
        bucket == 1, date_format("truth", "MM/dd/yyyy")
    )
    rows_df = (
        read_rows(spark, sample_dir)
        .withColumn(
            "truth", when(can_swap_day_month(true_date) & (bucket < 2), true_date)
        )
        .withColumn("raw_expiry", coalesce(reformatted, "raw_expiry"))
    )
    resolved_df = resolve_ambiguous_dates(
        rows_df.drop("truth"), read_history(spark, sample_dir)
    )
    eval_df = rows_df.filter("truth is not null").join(
        resolved_df, ["source_file", "sheet_row"], "left"
    )
    is_correct = [row.truth == row.fecha_caducidad for row in eval_df.collect()]
    assert len(is_correct) >= 100
    assert sum(is_correct) / len(is_correct) >= 0.95


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_every_ambiguous_row_is_resolved_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    resolved_df = models.resolve_ambiguous_dates(spark, data_dir)
    keys_df = resolved_df.filter("confidence between 0.25 and 1").select(
        "source_file", "sheet_row"
    )
    assert_matches_sql(keys_df, connect(data_dir), "ambiguous_rows")
