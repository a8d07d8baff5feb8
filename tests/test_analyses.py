"""Tests for stock, lot and slot analytics, using cases small enough to verify by hand."""

from datetime import date

from coldcount.analytics import lots, slots, stock
from coldcount.operators.dimensions import build_dim_location
from coldcount.sources.tables import read_history
from tests.support.compare import assert_same_rows, rows_of
from tests.support.rows import MARCH_11, MARCH_12, MARCH_13, make_fact_df, make_pallet

MARCH_30 = date(2026, 3, 30)
APRIL_3 = date(2026, 4, 3)
APRIL_5 = date(2026, 4, 5)


def test_pallet_days_forward_fill_snapshots_across_gaps_and_month_ends(spark):
    pallets = [
        make_pallet(MARCH_30),
        make_pallet(MARCH_30, toneladas=None),
        make_pallet(APRIL_5),
    ]
    fact_df = make_fact_df(spark, [*pallets, make_pallet(APRIL_3, cliente_key=None)])
    assert_same_rows(
        stock.customer_pallet_days(fact_df).collect(),
        [
            ("2026-03", "ACME", "ZORVALIN", 2, 4, 1.08),
            ("2026-04", "ACME", "ZORVALIN", 3, 5, 1.62),
            ("2026-04", None, "ZORVALIN", 2, 2, 1.08),
        ],
    )


def test_month_end_stock_is_zero_for_depleted_products(spark):
    mango_pallets = [
        make_pallet(toneladas=1.0),
        make_pallet(toneladas=2.0),
        make_pallet(MARCH_12, toneladas=1.5),
    ]
    fact_df = make_fact_df(
        spark,
        [*mango_pallets, make_pallet(MARCH_30, producto="FRESA"), make_pallet(APRIL_3)],
    )
    assert_same_rows(
        stock.month_end_stock(fact_df).collect(),
        [
            ("2026-03", "ACME", "MANGO", MARCH_30, 0.0, 1.5, 3.0),
            ("2026-03", "ACME", "FRESA", MARCH_30, 0.54, 0.18, 0.54),
            ("2026-04", "ACME", "MANGO", APRIL_3, 0.54, 0.54, 0.54),
        ],
    )


def test_lot_movements_track_stock_changes_and_ignore_relocations(spark):
    pallets = [
        make_pallet(),
        make_pallet(MARCH_12, rack=2),
        make_pallet(MARCH_13, cantidad_cajas=50),
    ]
    fact_df = make_fact_df(
        spark, [*pallets, make_pallet(MARCH_30, lote=None), make_pallet(APRIL_3)]
    )
    assert rows_of(lots.lot_movements(fact_df).drop("producto_key")) == [
        (MARCH_13, "L-1", MARCH_12, "CHANGED", 0, -4),
        (MARCH_30, "L-1", MARCH_13, "LEFT", -1, -50),
        (MARCH_30, None, MARCH_13, "ARRIVED", 1, 54),
        (APRIL_3, "L-1", MARCH_30, "ARRIVED", 1, 54),
        (APRIL_3, None, MARCH_30, "LEFT", -1, -54),
    ]


def test_lot_movements_sum_to_stock_change_per_date(spark, sample_dir):
    history_df = read_history(spark, sample_dir)
    box_totals = rows_of(history_df.groupBy("fecha_corte").sum("cantidad_cajas"))
    change_by_date = dict(
        rows_of(
            lots.lot_movements(history_df).groupBy("fecha_corte").sum("cajas_change")
        )
    )
    for (_, before), (day, after) in zip(box_totals, box_totals[1:]):
        assert change_by_date.get(day, 0) == after - before


def test_lot_trace_interval_ends_only_when_lot_is_absent_from_snapshot(spark):
    chamber_pallets = [
        make_pallet(),
        make_pallet(MARCH_13),
        make_pallet(MARCH_13),
        make_pallet(APRIL_3),
    ]
    fact_df = make_fact_df(
        spark,
        [
            *chamber_pallets,
            make_pallet(MARCH_30, camara=None),
            make_pallet(APRIL_3, lote=""),
        ],
    )
    intervals_df = lots.lot_trace(fact_df).drop(
        "producto_key", "lote", "almacen", "estado_producto"
    )
    assert rows_of(intervals_df) == [
        ("CÁMARA 01", MARCH_11, MARCH_13, 2, 2, False),
        ("CÁMARA 01", APRIL_3, APRIL_3, 1, 1, True),
        (None, MARCH_30, MARCH_30, 1, 1, False),
    ]


def test_pick_breaches_expiry_order_only_if_earlier_expiring_lot_is_available(spark):
    unpicked_lots = [
        {"lote": "sooner", "fecha_caducidad": APRIL_3},
        {"lote": "expired", "fecha_caducidad": MARCH_11},
        {"lote": "not theirs", "fecha_caducidad": MARCH_13, "cliente_key": "OTHER"},
    ]
    picked_rows = [make_pallet(lote="later", fecha_caducidad=APRIL_5)] * 3
    picked_rows += [
        make_pallet(MARCH_12, lote="later"),
        make_pallet(lote="as soon", fecha_caducidad=APRIL_3),
    ]
    unpicked_rows = [
        make_pallet(day, **lot) for lot in unpicked_lots for day in (MARCH_11, MARCH_12)
    ]
    breaches_df = lots.expiry_order_breaches(
        make_fact_df(spark, picked_rows + unpicked_rows)
    )
    assert rows_of(breaches_df) == [
        (MARCH_12, "ACME", "PT-1", "later", 2, APRIL_5, APRIL_3)
    ]


def test_abc_cumulative_share_thresholds_are_inclusive(spark):
    tonnes_by_product = {"a": 5.0, "b": 2.0, "c": 1.5, "e": 0.25, "d": 0.25, "f": None}
    pallets = [
        make_pallet(producto_key=key, toneladas=weight)
        for key, weight in tonnes_by_product.items()
    ]
    fact_df = make_fact_df(
        spark, [*pallets, make_pallet(MARCH_12, producto_key="b", toneladas=1.0)]
    )
    assert_same_rows(
        stock.product_abc(fact_df).collect(),
        [
            ("a", 2.5, 1, 0.5, "A"),
            ("b", 1.5, 2, 0.8, "A"),
            ("c", 0.75, 3, 0.95, "B"),
            ("d", 0.125, 4, 0.975, "C"),
            ("e", 0.125, 5, 1.0, "C"),
            ("f", 0.0, 6, 1.0, "C"),
        ],
    )


def test_free_slot_runs_ignore_historical_and_external_stock(spark, capacity):
    def make_pallet_at(slot, day=MARCH_12, **columns):
        return make_pallet(day, ubicacion_key=f"CAM01-{slot}", **columns)

    full_level = [make_pallet_at(f"R002-N02-P0{position}") for position in (1, 2, 3)]
    ignored = [
        make_pallet_at("R001-N02-P01", MARCH_11),
        make_pallet_at("R001-N02-P02", almacen_grupo="EXTERNOS"),
    ]
    fact_df = make_fact_df(
        spark,
        [
            make_pallet_at("R001-N01-P02"),
            make_pallet_at("R002-N01-P01"),
            *full_level,
            *ignored,
        ],
    )
    assert rows_of(slots.free_slot_runs(fact_df, build_dim_location(capacity))) == [
        ("CÁMARA 01", 1, 1, 1, 1, 1),
        ("CÁMARA 01", 1, 1, 3, 3, 1),
        ("CÁMARA 01", 1, 2, 1, 3, 3),
        ("CÁMARA 01", 2, 1, 2, 3, 2),
    ]
