"""Registry of the standard warehouse reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from coldcount.analytics import aliases, history_audit, lots, slots, stock, summaries
from coldcount.models import trend, weights
from coldcount.operators import dimensions
from coldcount.site_profile import SiteProfile
from coldcount.sources.warehouse import Warehouse

Report = Callable[[Warehouse, SiteProfile], DataFrame]


def _make_fact_report(analysis: Callable[..., DataFrame], *columns: str) -> Report:
    return lambda warehouse, _: analysis(warehouse.read_fact(), *columns)


def _make_slot_report(analysis: Callable[..., DataFrame]) -> Report:
    return lambda warehouse, profile: analysis(
        warehouse.read_fact(), warehouse.read_table("dim_ubicacion"), profile
    )


def _star_view(warehouse: Warehouse, _: SiteProfile) -> DataFrame:
    return dimensions.star_view(warehouse.read_fact(), warehouse.read_dimensions())


def _cycle_count_sample(warehouse: Warehouse, profile: SiteProfile) -> DataFrame:
    return summaries.cycle_count_sample(warehouse.read_fact(), profile=profile)


REPORTS: dict[str, Report] = {
    "star_view": _star_view,
    "verify_stored_history": _make_fact_report(history_audit.verify_history),
    "stock_by_product": _make_fact_report(stock.stock_by, "producto"),
    "stock_by_warehouse": _make_fact_report(stock.stock_by, "almacen_grupo", "almacen"),
    "stock_by_chamber": _make_fact_report(stock.stock_by, "almacen", "camara"),
    "stock_by_state": _make_fact_report(stock.stock_by, "estado_producto"),
    "stock_by_customer": _make_fact_report(stock.stock_by_customer),
    "stock_history": _make_fact_report(stock.stock_history),
    "stock_cube": _make_fact_report(stock.stock_cube),
    "production_mix": _make_fact_report(stock.production_mix),
    "month_end_stock": _make_fact_report(stock.month_end_stock),
    "customer_pallet_days": _make_fact_report(stock.customer_pallet_days),
    "product_abc": _make_fact_report(stock.product_abc),
    "snapshot_volume_anomalies": _make_fact_report(stock.volume_anomalies),
    "slot_occupancy": _make_slot_report(slots.slot_occupancy),
    "slot_exceptions": _make_slot_report(slots.slot_exceptions),
    "free_slot_runs": _make_slot_report(slots.free_slot_runs),
    "cycle_count_sample": _cycle_count_sample,
    "lot_movements": _make_fact_report(lots.lot_movements),
    "lot_trace": _make_fact_report(lots.lot_trace),
    "expiry_exposure": _make_fact_report(lots.expiry_exposure),
    "expiry_order_breaches": _make_fact_report(lots.expiry_order_breaches),
    "dimension_key_conflicts": _make_fact_report(dimensions.key_conflicts),
    "product_alias_groups": _make_fact_report(aliases.product_alias_groups),
    "customer_name_clusters": _make_fact_report(aliases.customer_name_clusters),
    "stock_trend_forecast": _make_fact_report(trend.stock_trend_forecast),
    "impute_pallet_weight": _make_fact_report(weights.impute_pallet_weight),
    "pallet_weight_outliers": _make_fact_report(weights.pallet_weight_outliers),
}
