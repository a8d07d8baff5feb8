"""Queries for forecasting, imputation, outlier detection and classification."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldcount.models import date_order, departures, families, trend, weights
from coldcount.sources.tables import read_history, read_rows


def stock_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's pallet count trend and forecast its space needs two weeks ahead."""
    return trend.stock_trend_forecast(read_history(spark, data_dir))


def impute_pallet_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute tonnes for pallets whose weight could not be parsed."""
    return weights.impute_pallet_weight(read_history(spark, data_dir))


def pallet_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pallets whose weight per box is an outlier for the product, e.g. a misplaced decimal."""
    return weights.pallet_weight_outliers(read_history(spark, data_dir))


def suggest_product_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a family for each product text that the keyword rules default to OTROS."""
    return families.suggest_product_family(read_rows(spark, data_dir))


def lot_departure_model(
    spark: SparkSession, data_dir: str, split_date: date = date(2026, 1, 15)
) -> DataFrame:
    """Return each lot's two-week departure probability and actual outcome from `split_date` on."""
    return departures.predict_departures(read_history(spark, data_dir), split_date)


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely day/month order for each ambiguous expiry or manufacture date."""
    rows = read_rows(spark, data_dir)
    return date_order.resolve_ambiguous_dates(rows, read_history(spark, data_dir))
