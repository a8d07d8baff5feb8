"""File-level validation: accept or reject each report and list the cells operators must correct.

Data quality errors are returned as values, never raised, so one bad file can't fail the batch.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    shiftright,
    size,
    struct,
    when,
)

from coldcount.functions import numbers
from coldcount.functions.dates import parse_month_first_date
from coldcount.functions.locations import parse_coordinates
from coldcount.functions.products import has_code
from coldcount.operators.lookups import join_lookup
from coldcount.operators.numbering import number_rows
from coldcount.schemas import REPORT_ROWS_SCHEMA, REPORT_TITLES
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

LOADED = "PROCESADO"
BLOCKED = "ERROR_NEGATIVOS"
FAILED = "ERROR"

TOTAL = "TOTAL"
CELL_PROBLEMS = ("NEGATIVE", "FRACTION")
OUTCOME_COLUMNS = ["estado", "reason", "fecha_corte"]
_COUNT_COLUMNS = ["rows_seen", "coded_rows", "negative_cells", "fractional_cells"]
_WEIGHT_TITLE = REPORT_TITLES["raw_kg"]
_NUMBERING_BLOCK_BITS = 16


class Reports(NamedTuple):
    """Raw stock reports, with cell values as strings.

    `files` has one row per report, with `source_file`, `header` and `read_error`. `rows` has the
    data rows of all reports, keyed by `source_file` and `sheet_row`.
    """

    files: DataFrame
    rows: DataFrame


@cache
def _missing_titles() -> Column:
    required = lit(list(REPORT_TITLES.values()))
    return coalesce(array_except(required, "header"), required)


@cache
def _suspect_cells() -> list[Column]:
    """Return the raw quantity, weight and location, each null unless it could fail validation.

    A failing value must contain a minus sign or decimal point, and checking for those is much
    cheaper than parsing.
    """
    quantity = col("raw_qty")
    kg = col("raw_kg")
    location = col("raw_location")
    return [
        when(quantity.contains("-") | quantity.contains("."), quantity),
        when(kg.contains("-"), kg),
        when(location.contains("-") | location.contains("."), location),
    ]


@cache
def _checked_numbers() -> dict[str, Column]:
    """Return the five numeric values parsed from `_suspect_cells`, keyed by column name."""
    quantity, kg, location = _suspect_cells()
    rack, level, position = parse_coordinates(location)
    return {
        "Cantidad": numbers.parse_quantity(quantity),
        _WEIGHT_TITLE: numbers.parse_kilograms(kg),
        "Rack": rack,
        "Nivel": level,
        "Posición": position,
    }


def _unpivot_checked_numbers(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot to one row per checked value, with its `column_name` and `column_order`."""
    numeric_columns = _checked_numbers()
    values_by_name = create_map(
        *(part for name in numeric_columns for part in (lit(name), col(name)))
    )
    candidate_rows = rows.filter(coalesce(*_suspect_cells()).isNotNull())
    return candidate_rows.withColumns(numeric_columns).select(
        "source_file",
        "sheet_row",
        posexplode(values_by_name).alias("column_order", "column_name", "value"),
        *passthrough_columns,
    )


def find_missing_columns(files: DataFrame) -> DataFrame:
    """Return the required column headers missing from each readable report."""
    readable_files = files.filter(isnull("read_error")).withColumn(
        "titles", _missing_titles()
    )
    return readable_files.select(
        "source_file",
        array_join("titles", ", ").alias("missing"),
        size("titles").alias("missing_count"),
    ).filter(col("missing_count") > 0)


def negative_cells(rows: DataFrame) -> DataFrame:
    """Return all negative cells, numbered within each file by column and then by sheet row."""
    cells = _unpivot_checked_numbers(rows, "raw_code", "raw_product").filter(
        col("value") < 0
    )
    block = struct("column_order", shiftright("sheet_row", _NUMBERING_BLOCK_BITS))
    order = ["column_order", "sheet_row"]
    return number_rows(cells, "entry_number", ["source_file"], order, block).drop(
        "column_order"
    )


def count_cells(cells: DataFrame, *group_columns: str) -> DataFrame:
    """Count `cells` per group and column, with a TOTAL row for each group."""
    keys = [*group_columns, "column_name"]
    return (
        cells.groupingSets([keys, list(group_columns)], *keys)
        .agg(count("*").alias("cells"))
        .fillna({"column_name": TOTAL})
    )


def summarize_negative_cells(rows: DataFrame) -> DataFrame:
    """Count negative cells per file and column, with a TOTAL row for each file."""
    return count_cells(
        _unpivot_checked_numbers(rows).filter(col("value") < 0), "source_file"
    )


def _is_invalid_fraction() -> Column:
    requires_integer = has_code(col("raw_code")) & (col("column_name") != _WEIGHT_TITLE)
    return requires_integer & numbers.has_fractional_part(col("value"))


def find_fractional_cells(rows: DataFrame) -> DataFrame:
    """Return non-integer box counts and slot coordinates in rows that have a product code."""
    cells = _unpivot_checked_numbers(rows, "raw_code").filter(_is_invalid_fraction())
    return cells.drop("column_order", "raw_code")


def cells_to_correct(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per cell and `problem` (NEGATIVE or FRACTION) in files rejected for either."""
    rules = zip(CELL_PROBLEMS, (col("value") < 0, _is_invalid_fraction()))
    problems = array_compact(
        array(*(when(condition, name) for name, condition in rules))
    )
    cells = _unpivot_checked_numbers(rows, "raw_code", "raw_product").drop(
        "column_order"
    )
    rejected_files = outcomes.filter(col("reason").isin(*CELL_PROBLEMS))[
        "source_file", "fecha_corte"
    ]
    return join_lookup(
        cells.withColumn("problem", explode(problems)), rejected_files, ["source_file"]
    )


@cache
def _file_stats_aggregates() -> list[Column]:
    dated_row = when(isnotnull("updated"), col("sheet_row"))
    negative_counts = [count_if(col(name) < 0) for name in _checked_numbers()]
    fractional_counts = [
        count_if(numbers.has_fractional_part(col(name)) & col("coded"))
        for name in _checked_numbers()
        if name != _WEIGHT_TITLE
    ]
    return [
        F.min(dated_row).alias("dating_row"),
        min_by("updated", dated_row).alias("fecha_corte"),
        count("*").alias("rows_seen"),
        count_if("coded").alias("coded_rows"),
        sum(negative_counts).alias("negative_cells"),
        sum(fractional_counts).alias("fractional_cells"),
    ]


def aggregate_file_stats(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Compute per-file validation statistics in a single, streaming-compatible aggregation.

    The cut-off date comes from the first parseable update time. Rows without a product code can
    supply that date or reject the file with a negative value, but their fractions are ignored.
    """
    updated = parse_month_first_date(col("raw_updated"), profile.extra_date_formats)
    parsed = {
        "updated": updated,
        "coded": has_code(col("raw_code")),
        **_checked_numbers(),
    }
    return (
        rows.withColumns(parsed).groupBy("source_file").agg(*_file_stats_aggregates())
    )


def get_cutoff_dates(
    reports: Reports, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return each report's cut-off date, the row it came from (`dating_row`) and `coded_rows`."""
    file_stats = reports.files.join(
        aggregate_file_stats(reports.rows, profile), "source_file", "left"
    )
    return file_stats.select("source_file", "dating_row", "fecha_corte", "coded_rows")


@cache
def _first_rejection_reason() -> Column:
    return (
        when(isnotnull("read_error"), "UNREADABLE")
        .when(size(_missing_titles()) > 0, "MISSING_COLUMNS")
        .when(isnull("fecha_corte"), "NO_DATE")
        .when(col("negative_cells") > 0, "NEGATIVE")
        .when(col("fractional_cells") > 0, "FRACTION")
        .when(col("coded_rows") == 0, "NO_CODES")
        .otherwise("OK")
    )


def with_outcome(files: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Join `aggregate_file_stats` output to `files` and add `missing_titles`, `reason` and `estado`."""
    reason = col("reason")
    status = (
        when(reason == "OK", LOADED)
        .when(reason == "NEGATIVE", BLOCKED)
        .otherwise(FAILED)
    )
    cutoff_date = when(
        ~reason.isin("UNREADABLE", "MISSING_COLUMNS"), col("fecha_corte")
    )
    return (
        files.join(file_stats, "source_file", "left")
        .fillna(0, _COUNT_COLUMNS)
        .withColumns(
            {"missing_titles": _missing_titles(), "reason": _first_rejection_reason()}
        )
        .withColumns({"estado": status, "fecha_corte": cutoff_date})
    )


def file_outcomes(
    reports: Reports, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Validate each report independently and return one outcome per file, including empty files."""
    return with_outcome(reports.files, aggregate_file_stats(reports.rows, profile))


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes of files that passed validation."""
    return outcomes.filter(col("estado") == LOADED)


def split_by_outcome(
    rows: DataFrame, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by file outcome into accepted (unchanged) and rejected (with the reason)."""
    file_statuses = checkpoint(outcomes.select("source_file", "estado", "reason"))
    joined = join_lookup(rows, file_statuses, ["source_file"])
    return filter_accepted(joined).select(REPORT_ROWS_SCHEMA.names), joined.filter(
        col("estado") != LOADED
    )
