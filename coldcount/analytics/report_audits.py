"""Audits for issues that pass validation: parse failures, suspect dates, duplicates, rounding."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from coldcount.functions import dates, numbers
from coldcount.functions.measures import to_hundredths, total, total_tonnes
from coldcount.functions.text import strip
from coldcount.operators import cleaning
from coldcount.operators.lookups import join_lookup, lookup
from coldcount.operators.validation import Reports, filter_accepted
from coldcount.schemas import INVENTORY_SCHEMA, RAW_COLUMNS
from coldcount.scratch import checkpoint
from coldcount.session import repartition_small_scan
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile


def _normalize_blank(cell: Column) -> Column:
    return when(strip(cell) != "", cell).otherwise("")


def cell_quality_profile(
    rows: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Count each file's blank, parseable and unparseable cells in the date and numeric columns."""
    formats = profile.extra_date_formats
    parsed_columns = {
        "raw_updated": dates.parse_month_first_date(col("raw_updated"), formats),
        "raw_qty": numbers.parse_quantity(col("raw_qty")),
        "raw_kg": numbers.parse_kilograms(col("raw_kg")),
        "raw_expiry": dates.parse_day_first_date(col("raw_expiry"), formats),
        "raw_made": dates.parse_day_first_date(col("raw_made"), formats),
    }
    # Map parseable cells to null and blanks to '', so most of a file's rows fall in one group.
    unparsed_cells = [
        when(parsed.isNull(), _normalize_blank(col(name))).alias(name)
        for name, parsed in parsed_columns.items()
    ]
    cell, cell_count = col("cell"), col("count")
    by_frequency = when(cell != "", struct(-cell_count, cell))
    return (
        repartition_small_scan(rows)
        .groupBy("source_file", *unparsed_cells)
        .count()
        .unpivot(["source_file", "count"], list(parsed_columns), "column_name", "cell")
        .groupBy("source_file", "column_name", cell)
        .agg(F.sum(cell_count).alias("count"))
        .groupBy("source_file", "column_name")
        .agg(
            total(when(cell == "", cell_count)).alias("blank"),
            total(when(cell.isNull(), cell_count)).alias("readable"),
            total(when(cell != "", cell_count)).alias("unreadable"),
            min_by(cell, by_frequency).alias("commonest_unreadable"),
        )
    )


def cutoff_date_audit(
    reports: Reports, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Compare each dated report's cutoff date with its most frequent date and its arrival date."""
    cell = col("raw_updated")
    update_date = col("day")
    # Drop unparseable rows after aggregating; filtering first would parse each cell twice.
    first_row = F.min(when(update_date.isNotNull(), col("sheet_row")))
    per_day = (
        reports.rows.withColumn(
            "day", dates.parse_month_first_date(cell, profile.extra_date_formats)
        )
        .groupBy("source_file", update_date)
        .agg(
            F.count("*").alias("rows"),
            first_row.alias("first_row"),
            min_by(dates.is_year_last(cell), "sheet_row").alias("year_last"),
        )
        .filter(isnotnull("first_row"))
    )
    cutoff = min_by(update_date, "first_row")
    per_file = per_day.groupBy("source_file").agg(
        cutoff.alias("fecha_corte"),
        min_by(update_date, struct(-col("rows"), update_date)).alias("usual_date"),
        (F.sum("rows") - min_by("rows", "first_row")).alias("rows_on_other_dates"),
        (min_by("year_last", "first_row") & dates.can_swap_day_month(cutoff)).alias(
            "ambiguous"
        ),
    )
    arrival_lag = datediff(col("arrived_at").cast("date"), "fecha_corte").alias(
        "arrival_lag_days"
    )
    return per_file.join(reports.files, "source_file").select(
        *per_file.columns, arrival_lag
    )


def _row_hash(seed: int) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish the same value in different columns.
    return xxhash64(lit(seed), *RAW_COLUMNS, *map(isnull, RAW_COLUMNS))


def _find_duplicate_candidates(rows: DataFrame, row_hash: Column) -> DataFrame:
    """Group files that share an order-independent signature: row hash sum and row count."""
    signature = ["hash_sum", "row_count"]
    file_signatures = checkpoint(
        rows.groupBy("source_file").agg(
            F.sum(row_hash.cast("decimal(28,0)")).alias("hash_sum"),
            F.count("*").alias("row_count"),
        )
    )
    groups = (
        file_signatures.groupBy(signature)
        .agg(F.min("source_file").alias("first_file"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    candidates = file_signatures.join(lookup(groups), signature)
    return checkpoint(
        candidates.select("source_file", "first_file", "copies", "row_count")
    )


def _are_exact_duplicates(candidates: DataFrame, rows: DataFrame) -> bool:
    """Return whether all files in each candidate group contain the same multiset of rows."""
    group_keys = ["first_file", "copies", *RAW_COLUMNS]
    return (
        join_lookup(rows, candidates, ["source_file"])
        .groupBy("source_file", *group_keys)
        .agg(F.count("*").alias("times"))
        .groupBy(*group_keys, "times")
        .count()
        .filter(col("count") != col("copies"))
        .isEmpty()
    )


def duplicate_reports(
    rows: DataFrame, row_hash: Callable[[int], Column] = _row_hash
) -> DataFrame:
    """Find files that contain exactly the same rows as another file, ignoring row order.

    Only candidate duplicates are compared cell by cell. On a hash collision, the search is
    retried with the next seed for `row_hash`.
    """
    candidate_sets = (
        _find_duplicate_candidates(rows, row_hash(seed)) for seed in count()
    )
    return next(
        candidates
        for candidates in candidate_sets
        if _are_exact_duplicates(candidates, rows)
    )


def load_reconciliation(
    rows: DataFrame, outcomes: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Summarize the rows and kilograms that cleaning drops, nulls or rounds per accepted report."""
    accepted_files = checkpoint(
        filter_accepted(outcomes).select("source_file", "fecha_corte", "rows_seen")
    )
    coded_rows = cleaning.select_coded_rows(
        repartition_small_scan(rows), accepted_files
    )
    cleaned_rows = cleaning.with_clean_columns(coded_rows, profile)
    deduplicated = cleaned_rows.groupBy(
        "source_file", "rows_seen", *INVENTORY_SCHEMA.names
    ).agg(
        F.count("*").alias("rows"),
        F.sum("kg").alias("kg"),
        total_tonnes().alias("tonnes"),
        # Sum per-row differences to avoid the precision loss of subtracting two large totals.
        F.sum(to_hundredths() * 10 - col("kg")).alias("rounding"),
    )
    retained_count = F.sum("rows")
    return deduplicated.groupBy("source_file", col("rows_seen").alias("raw_rows")).agg(
        retained_count.alias("kept_rows"),
        (col("rows_seen") - retained_count).alias("dropped_rows"),
        (retained_count - F.count("*")).alias("repeated_rows"),
        total(when(isnull("cantidad_cajas"), col("rows"))).alias("rows_without_boxes"),
        total(when(isnull("toneladas"), col("rows"))).alias("rows_without_weight"),
        total("kg").alias("kg"),
        total_tonnes("tonnes").alias("toneladas"),
        F.round(total("rounding"), 3).alias("rounding_kg"),
    )
