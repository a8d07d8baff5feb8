"""Select the source report for each date and build that date's fact snapshot from its rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    lower,
    max_by,
    sha1,
    shiftright,
    struct,
    when,
)

from coldcount.functions.dates import date_key
from coldcount.functions.measures import total_tonnes
from coldcount.operators import cleaning
from coldcount.operators.calendar import get_snapshot_dates
from coldcount.operators.numbering import number_rows
from coldcount.operators.validation import filter_accepted
from coldcount.schemas import FACT_SCHEMA, INVENTORY_SCHEMA
from coldcount.scratch import checkpoint
from coldcount.session import repartition_small_scan
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile

_MIN_BLOCK_BITS, _MAX_BLOCK_BITS = 10, 21
_BLOCKS_PER_CORE = 16


def load_order(file_col: str = "source_file", first: Sequence[str] = ()) -> Column:
    """Return the sort key for file precedence: the `first` columns, then case-insensitive name."""
    return struct(*first, lower(file_col), file_col)


def get_latest_file_per_date(outcomes: DataFrame) -> DataFrame:
    """Return each date's last accepted file in load order and its count of accepted files."""
    latest_file = max_by(struct("source_file", "coded_rows"), load_order())
    return (
        filter_accepted(outcomes)
        .groupBy("fecha_corte")
        .agg(latest_file.alias("chosen"), count("*").alias("accepted_files"))
        .select("fecha_corte", "chosen.*", "accepted_files")
    )


def find_recounts(outcomes: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the `get_latest_file_per_date` rows for dates that already exist in `fact`."""
    existing_dates = broadcast(get_snapshot_dates(fact))
    return get_latest_file_per_date(outcomes).join(
        existing_dates, "fecha_corte", "left_semi"
    )


def _sheet_block(files: DataFrame) -> Column:
    """Return the block ID expression for sheet rows.

    Blocks are small enough to use every core, and otherwise large enough to fill an output file.
    Each block holds one date, so the row numbering shuffle also groups the rows for writing.
    """
    row_count = files.select(F.sum("coded_rows")).first()[0] or 0
    target_blocks = (
        _BLOCKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    )
    block_bits = min(
        max((row_count // target_blocks).bit_length(), _MIN_BLOCK_BITS), _MAX_BLOCK_BITS
    )
    return shiftright("sheet_row", block_bits)


def build_fact_snapshots(
    rows: DataFrame, files: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Build one fact row per pallet for the reports in `files`.

    `files` must have `source_file`, `fecha_corte` and `coded_rows`. Rows with a product code are
    numbered from 2 to allow for a header; this is the only time the rows are shuffled. The row ID
    hashes only the date, file and row number, so reloading a report produces the same IDs.
    """
    files = checkpoint(files.select("source_file", "fecha_corte", "coded_rows"))
    block = _sheet_block(files)
    file_dates = files.drop("coded_rows")
    return (
        cleaning.select_coded_rows(
            repartition_small_scan(rows, ["source_file", block]), file_dates
        )
        .transform(cleaning.with_clean_columns, profile)
        .select("source_file", "sheet_row", *INVENTORY_SCHEMA.names)
        .transform(number_rows, "place", ["source_file"], ["sheet_row"], block)
        .transform(cleaning.with_placement, profile)
        .transform(cleaning.with_member_keys)
        .withColumns(
            {"pallets": lit(1).cast("long"), "source_row_num": col("place") + 1}
        )
        .transform(with_row_keys)
        .select(FACT_SCHEMA.names)
    )


def with_row_keys(numbered_rows: DataFrame) -> DataFrame:
    """Add `fecha_key` and `snapshot_row_id`."""
    natural_key = concat_ws("|", "fecha_corte", "source_file", "source_row_num")
    keys = {"fecha_key": date_key("fecha_corte"), "snapshot_row_id": sha1(natural_key)}
    return numbered_rows.withColumns(keys)


def validate_snapshots(snapshots: DataFrame, files: DataFrame) -> DataFrame:
    """Flag each file's snapshot as `storable` if it is non-empty and all its rows share one date.

    The check uses only the rows in `snapshots`. `files` just lists the expected source files.
    """
    min_date = F.min("fecha_corte")
    max_date = F.max("fecha_corte")
    row_count = count("*")
    is_storable = (count("fecha_corte") == row_count) & (min_date == max_date)
    actual = snapshots.groupBy("source_file").agg(
        when(is_storable, min_date).alias("fecha_corte"),
        row_count.alias("fact_rows"),
        is_storable.alias("storable"),
    )
    expected = files.select("source_file").distinct()
    return expected.join(actual, "source_file", "full").fillna(
        {"fact_rows": 0, "storable": False}
    )


def build_snapshot_catalogue(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize each snapshot date with its source file, row count, tonnes and any `extra_aggs`."""
    return fact.groupBy("fecha_corte").agg(
        F.min("source_file").alias("source_file"),
        count("*").alias("fact_rows"),
        total_tonnes().alias("toneladas"),
        *extra_aggs,
    )
