"""Query load attempts in the ledger and build the entries for a new run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from coldcount.functions.dates import export_name, parse_strict_timestamp
from coldcount.functions.text import first_match
from coldcount.operators.lookups import join_lookup
from coldcount.operators.validation import BLOCKED, FAILED, LOADED
from coldcount.schemas import DATE, LONG, TEXT, schema

SUPPLIED_DATES_SCHEMA = schema(fecha_corte=DATE, supplier=TEXT, rows_stored=LONG)
_STORED_NOTE_FORMAT = "stored %d row(s) in %s"
_STORED_NOTE_PATTERN = r"\AOK: stored (\d+) row\(s\) in (\S+)\z"
_SUPERSEDED_PREFIX = "superseded by "


def format_ledger_time(timestamp: datetime) -> str:
    """Format a timestamp for the ledger."""
    return f"{timestamp:%Y-%m-%d %H:%M:%S}"


def with_ledger_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `earlier_attempts` and `pending`. A file name that loaded once is never pending again."""
    entries = ledger.select(col("archivo_original").alias("source_file"), "estado")
    matched_entries = join_lookup(
        entries, files.select("source_file"), ["source_file"], "left_semi"
    )
    status = matched_entries.groupBy("source_file").agg(
        count("*").alias("earlier_attempts"),
        (count_if(col("estado") == LOADED) == 0).alias("pending"),
    )
    return files.join(status, "source_file", "left").fillna(
        {"earlier_attempts": 0, "pending": True}
    )


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that the next run must attempt: new ones and those that have only failed."""
    status = with_ledger_status(files, ledger)
    return status.filter("pending").select("source_file", "earlier_attempts")


def summarize_run(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the files that an incremental run and a forced run would load, fail and skip."""
    is_loaded = col("estado") == LOADED
    mode_summaries = [
        struct(
            lit(mode).alias("mode"),
            count_if(is_attempted & is_loaded).alias("processed"),
            count_if(is_attempted & ~is_loaded).alias("errors"),
            count_if(~is_attempted).alias("skipped"),
        )
        for mode, is_attempted in {
            "incremental": col("pending"),
            "force": lit(True),
        }.items()
    ]
    counts = with_ledger_status(outcomes, ledger).agg(
        array(*mode_summaries).alias("modes")
    )
    return counts.select(inline("modes"))


def _format_note(success_detail: Column) -> Column:
    """Format a ledger note for operators as `<reason>: <detail>`."""
    details = {
        "UNREADABLE": col("read_error"),
        "MISSING_COLUMNS": array_join("missing_titles", ", "),
        "NO_DATE": lit("no readable update time"),
        "NEGATIVE": format_string("%d cell(s) below zero", "negative_cells"),
        "FRACTION": format_string("%d cell(s) not whole", "fractional_cells"),
        "NO_CODES": lit("no row has a product code"),
        "OK": success_detail,
    }
    reason = col("reason")
    detail = first_match((reason == code, text) for code, text in details.items())
    return concat_ws(": ", reason, detail)


def parse_note_reason() -> Column:
    """Extract the reason code from an entry created by `build_ledger_entries`."""
    return substring_index("observacion", ":", 1)


def _partition_folder_name() -> Column:
    return concat(lit("fecha_corte="), "fecha_corte")


def parse_load_effects(entries: DataFrame, previous_fact: DataFrame) -> DataFrame:
    """Parse each file's result from a load's `entries`: STORED, SUPERSEDED or REJECTED.

    `rows_replaced` is counted in the pre-load fact table. It isn't part of the note, which must
    be the same whether or not the load was interrupted.
    """
    note = col("observacion")
    superseded_prefix = f"OK: {_SUPERSEDED_PREFIX}"
    rows_stored, folder = (
        nullif(regexp_extract(note, _STORED_NOTE_PATTERN, n), lit("")) for n in (1, 2)
    )
    previous_counts = previous_fact.groupBy(
        _partition_folder_name().alias("earlier_folder")
    ).count()
    superseded_by = when(
        note.startswith(superseded_prefix),
        substr(note, lit(len(superseded_prefix) + 1)),
    )
    effect = when(folder.isNotNull(), "STORED").when(
        superseded_by.isNotNull(), "SUPERSEDED"
    )
    return entries.join(
        broadcast(previous_counts), folder == col("earlier_folder"), "left"
    ).select(
        "archivo_original",
        "fecha_archivo",
        "estado",
        effect.otherwise("REJECTED").alias("effect"),
        folder.alias("folder"),
        superseded_by.alias("superseded_by"),
        zeroifnull(rows_stored.cast("long")).alias("rows_stored"),
        zeroifnull("count").alias("rows_replaced"),
        note,
    )


def build_ledger_entries(
    outcomes: DataFrame, run_time: datetime, supplied_dates: DataFrame | None = None
) -> DataFrame:
    """Build one ledger row per attempted file.

    If `supplied_dates` (see `SUPPLIED_DATES_SCHEMA`) is given, an accepted file's note names the
    partition folder that it wrote or the file that superseded it.
    """
    success_detail = format_string("%d of %d row(s) kept", "coded_rows", "rows_seen")
    if supplied_dates is not None:
        outcomes = outcomes.join(broadcast(supplied_dates), "fecha_corte", "left")
        stored_detail = format_string(
            _STORED_NOTE_FORMAT, "rows_stored", _partition_folder_name()
        )
        superseded_detail = concat(lit(_SUPERSEDED_PREFIX), "supplier")
        success_detail = when(
            col("supplier") == col("source_file"), stored_detail
        ).otherwise(superseded_detail)
    export_filename = concat(export_name("fecha_corte"), lit(".xlsx"))
    return outcomes.select(
        col("source_file").alias("archivo_original"),
        col("fecha_corte").cast("string").alias("fecha_archivo"),
        lit(format_ledger_time(run_time)).alias("fecha_procesamiento"),
        "estado",
        when(col("estado") == LOADED, export_filename).alias("archivo_excel_salida"),
        lit("").alias("archivo_csv_salida"),
        _format_note(success_detail).alias("observacion"),
    ).fillna("")


def get_valid_attempts(ledger: DataFrame) -> DataFrame:
    """Return the entries with a valid status and timestamp, adding the latter as `attempted_at`.

    The ledger is edited by hand, so malformed entries can't be trusted.
    """
    return (
        ledger.filter(col("estado").isin(LOADED, BLOCKED, FAILED))
        .withColumn("attempted_at", parse_strict_timestamp(col("fecha_procesamiento")))
        .filter(isnotnull("attempted_at"))
    )
