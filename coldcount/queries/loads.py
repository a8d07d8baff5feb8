"""Queries that run end-to-end loads and correct the stored history."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    split_part,
    when,
)

from coldcount.analytics.history_audit import verify_history
from coldcount.functions.measures import total
from coldcount.operators.attempts import (
    format_ledger_time,
    parse_load_effects,
    parse_note_reason,
)
from coldcount.operators.calendar import build_date_filter
from coldcount.operators.snapshots import build_snapshot_catalogue
from coldcount.operators.validation import LOADED, filter_accepted
from coldcount.plans import load, maintenance
from coldcount.plans.load import LoadStage, Outputs, replay_arrivals, run_load
from coldcount.plans.staging import stage_corrections
from coldcount.scratch import checkpoint, new_scratch_path
from coldcount.session import run_concurrently
from coldcount.sources.inbox import StagedReports, WorkbookTable
from coldcount.sources.labelled_history import read_labelled_history
from coldcount.sources.ledger import parse_ledger_files
from coldcount.sources.tables import (
    read_capacity,
    read_history,
    read_input,
    read_reports,
)
from coldcount.sources.warehouse import Warehouse

_ARRIVAL_RUN_TIMES = (datetime(2026, 4, 1), datetime(2026, 6, 1))


class _SimulatedInterruption(Exception):
    """Raised to simulate a failure partway through a load."""


def _seed_outputs(spark: SparkSession, data_dir: str) -> Outputs:
    outputs = Outputs.under(spark, new_scratch_path(spark, "load"))
    ledger = read_input(spark, data_dir, "load_ledger")
    run_concurrently(
        spark,
        lambda: outputs.warehouse.import_history(read_history(spark, data_dir)),
        lambda: outputs.ledger.append(ledger),
    )
    return outputs


def _load_workbooks(spark: SparkSession, data_dir: str) -> Outputs:
    outputs = _seed_outputs(spark, data_dir)
    inbox = WorkbookTable(read_input(spark, data_dir, "inbox_workbooks"))
    run_load(inbox, outputs, read_capacity(spark, data_dir))
    return outputs


def _load_reports(spark: SparkSession, data_dir: str, **options) -> Outputs:
    outputs = _seed_outputs(spark, data_dir)
    inbox = StagedReports(read_reports(spark, data_dir))
    run_load(inbox, outputs, read_capacity(spark, data_dir), **options)
    return outputs


def _seed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.import_history(read_history(spark, data_dir))
    return warehouse


def _get_attempts_by_run(
    outputs: Outputs, run_times: tuple[datetime, ...]
) -> DataFrame:
    """Return ledger entries with their run number and current warehouse row and box counts."""
    run_number = array_position(
        lit([format_ledger_time(run_time) for run_time in run_times]),
        col("fecha_procesamiento"),
    )
    entries = outputs.ledger.read().select(
        run_number.cast("int").alias("run_number"),
        col("archivo_original").alias("source_file"),
        "estado",
        parse_note_reason().alias("reason"),
        col("fecha_archivo").try_cast("date").alias("fecha_corte"),
    )
    aggregations = {
        "rows_in_warehouse": count("*"),
        "boxes_in_warehouse": total("cantidad_cajas"),
    }
    file_totals = (
        outputs.warehouse.read_fact()
        .groupBy("source_file", lit(LOADED).alias("estado"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    joined_df = entries.join(file_totals, ["source_file", "estado"], "left")
    return joined_df.select(*entries.columns, *aggregations).fillna(
        0, list(aggregations)
    )


def workbook_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending inbox workbooks into the existing history and return the fact table."""
    return _load_workbooks(spark, data_dir).warehouse.read_fact()


def load_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending inbox workbooks and return the cells flagged for correction."""
    return _load_workbooks(spark, data_dir).findings.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending staged reports into the existing history and return the fact table."""
    return _load_reports(spark, data_dir).warehouse.read_fact()


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending staged reports and return each report's result as recorded in the ledger."""
    ledger = _load_reports(spark, data_dir, run_name="traced").ledger
    return parse_load_effects(ledger.read_run("traced"), read_history(spark, data_dir))


def force_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged reports regardless of ledger status and return the fact table."""
    return _load_reports(spark, data_dir, force=True).warehouse.read_fact()


def adopt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a desktop tool's snapshots and ledger files and return the fact table."""
    outputs = Outputs.under(spark, new_scratch_path(spark, "adoption"))
    ledger = parse_ledger_files(read_input(spark, data_dir, "ledger_archive"))
    entries = read_input(spark, data_dir, "desktop_snapshots")
    load.import_history(outputs, entries, ledger, read_capacity(spark, data_dir))
    return outputs.warehouse.read_fact()


def verify_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, backfill missing dates from the desktop tool, and verify each snapshot."""
    warehouse = _seed_warehouse(spark, data_dir)
    desktop_fact = read_labelled_history(
        read_input(spark, data_dir, "desktop_snapshots")
    ).fact
    warehouse.import_history(
        desktop_fact.filter(~build_date_filter(read_history(spark, data_dir)))
    )
    return verify_history(warehouse.read_fact())


def successive_loads(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[datetime, ...] = _ARRIVAL_RUN_TIMES,
) -> DataFrame:
    """Replay a load at each of `run_times`, load the remaining reports, and return all attempts."""
    outputs = Outputs.under(spark, new_scratch_path(spark, "load"))
    reports = read_reports(spark, data_dir)
    capacity = read_capacity(spark, data_dir)
    replay_arrivals(reports, outputs, capacity, run_times)
    last_run_time = max(datetime.now(), run_times[-1] + timedelta(seconds=1))
    run_load(StagedReports(reports), outputs, capacity, run_time=last_run_time)
    return _get_attempts_by_run(outputs, (*run_times, last_run_time)).drop(
        "reason", "boxes_in_warehouse"
    )


def retry_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, apply the operators' corrections, retry, and return both runs' attempts."""
    output_dir = new_scratch_path(spark, "load")
    outputs = Outputs.under(spark, output_dir)
    capacity = read_capacity(spark, data_dir)
    reports = read_reports(spark, data_dir)
    first_run_time = datetime.now()
    run_load(StagedReports(reports), outputs, capacity, run_time=first_run_time)

    corrections = read_input(spark, data_dir, "corrected_rows")
    corrected_reports = stage_corrections(reports, corrections, output_dir)
    second_run_time = max(datetime.now(), first_run_time + timedelta(seconds=1))
    run_load(
        StagedReports(corrected_reports), outputs, capacity, run_time=second_run_time
    )
    return _get_attempts_by_run(outputs, (first_run_time, second_run_time))


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the snapshot writes, rerun the load, and audit each stored date."""

    def stop_after_snapshots(stage: LoadStage) -> None:
        if stage is LoadStage.SNAPSHOTS_STORED:
            raise _SimulatedInterruption

    outputs = _seed_outputs(spark, data_dir)
    capacity = read_capacity(spark, data_dir)
    inbox = StagedReports(read_reports(spark, data_dir))
    existing_entries = outputs.ledger.read()
    with suppress(_SimulatedInterruption):
        run_load(inbox, outputs, capacity, on_progress=stop_after_snapshots)
    if not run_load(inbox, outputs, capacity).dates:
        maintenance.refresh_dimensions(outputs.warehouse, capacity)

    logged_date = col("fecha_archivo").try_cast("date").alias("fecha_corte")
    new_loads = (
        filter_accepted(outputs.ledger.read())
        .select(logged_date)
        .exceptAll(filter_accepted(existing_entries).select(logged_date))
        .groupBy("fecha_corte")
        .agg(count("*").alias("new_loads"))
    )
    dim_dates = outputs.warehouse.read_table("dim_fecha").select(
        col("fecha").alias("fecha_corte"), lit(True).alias("in_dim_date")
    )
    distinct_id_count = count_distinct("snapshot_row_id").alias("distinct_ids")
    return (
        build_snapshot_catalogue(outputs.warehouse.read_fact(), distinct_id_count)
        .select("fecha_corte", "source_file", "fact_rows", "distinct_ids", "toneladas")
        .join(new_loads, "fecha_corte", "left")
        .join(dim_dates, "fecha_corte", "left")
        .fillna({"new_loads": 0, "in_dim_date": False})
    )


def replace_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite published snapshots with recounts and return before and after totals per date."""
    warehouse = _seed_warehouse(spark, data_dir)
    before_df = checkpoint(build_snapshot_catalogue(warehouse.read_fact())).alias(
        "before"
    )
    replaced_dates = maintenance.restate_snapshots(
        warehouse, read_reports(spark, data_dir)
    )
    after_df = build_snapshot_catalogue(warehouse.read_fact()).alias("after")
    return before_df.join(after_df, "fecha_corte").select(
        "fecha_corte",
        when(col("fecha_corte").isin(replaced_dates), "REPLACED")
        .otherwise("KEPT")
        .alias("action"),
        "after.source_file",
        col("before.fact_rows").alias("rows_before"),
        col("after.fact_rows").alias("rows_after"),
        col("before.toneladas").alias("toneladas_before"),
        col("after.toneladas").alias("toneladas_after"),
    )


def recode_chambers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored pallets with a bare chamber number to their slots and return the updated rows."""
    warehouse = _seed_warehouse(spark, data_dir)
    return maintenance.recode_chambers(
        warehouse, read_capacity(spark, data_dir)
    ).select(
        "snapshot_row_id",
        "fecha_corte",
        "old_camara",
        "camara",
        "ubicacion_key",
        "tipo_ubicacion",
    )


def scan_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by date and return summary statistics for each partition."""
    partition_dir = split_part(input_file_name(), lit("/"), lit(-2))
    catalogue = build_snapshot_catalogue(
        _seed_warehouse(spark, data_dir)
        .read_fact()
        .withColumn("folder", partition_dir),
        F.min("folder").alias("folder"),
        count_distinct("lote").alias("lots"),
        F.min("snapshot_row_id").alias("smallest_id"),
        F.max("snapshot_row_id").alias("largest_id"),
    )
    return catalogue.select(
        "folder",
        "fecha_corte",
        "source_file",
        "fact_rows",
        "lots",
        "toneladas",
        "smallest_id",
        "largest_id",
    )
