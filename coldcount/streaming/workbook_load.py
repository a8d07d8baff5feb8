"""A streaming job that loads workbooks as they arrive."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from coldcount.operators.attempts import (
    SUPPLIED_DATES_SCHEMA,
    build_ledger_entries,
    with_ledger_status,
)
from coldcount.operators.snapshots import build_fact_snapshots, load_order
from coldcount.operators.validation import Reports, filter_accepted, file_outcomes
from coldcount.plans.load import Outputs
from coldcount.plans.maintenance import update_dimensions
from coldcount.schemas import DATE, LOCAL_TIME, TEXT, schema
from coldcount.scratch import checkpoint, working_folder
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources import filesystem, parquet
from coldcount.sources.folders import LISTING_SCHEMA
from coldcount.sources.inbox import WorkbookFolder
from coldcount.sources.workbooks import discover_workbooks, stage_workbook_reports
from coldcount.streaming.job import StreamJob, UpsertTable

_SNAPSHOT_SOURCE_SCHEMA = schema(
    fecha_corte=DATE, source_file=TEXT, modified_at=LOCAL_TIME
)


def _get_latest_workbooks(workbooks: DataFrame) -> DataFrame:
    latest = max_by(
        struct("source_file", "modified_at"), load_order(first=["modified_at"])
    )
    return (
        workbooks.groupBy("fecha_corte")
        .agg(latest.alias("last"))
        .select("fecha_corte", "last.*")
    )


@dataclass
class WorkbookLoad(StreamJob):
    """Loads each date's snapshot from its most recently modified accepted workbook.

    The warehouse and ledger are stored under `folder`, along with a table mapping each date to its
    source workbook. Each stream entry holds either a workbook's `content` or its `location`.
    """

    capacity: DataFrame
    profile: SiteProfile = DEFAULT_PROFILE

    @cached_property
    def outputs(self) -> Outputs:
        """The job's output locations."""
        return Outputs.under(self.spark, self.folder)

    @cached_property
    def _suppliers(self) -> UpsertTable:
        year = F.year("fecha_corte")
        path = f"{self.folder}/suppliers"
        return UpsertTable(
            self.spark, path, _SNAPSHOT_SOURCE_SCHEMA, ["fecha_corte"], year
        )

    def poll(self, inbox: WorkbookFolder) -> None:
        """Load new workbooks from `inbox`. A rejected workbook is retried once it is modified.

        The stream reads a table of recorded arrivals, so a replayed batch lists the same workbooks
        even if the folder has changed.
        """
        path = f"{self.folder}/arrivals"
        recorded = parquet.read_table(self.spark, path, LISTING_SCHEMA)
        new_entries = inbox.entries().join(
            recorded, ["file_path", "modified_at"], "left_anti"
        )
        status = with_ledger_status(
            checkpoint(discover_workbooks(new_entries)), self.outputs.ledger.read()
        )
        arrivals = checkpoint(
            status.filter("pending").withColumnRenamed("source_file", "file_path")
        )
        if not arrivals.isEmpty():
            arrivals.select(LISTING_SCHEMA.names).write.mode("append").parquet(path)
        if filesystem.exists(self.spark, path):
            reader = self.spark.readStream.schema(LISTING_SCHEMA).option(
                "maxFileAge", "36500d"
            )
            self.start(reader.parquet(filesystem.escape_glob(path))).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return discover_workbooks(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if "location" in batch.columns:
            # Deduplicate files that were modified more than once before being read.
            by_file = batch.groupBy("source_file", "location")
            batch = by_file.agg(F.max("modified_at").alias("modified_at"))
        with working_folder(self.spark, "workbook-cells") as staging_dir:
            reports = stage_workbook_reports(batch, self.profile, staging_dir)
            self._load(reports, batch.select("source_file", "modified_at"), batch_id)

    def _load(self, reports: Reports, modified_times: DataFrame, batch_id: int) -> None:
        outcomes = checkpoint(
            file_outcomes(reports, self.profile).join(modified_times, "source_file")
        )
        if outcomes.isEmpty():
            return
        self._suppliers.merge(
            filter_accepted(outcomes),
            batch_id,
            lambda existing, updates: _get_latest_workbooks(existing.union(updates)),
        )
        warehouse = self.outputs.warehouse
        snapshot_sources = self._suppliers.read()
        files_to_load = checkpoint(
            snapshot_sources.join(
                filter_accepted(outcomes), _SNAPSHOT_SOURCE_SCHEMA.names
            )
        )
        snapshots = build_fact_snapshots(reports.rows, files_to_load, self.profile)
        if stored_snapshots := warehouse.replace_snapshots(snapshots, files_to_load):
            update_dimensions(warehouse, self.capacity, self.profile)

        row_counts = parquet.create_local_df(
            self.spark, stored_snapshots, SUPPLIED_DATES_SCHEMA
        ).drop("supplier")
        source_by_date = snapshot_sources.select(
            "fecha_corte", col("source_file").alias("supplier")
        )
        supplied_dates = source_by_date.join(row_counts, "fecha_corte", "left")
        entries = build_ledger_entries(outcomes, datetime.now(), supplied_dates)
        without_review_copy = entries.withColumn("archivo_excel_salida", lit(""))
        self.outputs.ledger.append(without_review_copy, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self.outputs.warehouse.read_fact()
