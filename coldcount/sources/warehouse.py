"""Star schema storage: a Parquet fact table partitioned by snapshot date, and its dimensions."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id, struct

from coldcount.operators.dimensions import Dimensions
from coldcount.operators.snapshots import validate_snapshots
from coldcount.schemas import FACT_SCHEMA
from coldcount.scratch import working_folder
from coldcount.session import run_concurrently, repartition_small_scan
from coldcount.sources import filesystem, parquet

FACT_TABLE = "fact_inventario"
_REWRITES_DIR = "_rewrites"
_SMALL_WRITE_ROWS = 500_000
_MAX_SORTED_ROWS = 2_000_000
_MIN_FILE_ROWS = 5_000


class SnapshotError(ValueError):
    """Raised when writing a snapshot would corrupt the stored history."""


class StoredSnapshot(NamedTuple):
    """The date, source file and row count of a written snapshot."""

    fecha_corte: date
    source_file: str
    rows_stored: int


def _require_storable_snapshots(
    snapshots: DataFrame, files: DataFrame
) -> list[StoredSnapshot]:
    """Return a summary of each snapshot to write, or raise `SnapshotError` if any is invalid."""
    by_date = validate_snapshots(snapshots, files).groupBy("fecha_corte")
    date_stats = by_date.agg(
        F.min("source_file"), F.sum("fact_rows"), F.count("*")
    ).collect()
    for day, sample_file, _, count in date_stats:
        if day is None:
            raise SnapshotError(
                f"The snapshot of {sample_file} is empty or lacks a single date."
            )
        if count > 1:
            raise SnapshotError(
                f"{count} snapshots are dated {day}, among them {sample_file}."
            )
    return sorted(StoredSnapshot(*row[:3]) for row in date_stats)


def _needs_repartition(fact: DataFrame) -> bool:
    """Check whether writing `fact` as is would overload a task or create too many small files."""
    with parquet.limit_split_size(fact.sparkSession):
        with_task_id = fact.select("fecha_corte").withColumn(
            "task", spark_partition_id()
        )
        rows_per_file = with_task_id.groupBy("task", "fecha_corte").count()
        rows_per_task = rows_per_file.groupBy("task").agg(F.sum("count").alias("rows"))
        totals = rows_per_file.select(
            F.count("*"), count_distinct("fecha_corte"), F.sum("count")
        )
        task_stats = rows_per_task.select(struct(F.count("*"), F.max("rows"))).scalar()
        num_files, num_dates, num_rows, (num_tasks, max_task_rows) = totals.select(
            "*", task_stats
        ).first()
    if num_tasks <= 1 or max_task_rows > _MAX_SORTED_ROWS:
        return True
    return num_files > num_dates + num_tasks and num_rows < num_files * _MIN_FILE_ROWS


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. Plain Parquet has no locks, so only one job may write at a time."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root}/{table}"

    def read_fact(self) -> DataFrame:
        """Read all currently stored snapshots, or return an empty DataFrame if there are none."""
        return parquet.read_table(self.spark, self.path(FACT_TABLE), FACT_SCHEMA)

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the snapshots that exist for `dates`, without opening any other partition."""
        root = self.path(FACT_TABLE)
        pattern = f"fecha_corte={{{','.join(map(str, dates))}}}"
        folders = filesystem.list_matching_names(self.spark, root, pattern)
        if not folders:
            return parquet.create_empty_df(self.spark, FACT_SCHEMA)
        paths = [f"{filesystem.escape_glob(root)}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(FACT_SCHEMA)
            .option("basePath", root)
            .parquet(*paths)[FACT_SCHEMA.names]
        )

    def date_versions(self) -> dict[date, str]:
        """Map each stored date to a version string that changes on every write of its snapshot."""
        versions = filesystem.get_partition_versions(
            self.spark, self.path(FACT_TABLE), "fecha_corte"
        )
        return {date.fromisoformat(day): version for day, version in versions.items()}

    def write_dates(self, fact: DataFrame) -> None:
        """Overwrite the date partitions in `fact`. Each task writes one file per date it holds."""
        self.finish_rewrite()
        with parquet.limit_split_size(self.spark):
            parquet.replace_partitions(fact, self.path(FACT_TABLE), "fecha_corte")

    def rewrite_dates(self, fact: DataFrame) -> None:
        """Like `write_dates`, for rows whose only source is the partitions being overwritten.

        All rows are staged next to the fact table first, so none are lost if the job is killed.
        """
        rewrites_dir = self.path(_REWRITES_DIR)
        draft_path = f"{rewrites_dir}/draft-{uuid.uuid4().hex}"
        fact.write.options(**parquet.SMALL_ROW_GROUPS).parquet(draft_path)
        filesystem.publish(self.spark, draft_path, f"{rewrites_dir}/pending")
        filesystem.remove(self.spark, self.finish_rewrite())

    def finish_rewrite(self) -> str | None:
        """Publish the pending rewrite, if any, and return the new path of its staged copy."""
        rewrites_dir = self.path(_REWRITES_DIR)
        pending_path = f"{rewrites_dir}/pending"
        finished_path = f"{rewrites_dir}/finished-{uuid.uuid4().hex}"
        if not filesystem.exists(self.spark, pending_path):
            return None
        staged = parquet.read_table(self.spark, pending_path, FACT_SCHEMA)
        with parquet.limit_split_size(self.spark):
            parquet.replace_partitions(staged, self.path(FACT_TABLE), "fecha_corte")
        filesystem.publish(self.spark, pending_path, finished_path)
        return finished_path

    def import_history(self, fact: DataFrame) -> None:
        """Like `write_dates`, for input with arbitrary partitioning.

        Input that is already well partitioned is not shuffled. Otherwise it is rebalanced by
        date first, which also splits large dates.
        """
        fact = fact.select(FACT_SCHEMA.names)
        self.write_dates(
            fact.hint("rebalance", "fecha_corte") if _needs_repartition(fact) else fact
        )

    def replace_snapshots(
        self,
        snapshots: DataFrame,
        files: DataFrame,
        *exports: Callable[[DataFrame], None],
    ) -> list[StoredSnapshot]:
        """Overwrite each snapshot's date partition and return summaries sorted by date.

        `snapshots` is the output of `build_fact_snapshots` for `files`. It is staged and validated
        first. Nothing is written if a snapshot is empty, doesn't have exactly one date, shares its
        date with another, or isn't the one that `files` declares for that date. Otherwise each
        callback in `exports` runs on the staged rows concurrently with the write.
        """
        declared = {
            tuple(row) for row in files.select("fecha_corte", "source_file").collect()
        }
        if not declared:
            return []
        with working_folder(self.spark, "snapshots") as staging_dir:
            snapshots.write.options(**parquet.SMALL_ROW_GROUPS).parquet(
                staging_dir, compression="zstd"
            )
            staged = parquet.read_table(self.spark, staging_dir, snapshots.schema)
            summaries = _require_storable_snapshots(staged, files)
            for day, source_file, _ in summaries:
                if (day, source_file) not in declared:
                    raise SnapshotError(
                        f"The snapshot of {source_file} wasn't declared for {day}."
                    )
            is_small = (
                sum(summary.rows_stored for summary in summaries) < _SMALL_WRITE_ROWS
            )
            write_fact = partial(
                self.write_dates,
                repartition_small_scan(staged, ["fecha_corte"]) if is_small else staged,
            )
            run_concurrently(
                self.spark, write_fact, *(partial(export, staged) for export in exports)
            )
        return summaries

    def read_table(self, table: str) -> DataFrame:
        """Read a table other than the fact table."""
        return self.spark.read.parquet(filesystem.escape_glob(self.path(table)))

    def write_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table other than the fact table and read it back."""
        return parquet.write_table(df, self.path(table))

    def has_dimensions(self) -> bool:
        """Check whether all four dimension tables exist."""
        return all(
            filesystem.exists(self.spark, self.path(name))
            for name in Dimensions._fields
        )

    def read_dimensions(self) -> Dimensions:
        """Read the four dimension tables."""
        return Dimensions(*map(self.read_table, Dimensions._fields))

    def write_dimensions(self, dimensions: Dimensions) -> Dimensions:
        """Overwrite the four dimension tables and read them back."""
        writes = [
            partial(self.write_table, *table) for table in dimensions._asdict().items()
        ]
        return Dimensions(*run_concurrently(self.spark, *writes))
