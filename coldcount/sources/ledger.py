"""The load ledger: an append-only directory of UTF-8 CSV files."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from coldcount.schemas import LEDGER_SCHEMA
from coldcount.sources import csv_files, filesystem
from coldcount.sources.parquet import create_empty_df

_RUN_FILE_PATTERN = r"/run-[^/]+/part-[^/]+\.csv$"


def parse_ledger_files(files: DataFrame) -> DataFrame:
    """Parse each `ledger_file` into the seven ledger columns, matching them by header name."""
    return csv_files.read_by_header(files, "ledger_file", LEDGER_SCHEMA.names)


@dataclass(frozen=True)
class Ledger:
    """A ledger made up of all CSV files under `path`, so legacy ledger files can be copied in."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return a snapshot of the current entries that excludes later appends.

        Files written by `append` share a schema and use Spark's reader. Others are read by header.
        """
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, LEDGER_SCHEMA)
        path = filesystem.escape_glob(self.path)
        is_run_file = col("_metadata.file_path").rlike(_RUN_FILE_PATTERN)
        listing_options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": "*.[cC][sS][vV]",
        }
        entries = self.spark.read.options(
            **listing_options, **csv_files.CSV_READ_OPTIONS
        ).csv(path, LEDGER_SCHEMA)
        external_files = self.spark.read.load(
            path, "binaryFile", **listing_options
        ).filter(~is_run_file)
        external_locations = external_files.select("path", "path").toDF(
            "ledger_file", "location"
        )
        return (
            entries.filter(is_run_file)
            .fillna("")
            .union(parse_ledger_files(external_locations).select(LEDGER_SCHEMA.names))
        )

    def read_run(self, run: str) -> DataFrame:
        """Return the entries appended by the given run."""
        return Ledger(self.spark, f"{self.path}/run-{run}").read()

    def adopt(self, entries: DataFrame) -> None:
        """Import external entries, unless an identical batch has already been imported."""
        checksum_expr = F.sum(xxhash64(*LEDGER_SCHEMA.names).cast("decimal(28,0)"))
        if (
            checksum := entries.fillna("").select(checksum_expr).first()[0]
        ) is not None:
            self.append(entries, f"adopted-{int(checksum) % 2**64:016x}")

    def append(self, entries: DataFrame, run: str | None = None) -> None:
        """Append `entries` as a new subdirectory, unless `run` is already recorded.

        The entries are committed atomically. After a partial write, the next run could
        overwrite a newer report with the one it superseded.
        """
        write_id = uuid.uuid4().hex
        target_path = f"{self.path}/run-{run or write_id}"
        if filesystem.exists(self.spark, target_path):
            return
        staging_path = f"{self.path}/_draft-{write_id}"
        rows = entries.select(LEDGER_SCHEMA.names).fillna("").hint("rebalance")
        rows.write.options(**csv_files.CSV_OPTIONS).csv(staging_path)
        filesystem.publish(self.spark, staging_path, target_path)
