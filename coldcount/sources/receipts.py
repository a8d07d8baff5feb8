"""Receipts that record what the last load wrote, so that a restart can skip completed dates.

A receipt is valid only while the report, site profile, date partition and review copy are all
unchanged. Dates without a valid receipt are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    concat_ws,
    count,
    isnull,
    lit,
    sha1,
    xxhash64,
)

from coldcount.functions.dates import export_name
from coldcount.schemas import DATE, LONG, TEXT, schema
from coldcount.site_profile import SiteProfile
from coldcount.sources import filesystem, parquet
from coldcount.sources.review import ReviewCopies
from coldcount.sources.warehouse import FACT_TABLE, StoredSnapshot, Warehouse

_TABLE = "load_receipts"
_RECEIPTS_SCHEMA = schema(
    fecha_corte=DATE, source_file=TEXT, rows_stored=LONG, seal=TEXT
)


def _compute_digests(
    rows: DataFrame, files: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Return the `export_name` and a `digest` of the rows and profile for each date in `files`."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(20)")
    dated_rows = rows.join(
        broadcast(files.select("source_file", "fecha_corte")), "source_file"
    )
    digest = concat_ws("|", count("*"), F.sum(row_hash), sha1(lit(repr(profile))))
    digests = dated_rows.groupBy("fecha_corte").agg(digest.alias("digest"))
    return digests.withColumn("export_name", export_name("fecha_corte"))


class LoadReceipts:
    """Validates and writes receipts for a load of `rows`. `files` must have one report per date."""

    def __init__(
        self,
        warehouse: Warehouse,
        review: ReviewCopies,
        rows: DataFrame,
        files: DataFrame,
        profile: SiteProfile,
    ):
        self._warehouse, self._review = warehouse, review
        self._reports = {
            row.fecha_corte: row
            for row in _compute_digests(rows, files, profile).collect()
        }

    def _seals(self, snapshots: Sequence[StoredSnapshot]) -> list[str]:
        spark = self._warehouse.spark
        fact_path = self._warehouse.path(FACT_TABLE)
        reports = [self._reports[snapshot.fecha_corte] for snapshot in snapshots]
        fact_partitions = [f"fecha_corte={report.fecha_corte}" for report in reports]
        review_partitions = [f"export_name={report.export_name}" for report in reports]
        fingerprint_parts = zip(
            (report.digest for report in reports),
            filesystem.fingerprint_folders(spark, fact_path, fact_partitions),
            filesystem.fingerprint_folders(spark, self._review.path, review_partitions),
        )
        return list(map("|".join, fingerprint_parts))

    def valid(self) -> list[StoredSnapshot]:
        """Return the stored snapshots whose fingerprints still match and so need no rewrite."""
        receipts_df = parquet.read_table(
            self._warehouse.spark, self._warehouse.path(_TABLE), _RECEIPTS_SCHEMA
        )
        receipts = [
            row for row in receipts_df.collect() if row.fecha_corte in self._reports
        ]
        snapshots = [StoredSnapshot(*row[:-1]) for row in receipts]
        fingerprints = self._seals(snapshots)
        return [
            snapshot
            for snapshot, row, fingerprint in zip(snapshots, receipts, fingerprints)
            if row.seal == fingerprint
        ]

    def write(self, snapshots: Sequence[StoredSnapshot]) -> None:
        """Overwrite all receipts with those for `snapshots`, which must already be fully written."""
        receipts = [
            (*snapshot, fingerprint)
            for snapshot, fingerprint in zip(snapshots, self._seals(snapshots))
        ]
        receipts_df = parquet.create_local_df(
            self._warehouse.spark, receipts, _RECEIPTS_SCHEMA
        )
        self._warehouse.write_table(_TABLE, receipts_df.coalesce(1))
