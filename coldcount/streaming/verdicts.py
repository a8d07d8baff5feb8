"""Streaming validation that updates each report's outcome as its rows arrive."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coldcount.operators.validation import (
    Reports,
    with_outcome,
    file_outcomes,
    aggregate_file_stats,
)
from coldcount.schemas import DATE, LONG, REPORT_ROWS_SCHEMA, TEXT, schema
from coldcount.scratch import checkpoint
from coldcount.site_profile import DEFAULT_PROFILE, SiteProfile
from coldcount.sources.parquet import create_empty_df
from coldcount.streaming.job import StreamJob, UpsertTable, hash_bucket

_VERDICT_SCHEMA = schema(
    source_file=TEXT,
    estado=TEXT,
    reason=TEXT,
    fecha_corte=DATE,
    rows_seen=LONG,
    negative_cells=LONG,
    fractional_cells=LONG,
)


@dataclass
class StreamingFileValidator(StreamJob):
    """Validates the known `files` from a stream of their raw rows, using the batch load's rules.

    Streaming state is one small row per file, so a late row can still change the file's snapshot
    date or block it.
    """

    files: DataFrame
    profile: SiteProfile = DEFAULT_PROFILE
    buckets: int = 4

    @cached_property
    def _table(self) -> UpsertTable:
        keys = ["source_file"]
        bucket = hash_bucket(keys, self.buckets)
        return UpsertTable(
            self.spark, f"{self.folder}/verdicts", _VERDICT_SCHEMA, keys, bucket
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.has_started():
            empty_reports = Reports(
                self.files, create_empty_df(self.spark, REPORT_ROWS_SCHEMA)
            )
            self._table.initialise(file_outcomes(empty_reports, self.profile))
        return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_file_stats(stream, self.profile)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        file_stats = checkpoint(batch)
        affected_files = self.files.join(file_stats, "source_file", "left_semi")
        self._table.upsert(with_outcome(affected_files, file_stats), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
