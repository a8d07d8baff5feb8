"""Load health metrics over sliding seven-day windows, computed from a stream of ledger entries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_sub, explode, lit, to_date

from coldcount.functions.dates import year_month
from coldcount.operators.attempts import get_valid_attempts
from coldcount.operators.validation import BLOCKED, FAILED, LOADED
from coldcount.schemas import DATE, DOUBLE, LONG, schema
from coldcount.scratch import checkpoint
from coldcount.streaming.deltas import deduplicate_across_batches
from coldcount.streaming.job import StreamJob, UpsertTable

_WINDOW_SCHEMA = schema(
    window_start=DATE, loaded=LONG, blocked=LONG, failed=LONG, error_share=DOUBLE
)
_STATES = {"loaded": LOADED, "blocked": BLOCKED, "failed": FAILED}
_ATTEMPT_KEYS = ["archivo_original", "estado", "attempted_at"]
_WINDOW_DAYS = 7


def _aggregate_window_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in _STATES)
    )
    error_count = col("blocked") + col("failed")
    return totals.withColumn("error_share", error_count / (error_count + col("loaded")))


class LedgerMonitor(StreamJob):
    """Counts loaded, blocked and failed attempts in seven-day windows starting at each midnight.

    Entries are deduplicated regardless of how far apart they arrive. The deduplication state
    therefore never expires, and is stored in Parquet rather than in executor memory.
    """

    @cached_property
    def _table(self) -> UpsertTable:
        month = year_month("window_start")
        return UpsertTable(
            self.spark,
            f"{self.folder}/windows",
            _WINDOW_SCHEMA,
            ["window_start"],
            month,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        attempts = get_valid_attempts(stream).fillna({"archivo_original": ""})
        return attempts.select(to_date("attempted_at").alias("day"), *_ATTEMPT_KEYS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        attempts = checkpoint(batch.distinct())
        new_attempts = deduplicate_across_batches(
            attempts, "day", f"{self.folder}/attempts", batch_id
        )
        status_counts = (
            count_if(new_attempts.estado == status).alias(name)
            for name, status in _STATES.items()
        )
        counts = (
            new_attempts.groupBy("day")
            .agg(*status_counts)
            .withColumn("days_back", explode(lit(list(range(_WINDOW_DAYS)))))
            .withColumn("window_start", date_sub("day", "days_back"))
        )
        self._table.merge(
            _aggregate_window_counts(counts),
            batch_id,
            lambda existing, updates: _aggregate_window_counts(existing.union(updates)),
        )

    def read(self) -> DataFrame:
        return self._table.read()
