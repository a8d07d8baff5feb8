"""The base class and upsert table shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from coldcount.schemas import TEXT, schema
from coldcount.scratch import checkpoint
from coldcount.sources import filesystem, parquet

_BUCKET_COLUMN = "bucket"


@dataclass
class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under `folder`."""

    spark: SparkSession
    folder: str

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to `write_batch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The same batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result."""

    def has_started(self) -> bool:
        """Check whether this or an earlier process has started the stream."""
        return filesystem.exists(self.spark, f"{self.folder}/progress")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without an interval such as `5 minutes`, it stops once caught up."""
        updates = self.prepare(stream).writeStream.outputMode("update")
        writer = updates.foreachBatch(self.write_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    """Hash `keys` evenly into `num_buckets`. An existing table's bucket count must not change."""
    return pmod(xxhash64(*keys), lit(num_buckets))


@dataclass
class UpsertTable:
    """A plain Parquet table in which each batch rewrites only the affected buckets.

    `bucket` is a low-cardinality expression over `keys`.
    """

    spark: SparkSession
    path: str
    columns: StructType
    keys: Sequence[str]
    bucket: Column

    def read(self) -> DataFrame:
        """Read the table without its bucket column."""
        return self._read(self.path).drop(_BUCKET_COLUMN)

    def initialise(self, df: DataFrame) -> None:
        """Seed the table before its first batch."""
        parquet.replace_partitions(self._bucketed(df), self.path, _BUCKET_COLUMN)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert `changes`, replacing existing rows that have the same non-null keys."""

        def apply_upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, list(self.keys), "left_anti").unionByName(
                updates
            )

        self.merge(changes, batch_id, apply_upsert)

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected buckets with `combine(existing, changes)`, exactly once per batch.

        The new buckets are staged first. A replayed batch only republishes its staged copy, so
        nothing is double-counted, or lost if the job failed while swapping folders. Staging uses
        a dedicated commit marker because not every committer writes `_SUCCESS`.
        """
        # Evaluate on replay too, because a stateful batch only commits its state when it is read.
        changes = checkpoint(changes.select(self.columns.names))
        staging_dir = f"{self.path}/_staging/buckets"
        marker = f"{staging_dir}/_batch-{batch_id}"
        if not filesystem.exists(self.spark, marker):
            affected_buckets = [
                name for (name,) in changes.select(self._label()).distinct().collect()
            ]
            if not affected_buckets:
                return
            existing = (
                self._read(self.path)
                .filter(col(_BUCKET_COLUMN).isin(affected_buckets))
                .drop(_BUCKET_COLUMN)
            )
            parquet.write_table(self._bucketed(combine(existing, changes)), staging_dir)
            filesystem.touch(self.spark, marker)
        parquet.replace_partitions(self._read(staging_dir), self.path, _BUCKET_COLUMN)

    def _label(self) -> Column:
        return self.bucket.cast("string").alias(_BUCKET_COLUMN)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns.names, self._label()).hint(
            "rebalance", _BUCKET_COLUMN
        )

    def _read(self, path: str) -> DataFrame:
        return parquet.read_table(
            self.spark, path, schema(self.columns, **{_BUCKET_COLUMN: TEXT})
        )
