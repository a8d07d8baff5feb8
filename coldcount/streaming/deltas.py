"""Log-structured tables to which each micro-batch appends only its own rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coldcount.scratch import checkpoint
from coldcount.sources import filesystem, parquet

_FAN_IN = 8
_COMMIT_MARKER_PREFIX = "_batches-"


def _list_delta_folders(num_batches: int) -> list[str]:
    """List folders for `num_batches`, newest first. Each base-8 digit is a level's folder count."""
    folders, level = [], 0
    while num_batches:
        num_batches, digit = divmod(num_batches, _FAN_IN)
        folders += [f"level{level}-{index}" for index in range(digit, 0, -1)]
        level += 1
    return folders


@dataclass
class DeltaTable:
    """A merge-on-read table that stores each batch's changes in a separate Parquet folder.

    Compaction is tiered: every eighth batch merges the previous seven, every 64th also merges the
    previous seven compacted folders, and so on. Each row is rewritten a logarithmic number of
    times, and readers open few folders. A batch only overwrites a folder that has already been
    compacted, so it is always safe to retry.

    `combine` must be able to reduce any union of raw changes and its own output.
    """

    spark: SparkSession
    path: str
    columns: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read and combine the changes from all committed batches."""
        return self.combine(self.before(self._committed()))

    def before(self, batch_id: int) -> DataFrame:
        """Read the rows written by batches before `batch_id`, without combining them."""
        return self._union(_list_delta_folders(batch_id))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. Ids must be consecutive from zero, empty batches included."""
        if self._committed() > batch_id:
            return
        target, *retained = _list_delta_folders(batch_id + 1)
        to_compact = self._union(
            [
                folder
                for folder in _list_delta_folders(batch_id)
                if folder not in retained
            ]
        )
        parquet.write_table(
            self.combine(to_compact.unionByName(changes)), f"{self.path}/{target}"
        )
        filesystem.touch(
            self.spark, f"{self.path}/{target}/{_COMMIT_MARKER_PREFIX}{batch_id + 1}"
        )

    def _committed(self) -> int:
        markers = filesystem.list_matching_names(
            self.spark, self.path, f"*/{_COMMIT_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_COMMIT_MARKER_PREFIX)) for name in markers),
            default=0,
        )

    def _union(self, folders: list[str]) -> DataFrame:
        dfs = (
            parquet.read_table(self.spark, f"{self.path}/{folder}", self.columns)
            for folder in folders
        )
        return reduce(
            DataFrame.union, dfs, parquet.create_empty_df(self.spark, self.columns)
        )


def deduplicate_across_batches(
    df: DataFrame, date_col: str, path: str, batch_id: int
) -> DataFrame:
    """Return the distinct rows not seen in earlier batches and record them in a table at `path`.

    The table is sorted by `date_col`, so the scan can skip rows for other dates.
    """
    sort_cols = [date_col, *df.drop(date_col).columns]
    seen = DeltaTable(
        df.sparkSession, path, df.schema, lambda table: table.orderBy(sort_cols)
    )
    dates = [value for (value,) in df.select(date_col).distinct().collect()]
    new_rows = checkpoint(
        df.subtract(seen.before(batch_id).filter(col(date_col).isin(dates)))
    )
    seen.add(new_rows, batch_id)
    return new_rows
