"""Storage for invalid cells from each report's latest load attempt, for operators to correct."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldcount.operators.lookups import join_lookup
from coldcount.operators.validation import TOTAL, count_cells
from coldcount.schemas import DATE, DOUBLE, LONG, TEXT, schema
from coldcount.scratch import checkpoint
from coldcount.session import run_concurrently
from coldcount.sources import csv_files, filesystem
from coldcount.sources.parquet import read_table, write_table

_CELLS_SCHEMA = schema(
    source_file=TEXT,
    fecha_corte=DATE,
    sheet_row=LONG,
    column_name=TEXT,
    problem=TEXT,
    value=DOUBLE,
    raw_code=TEXT,
    raw_product=TEXT,
)
_COUNTS_SCHEMA = schema(source_file=TEXT, problem=TEXT, column_name=TEXT, cells=LONG)
_PROBLEM_KEYS = ["source_file", "problem"]


@dataclass(frozen=True)
class Findings:
    """Findings under `path`: the `cells` and `counts` tables, plus a CSV export in `to_correct`."""

    spark: SparkSession
    path: str

    def exist(self) -> bool:
        """Return whether any load has written findings to this path."""
        return filesystem.exists(self.spark, f"{self.path}/cells")

    def replace(self, attempted_files: DataFrame, new_cells: DataFrame) -> None:
        """Replace the findings for `attempted_files` with `new_cells`, keeping all others."""
        retained_cells = self.read_cells().join(
            attempted_files, "source_file", "left_anti"
        )
        sort_cols = ["source_file", "sheet_row", "column_name", "problem"]
        merged_cells = checkpoint(
            retained_cells.unionByName(new_cells).orderBy(sort_cols)
        )
        csv_writer = merged_cells.write.mode("overwrite").options(
            **csv_files.CSV_OPTIONS
        )
        run_concurrently(
            self.spark,
            lambda: write_table(merged_cells, f"{self.path}/cells"),
            lambda: write_table(
                count_cells(merged_cells, *_PROBLEM_KEYS), f"{self.path}/counts"
            ),
            lambda: csv_writer.csv(f"{self.path}/to_correct"),
        )

    def read_cells(self) -> DataFrame:
        """Return one row per invalid cell and `problem`."""
        return read_table(self.spark, f"{self.path}/cells", _CELLS_SCHEMA)

    def read_counts(self) -> DataFrame:
        """Return invalid cell counts by file, problem and column, including TOTAL rows."""
        return read_table(self.spark, f"{self.path}/counts", _COUNTS_SCHEMA)

    def read(self) -> DataFrame:
        """Return invalid cells joined with per-column and per-file counts of the same problem."""
        counts = self.read_counts()
        column_counts = counts.withColumnRenamed("cells", "column_cells")
        file_counts = counts.filter(counts.column_name == TOTAL).drop("column_name")
        cells = join_lookup(
            self.read_cells(), column_counts, [*_PROBLEM_KEYS, "column_name"]
        )
        cells = join_lookup(
            cells, file_counts.withColumnRenamed("cells", "file_cells"), _PROBLEM_KEYS
        )
        return cells.select(*_CELLS_SCHEMA.names, "column_cells", "file_cells")
