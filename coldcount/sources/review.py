"""Review copies: each date's cleaned inventory as CSV, with display labels and in sheet order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    struct,
    unix_date,
    zeroifnull,
)

from coldcount.functions.dates import export_name
from coldcount.operators.numbering import number_rows
from coldcount.schemas import DISPLAY_LABELS, INVENTORY_SCHEMA, LONG, TEXT, schema
from coldcount.sources import csv_files, filesystem
from coldcount.sources.parquet import create_empty_df

# Spreadsheet row limit, excluding the header.
_SHEET_RECORDS = 2**20 - 1
_RECORDS_PER_TASK = 250_000
_PART_NAME_PATTERN = r"part-(\d+)-.*c(\d+)\.csv"
_RECORDS_SCHEMA = schema(schema(export_name=TEXT, record_number=LONG), INVENTORY_SCHEMA)


@dataclass(frozen=True)
class ReviewCopies:
    """CSV exports under `path`, with one `export_name=inventario_DD-MM-YYYY` partition per date.

    Each copy is a single file unless it exceeds the spreadsheet row limit. It is then split into
    sheet-sized part files, which are written by different tasks and sort by name into row order.
    """

    spark: SparkSession
    path: str

    def write(self, inventory: DataFrame) -> None:
        """Overwrite the copies for the dates in `inventory`, leaving other dates unchanged.

        `source_row_num` must number each date's rows from 2. `inventory` is scanned twice, first
        to find its row count and longest copy, so it should already be materialized.
        """
        labelled_cols = [
            col(name).alias(label) for name, label in DISPLAY_LABELS.items()
        ]
        part_index = floor((col("source_row_num") - 2) / _SHEET_RECORDS).cast("int")
        records = inventory.select(*INVENTORY_SCHEMA.names, "source_row_num")
        max_part_index, row_count = records.select(
            zeroifnull(F.max(part_index)), count("*")
        ).first()
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, row_count // _RECORDS_PER_TASK
        )
        partition_id = pmod(unix_date("fecha_corte"), lit(num_tasks)) + part_index
        (
            records.repartitionById(num_tasks + max_part_index, partition_id)
            .withColumn("export_name", export_name("fecha_corte"))
            .sortWithinPartitions("export_name", "source_row_num")
            .select("export_name", *labelled_cols)
            .write.mode("overwrite")
            .options(**csv_files.CSV_OPTIONS, partitionOverwriteMode="dynamic")
            .option("maxRecordsPerFile", _SHEET_RECORDS)
            .partitionBy("export_name")
            .csv(self.path)
        )

    def read(self) -> DataFrame:
        """Read all copies as typed inventory rows with `export_name` and `record_number`."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, _RECORDS_SCHEMA)
        reader = self.spark.read.schema(schema(INVENTORY_SCHEMA, export_name=TEXT))
        records = reader.options(**csv_files.CSV_READ_OPTIONS).csv(
            filesystem.escape_glob(self.path)
        )
        partition_id, file_index = (
            regexp_extract("_metadata.file_name", _PART_NAME_PATTERN, group).cast(
                "long"
            )
            for group in (1, 2)
        )
        # A multi-line CSV file is read by a single task, so these ids preserve its record order.
        with_position = records.withColumns(
            {
                "part": struct(partition_id, file_index),
                "line": monotonically_increasing_id(),
            }
        )
        numbered = number_rows(
            with_position, "record_number", ["export_name"], ["line"], col("part")
        )
        return numbered.select(_RECORDS_SCHEMA.names)
