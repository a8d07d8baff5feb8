"""Read snapshots written by a desktop tool that uses display labels as column names.

These files have inconsistent schemas: the cutoff date is a timestamp, integers may be floats, and
a column that was empty on a given day has the null type. Spark's reader rejects this, so each file
is cast separately, one record batch at a time.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract, when
from pyspark.sql.pandas.types import to_arrow_schema

from coldcount.schemas import DISPLAY_LABELS, FACT_SCHEMA, LONG, TEXT, schema
from coldcount.scratch import checkpoint, materialize
from coldcount.sources.folders import open_entry, distribute_entries

_SNAPSHOT_FILE_PATTERN = r"\Afecha_corte=([0-9]{4}-[0-9]{2}-[0-9]{2})/data\.parquet\z"
# Each file yields its data rows (`weight` 1), then a trailer record (`weight` 0) with any error.
_RECORDS_SCHEMA = schema(FACT_SCHEMA, file_path=TEXT, weight=LONG, read_error=TEXT)


class LabelledHistory(NamedTuple):
    """Validation results (`file_path`, `reason`, `read_error`, `fact_rows`) and accepted rows."""

    verdicts: DataFrame
    fact: DataFrame


def _cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
    indices = batch.schema.get_all_field_indices(
        DISPLAY_LABELS.get(field.name, field.name)
    )
    values = batch[indices[0]] if indices else pa.nulls(len(batch))
    if pa.types.is_floating(values.type) and not pa.types.is_floating(field.type):
        values = pc.if_else(pc.is_nan(values), None, values)
    if values.null_count == len(values):
        return pa.nulls(len(values), field.type)
    return values.cast(field.type)


def _read_snapshot_batches(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    *fact_fields, _, _, _ = layout
    for path, source in (entry for batch in batches for entry in zip(*batch.columns)):
        trailer = {"file_path": path.as_py(), "weight": 0}
        try:
            with open_entry(source) as file:
                for data_batch in pq.ParquetFile(file).iter_batches():
                    metadata_cols = [
                        pa.repeat(value, len(data_batch)) for value in (path, 1, None)
                    ]
                    columns = [
                        *(_cast_column(data_batch, field) for field in fact_fields),
                        *metadata_cols,
                    ]
                    yield pa.record_batch(columns, schema=layout)
        except (pa.ArrowException, OSError, ValueError) as error:
            trailer["read_error"] = f"{type(error).__name__}: {error}"
        yield pa.RecordBatch.from_pylist([trailer], layout)


def _parse_partition_date() -> Column:
    return regexp_extract("file_path", _SNAPSHOT_FILE_PATTERN, 1).try_cast("date")


def read_labelled_history(entries: DataFrame) -> LabelledHistory:
    """Judge each `fecha_corte=YYYY-MM-DD/data.parquet` among a folder's `entries` on its own rows.

    A file is refused whole as `UNREADABLE`, as having `NO_DATE` in any row, or as having a
    `WRONG_DATE`, one other than its folder's. Rows without a date take the folder's. Columns are
    found by exact name; absent ones are null, and values stay as they are, stale keys included.
    """
    files = distribute_entries(
        entries.where(col("file_path").rlike(_SNAPSHOT_FILE_PATTERN)), "file_path"
    )
    reader = partial(_read_snapshot_batches, layout=to_arrow_schema(_RECORDS_SCHEMA))
    records = materialize(files.mapInArrow(reader, _RECORDS_SCHEMA), "labelled-history")
    dated_count = count("fecha_corte")
    matching_count = count_if(col("fecha_corte") == _parse_partition_date())
    reason = (
        when(count("read_error") > 0, "UNREADABLE")
        .when(dated_count == 0, "NO_DATE")
        .when(dated_count > matching_count, "WRONG_DATE")
        .otherwise("OK")
    )
    validation_results = checkpoint(
        records.groupBy("file_path").agg(
            reason.alias("reason"),
            F.max("read_error").alias("read_error"),
            F.sum("weight").alias("fact_rows"),
        )
    )
    # Safe to collect: there is at most one file per calendar day, regardless of data volume.
    valid_paths = [
        row.file_path
        for row in validation_results.where(col("reason") == "OK").collect()
    ]
    valid_rows = records.where(col("file_path").isin(valid_paths) & (col("weight") > 0))
    return LabelledHistory(
        validation_results,
        valid_rows.withColumn("fecha_corte", _parse_partition_date())[
            FACT_SCHEMA.names
        ],
    )
