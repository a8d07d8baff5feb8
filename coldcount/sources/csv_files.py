"""CSV format options and a reader for files with differing headers.

Spark's CSV source applies one schema and one line separator to all files. External files are
therefore streamed through Python's CSV reader instead, each within a single task.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from coldcount.schemas import TEXT, schema
from coldcount.sources.folders import open_entry, distribute_entries

# Use standard quoting, preserve whitespace, and cap files to fit a spreadsheet or a single task.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "100000",
}
# Read options for a lossless round trip. By default, the parser treats NUL as an escape character.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "charToEscapeQuoteEscaping": '"',
}
_BATCH_RECORDS = 10_000


def _parse_csv_batches(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for file_name, source in (
        entry for batch in batches for entry in zip(*batch.columns)
    ):
        with io.TextIOWrapper(
            open_entry(source), "utf-8-sig", "replace", newline=""
        ) as stream:
            records = filter(None, csv.reader(stream))
            header = next(records, [])
            indices = [
                header.index(column) if column in header else -1
                for column in layout.names[1:]
            ]
            while chunk := list(islice(records, _BATCH_RECORDS)):
                columns = (
                    [row[i] if 0 <= i < len(row) else "" for row in chunk]
                    for i in indices
                )
                yield pa.record_batch(
                    [pa.repeat(file_name, len(chunk)), *columns], schema=layout
                )


def read_by_header(
    files: DataFrame, name_col: str, columns: Sequence[str]
) -> DataFrame:
    """Parse UTF-8 CSV files from `content` or `location`, tagging each row with `name_col`.

    `columns` are matched by header name and read as strings. Missing or empty fields become ''.
    """
    output_schema = schema(**dict.fromkeys([name_col, *columns], TEXT))
    reader = partial(_parse_csv_batches, layout=to_arrow_schema(output_schema))
    return distribute_entries(files, name_col).mapInArrow(reader, output_schema)
