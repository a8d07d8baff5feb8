"""List and open files in user-managed directories using PyArrow on the executors.

Spark's file sources skip names that contain `:` or start with `_` or `.`, and fail the whole job
if one file is too large or missing. This module lists every name and opens files individually,
so that failures can be isolated per file.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coldcount.schemas import LOCAL_TIME, TEXT, schema
from coldcount.session import repartition_small_scan
from coldcount.sources import filesystem

LISTING_SCHEMA = schema(file_path=TEXT, modified_at=LOCAL_TIME, location=TEXT)
_URI_PATTERN = re.compile(r"(?s)([^:/]+):(?://([^/]*))?(.*)")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def _decode_path(file_info: fs.FileInfo) -> str:
    """Decode the path, replacing invalid UTF-8. Such files are still listed but fail to open."""
    try:
        return file_info.path
    except UnicodeDecodeError as error:
        return error.object.decode(errors="replace")


def list_files(
    spark: SparkSession, directory: str, recursive: bool = False
) -> DataFrame:
    """List files in `directory` with their relative `file_path`, UTC `modified_at` and `location`.

    The directory is listed again each time the DataFrame is evaluated.
    """
    root = filesystem.qualify_path(spark, directory).rstrip("/")
    arrow_schema = to_arrow_schema(LISTING_SCHEMA)

    def list_directory(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = _resolve_filesystem(root)
        entries = arrow_fs.get_file_info(fs.FileSelector(path, recursive=recursive))
        files = [entry for entry in entries if entry.is_file]
        names = [_decode_path(file)[len(path) + 1 :] for file in files]
        mtimes_us = [file.mtime_ns and file.mtime_ns // 1000 for file in files]
        yield pa.record_batch(
            [names, mtimes_us, [f"{root}/{name}" for name in names]],
            schema=arrow_schema,
        )

    return spark.range(0, 1, 1, 1).mapInArrow(list_directory, LISTING_SCHEMA)


def distribute_entries(entries: DataFrame, name_col: str) -> DataFrame:
    """Select `name_col` and `content` (or `location` if absent), partitioned for parallel reads."""
    if "content" in entries.columns:
        return repartition_small_scan(entries.select(name_col, "content"), [name_col])
    num_partitions = entries.sparkSession.sparkContext.defaultParallelism
    return entries.select(name_col, "location").repartition(num_partitions, name_col)


def open_entry(source: pa.Scalar) -> pa.NativeFile:
    """Open a `content` or `location` value from `distribute_entries`. Files are read incrementally."""
    if source.type in (pa.binary(), pa.large_binary()):
        return pa.BufferReader(source.as_buffer())
    arrow_fs, path = _resolve_filesystem(source.as_py())
    return arrow_fs.open_input_file(path)
