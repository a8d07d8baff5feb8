"""Run NumPy code over a text column in size-bounded chunks of whole texts."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldcount.llm import arrays
from coldcount.session import with_setting

CHUNK_BYTES = 1 << 19
COUNTING_CHUNK_BYTES = 1 << 22
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch can exceed this limit by one row, so leave headroom below `COUNTING_CHUNK_BYTES`.
_MAX_BATCH_BYTES = 4_000_000


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a lookup table that maps bytes matching `predicate` to 1 and all others to 0."""
    return bytes(predicate(bytes([code])) for code in range(256))


NON_SPACE = byte_class(lambda byte: not byte.isspace())
ALPHANUMERIC = byte_class(lambda byte: byte.isalnum() or not byte.isascii())


class Texts:
    """Texts concatenated into one UTF-8 buffer, each terminated by a newline."""

    def __init__(self, strings: pa.Array):
        terminated = pc.binary_join_element_wise(strings.cast(pa.string()), "", "\n")
        self.strings = strings
        self.bounds = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        ).astype(np.int64)
        self.data = terminated.buffers()[2][: self.bounds[-1]].to_pybytes()

    def __len__(self) -> int:
        return len(self.strings)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the byte class."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count each text's bytes that are in the byte class, including its appended newline."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.mask(byte_table)), self.bounds)
        )

    def words(self, byte_table: bytes = NON_SPACE, lower: bool = True) -> "Words":
        """Tokenize into maximal runs of bytes in the byte class. `lower` lowercases ASCII only."""
        offsets = np.flatnonzero(np.diff(self.mask(byte_table), prepend=False))
        starts = offsets[0::2].copy()
        ends = offsets[1::2].copy()
        data = self.data.lower() if lower else self.data
        return Words(data, starts, ends, np.searchsorted(starts, self.bounds))

    def line_bounds(self) -> np.ndarray:
        """Return each line's start offset and the last line's end offset, including newlines."""
        newlines = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return np.concatenate([[0], newlines + 1])

    def lines(self) -> "Words":
        """Return every line, including empty ones, as a span without its newline."""
        bounds = self.line_bounds()
        return Words(
            self.data, bounds[:-1], bounds[1:] - 1, np.searchsorted(bounds, self.bounds)
        )


class Words:
    """Words stored as byte spans of `data`. The words of text `i` start at index `bounds[i]`."""

    def __init__(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
    ):
        self.data = data
        self.starts = starts
        self.ends = ends
        self.bounds = bounds
        self.counts = np.diff(bounds)
        self.owners = arrays.group_indices(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.span_hashes(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers).take(
            2 * indices + 1
        )

    def shingle_starts(self, length: int) -> np.ndarray:
        """Return the start index of every shingle of `length` words within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def batch_bytes(spark: SparkSession, max_bytes: int = _MAX_BATCH_BYTES) -> str:
    """Return the `BATCH_SETTING` value for texts: the session's limit, capped at `max_bytes`.

    Spark's default is 64 MiB, and a task holds several copies of a batch, all outside the JVM heap.
    """
    session_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    return str(min(session_limit, max_bytes))


def limit_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to `batch_bytes`."""
    return with_setting(spark, BATCH_SETTING, batch_bytes(spark))


def chunks(batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Split a batch on row boundaries into tuples of the first column as `Texts`, then the rest."""
    ends = np.cumsum(pc.binary_length(batch.column(0)).to_numpy() + 1, dtype=np.int64)
    bounds = [*np.flatnonzero(arrays.run_start_mask(ends // chunk_bytes)), len(batch)]
    for start, end in zip(bounds, bounds[1:]):
        strings, *extra_columns = batch.slice(start, end - start).columns
        yield Texts(strings), *extra_columns


def map_texts(
    func: Callable[..., Mapping[str, Any]],
    fields: str,
    text: Column | str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func(texts, *extra_columns)` to chunks of rows, returning a struct of `fields` per row."""
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunks(pa.RecordBatch.from_struct_array(batch), chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    func(*chunk), arrow_schema
                ).to_struct_array()

    return arrow_udf(process_partition, spark_schema)(
        struct(sanitize_text(text), *extra_columns)
    )


def flat_map_texts(
    rows: DataFrame,
    func: Callable[..., Mapping[str, Any]],
    columns: str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func(texts, *extra_columns)` to chunks of the `text` column, emitting any number of rows."""
    spark_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(*chunk), arrow_schema)

    return rows.select(sanitize_text("text"), *extra_columns).mapInArrow(
        process_partition, spark_schema
    )


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped value, even on an executor without this package."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))
