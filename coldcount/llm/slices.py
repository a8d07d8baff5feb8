"""Shuffle packed records by slice ID, and aggregate records too numerous to handle as Spark rows.

A slice is a logical partition, and a record is a row of `Columns`. In aggregations, the first
`amounts` columns are the values to sum and the remaining columns form the grouping key.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldcount.llm import arrays
from coldcount.llm.packing import Columns, concat_parts, pack, unpack

SHUFFLE_BLOCK_SCHEMA = "slice long, kind long, records binary"
Batches = Iterator[pa.RecordBatch]
# A slice's records, grouped and ordered by kind.
RecordsByKind = Iterator[tuple[int, Iterator[Columns]]]
# Small enough for the arrays to fit in the CPU cache.
CACHED_RECORDS = 1 << 15
_HELD_RECORDS = 1 << 18
_MAX_SUM_SLICES = 256
_SUM_SLICES_PER_TASK = 4


def hash_records(first: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each record."""
    multipliers = arrays.mix64(arrays.mix64(np.arange(1, len(other_columns) + 1))) | 1
    return sum(map(np.multiply, other_columns, multipliers), first)


def distinct(records: Columns, amounts: int = 1) -> Columns:
    """Return one record per key, summing the first `amounts` columns."""
    index = arrays.KeyIndex(hash_records(*records[amounts:]))
    first_idx = index.firsts()
    return [
        column[first_idx]
        for column in (*map(index.sums, records[:amounts]), *records[amounts:])
    ]


class RunningSums:
    """Partial sums by key in bounded memory. A full buffer is flushed, so output keys can repeat."""

    def __init__(self, amounts: int = 1):
        self._amounts = amounts
        self._held = []
        self._fresh = 0

    def add(self, records: Columns) -> list[Columns]:
        """Buffer `records` and return any partial sums flushed to free memory."""
        self._held.append(records)
        self._fresh += len(records[0])
        if self._fresh < _HELD_RECORDS:
            return []
        sums = self.drain()
        if len(sums[0][0]) >= _HELD_RECORDS:
            return sums
        self._held = sums
        return []

    def drain(self) -> list[Columns]:
        """Flush the buffer and return its sums."""
        buffered, self._held, self._fresh = concat_parts(self._held), [], 0
        return (
            [distinct(buffered, self._amounts)] if buffered and len(buffered[0]) else []
        )


def sum_by_key(parts: Iterable[Columns], amounts: int = 1) -> Iterator[Columns]:
    """Yield partial sums by key over all parts, using `RunningSums`."""
    running_sums = RunningSums(amounts)
    for part in parts:
        yield from running_sums.add(part)
    yield from running_sums.drain()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable], columns: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `columns` is the output schema in DDL."""
    spark_schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(batches):
            yield pa.record_batch(list(result), schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def iter_rows(batches: Batches) -> Iterator[list]:
    """Iterate over rows as Python lists. Intended for batches with a few large rows."""
    return (
        [scalar.as_py() for scalar in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _runs(
    slice_ids: np.ndarray, records: Columns, amounts: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each slice's ID and records, clustered by the first key column to compress better."""
    sizes = np.bincount(slice_ids)
    # NumPy sorts narrow integers in linear time.
    sort_dtype = np.min_scalar_type(len(sizes) << 4)
    sort_keys = (
        slice_ids.astype(sort_dtype) << 4 | records[amounts].astype(sort_dtype) & 15
    )
    order = np.argsort(sort_keys, kind="stable")
    bounds = arrays.group_offsets(sizes).tolist()
    sorted_records = np.empty((len(records), len(order)), np.int64)
    for column, sorted_column in zip(records, sorted_records):
        column.take(order, out=sorted_column, mode="clip")
    return (
        (i, sorted_records[:, bounds[i] : bounds[i + 1]])
        for i in np.flatnonzero(sizes).tolist()
    )


def cut(
    kind: int,
    parts: Iterable[Columns],
    partitioner: Callable[[Columns], np.ndarray],
    batch_size: int,
    amounts: int = 1,
) -> Iterator[list]:
    """Partition and pack records into `SHUFFLE_BLOCK_SCHEMA` rows, one per slice per batch."""
    buffers, num_buffered = defaultdict(list), 0

    def flush_buffers() -> list:
        slice_ids = sorted(buffers)
        packed = [
            pack(np.concatenate(buffers.pop(slice_id), axis=1))
            for slice_id in slice_ids
        ]
        return [slice_ids, [kind] * len(slice_ids), packed]

    for part in parts:
        for start in range(0, len(part[0]), CACHED_RECORDS):
            records = [column[start : start + CACHED_RECORDS] for column in part]
            for slice_id, slice_records in _runs(
                partitioner(records), records, amounts
            ):
                buffers[slice_id].append(slice_records)
        if (num_buffered := num_buffered + len(part[0])) >= batch_size:
            num_buffered = 0
            yield flush_buffers()
    if buffers:
        yield flush_buffers()


def by_slice(
    blocks_df: DataFrame,
    tasks: int,
    func: Callable[[Iterator[tuple[int, RecordsByKind]]], Iterable],
    columns: str,
) -> DataFrame:
    """Shuffle blocks by slice and apply `func` to each task's iterator of (slice ID, records)."""

    def group_by_kind(rows: Iterable) -> RecordsByKind:
        for kind, group in groupby(rows, itemgetter(1)):
            yield kind, (unpack(row[2]) for row in group)

    def process_partition(batches: Batches) -> Iterator:
        yield from func(
            (slice_id, group_by_kind(rows))
            for slice_id, rows in groupby(iter_rows(batches), itemgetter(0))
        )
        # Spark reuses the worker, whose allocators would otherwise retain the largest slice's memory.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    partitioned_df = blocks_df.repartitionById(tasks, col("slice").cast("int"))
    return map_batches(
        partitioned_df.sortWithinPartitions("slice", "kind"), process_partition, columns
    )


def partition_sums(
    sums: Iterable[Columns], num_slices: int, amounts: int = 1
) -> Iterator[list]:
    """Hash-partition one task's partial sums by key into shuffle blocks for `totals`."""

    def assign_slices(records: Columns) -> np.ndarray:
        hashes = arrays.mix64(hash_records(*records[amounts:])) & 0xFFFF
        return hashes * min(num_slices, _MAX_SUM_SLICES) >> 16

    return cut(0, sums, assign_slices, _HELD_RECORDS, amounts)


def totals(
    blocks_df: DataFrame, num_slices: int, columns: str, amounts: int = 1
) -> DataFrame:
    """Merge all tasks' `partition_sums` output into one row per key, with schema `columns`."""

    def merge_partial_sums(
        task_slices: Iterator[tuple[int, RecordsByKind]],
    ) -> Iterator[Columns]:
        for _, records_by_kind in task_slices:
            for _, parts in records_by_kind:
                yield from sum_by_key(parts, amounts)

    num_tasks = math.ceil(min(num_slices, _MAX_SUM_SLICES) / _SUM_SLICES_PER_TASK)
    partial_sums_df = by_slice(blocks_df, num_tasks, merge_partial_sums, columns)
    sum_exprs = (F.sum(name).alias(name) for name in partial_sums_df.columns[:amounts])
    return partial_sums_df.groupBy(partial_sums_df.columns[amounts:]).agg(*sum_exprs)
