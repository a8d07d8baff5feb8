"""Comparing the rows that share a key, without ever holding a crowded key in one task.

Rows have a long `key` and two flags: each `seeker` must meet each `target` of its key. A key with
more rows on a side than a tile holds becomes a grid of tiles, which different tasks work on.
Pairs exist only as blocks of indices inside a task; the caller decides what little to emit.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    explode_outer,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldcount.llm import arrays
from coldcount.operators.lookups import join_lookup
from coldcount.scratch import checkpoint

TILE_ROWS = 2048
_PAIRS_PER_BLOCK = 1 << 18

Columns = Mapping[str, np.ndarray]


def _tile_key(tile: Column) -> Column:
    return when(tile > 0, xxhash64("key", tile)).otherwise(col("key"))


def assign_tiles(rows: DataFrame, member: Column, tile_rows: int) -> DataFrame:
    """Give each tile its own `key`, so that every seeker and target meet in exactly one.

    `member` is a hash that tells the rows of a key apart.
    """
    sides = {"height": "seeker", "width": "target"}
    grids = rows.groupBy("key").agg(
        *(
            (floor(count_if(flag) / tile_rows) + 1).alias(side)
            for side, flag in sides.items()
        )
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    row = pmod(member, height)
    column = pmod(member, width)
    across = when(col("seeker"), sequence(row * width, (row + 1) * width - 1))
    down = when(col("target"), sequence(column, height * width - 1, width))
    tiles = coalesce(array_union(across, down), across, down)
    roles = {
        "seeker": col("seeker") & (tile.isNull() | (floor(tile / width) == row)),
        "target": col("target") & (tile.isNull() | (tile % width == column)),
    }
    return (
        join_lookup(rows, checkpoint(grids.where(height * width > 1)), ["key"], "left")
        .withColumn("tile", explode_outer(tiles))
        .withColumns({**roles, "key": _tile_key(tile)})
        .select(rows.columns)
    )


def in_slices(
    rows: DataFrame, crowds: DataFrame, member: Column, tile_rows: int
) -> DataFrame:
    """Cut crowded keys into slices that don't meet each other, and flag their rows as `sliced`.

    `crowds` has the `count` of each `key`, but may leave out those known to fit a tile.
    """
    counts = crowds.select("key", ceil(col("count") / tile_rows).alias("slices"))
    slices = col("slices")
    return (
        join_lookup(rows, checkpoint(counts.where(slices > 1)), ["key"], "left")
        .withColumns(
            {"key": _tile_key(pmod(member, slices)), "sliced": slices.isNotNull()}
        )
        .drop("slices")
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        if last_key_start or (held and held[-1]["key"][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last_key_start)])
            held = []
        held.append(batch.slice(last_key_start))
    if held:
        yield pa.Table.from_batches(held)


def compare_by_key(
    rows: DataFrame, compare: Callable[[Columns], Iterator[Columns]], columns: str
) -> DataFrame:
    """Shuffle by `key`, and call `compare` on runs of whole keys, renumbered from zero upwards."""
    kind = StructType.fromDDL(columns)
    schema = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches):
            values = {name: table[name].to_numpy() for name in table.column_names}
            values["key"] = np.cumsum(arrays.run_start_mask(values["key"])) - 1
            for found in compare(values):
                yield pa.RecordBatch.from_pydict(found, schema)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, kind)


def pair_blocks(
    first: np.ndarray, end: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each `i` with each index from `first[i]` up to `end[i]`, in blocks that split no `i`."""
    counts = np.maximum(end - first, 0)
    cuts = [
        *np.flatnonzero(arrays.run_start_mask(np.cumsum(counts) // _PAIRS_PER_BLOCK)),
        len(counts),
    ]
    for start, stop in zip(cuts, cuts[1:]):
        block = slice(start, stop)
        yield start + arrays.group_indices(counts[block]), arrays.concat_ranges(
            first[block], counts[block]
        )
