"""Score texts with Kneser-Ney models whose weight tables would be far larger than the corpus.

The probabilities match `kneser_ney.estimate_weights`, but no n-gram table is ever materialized.
All contexts of an n-gram end with the same token, its pivot. Packed n-grams are shuffled by pivot
into slices (logical partitions), and a task counts a slice and scores the query n-grams routed to
it. Only discounts and unigrams depend on all slices, and `fit` aggregates those beforehand.

Pivots are hashed into a fixed number of cells (buckets), whose n-grams are counted first to balance
the slices. A hot (skewed) cell gets dedicated slices, split by the token that follows the pivot.
Each count still belongs to one slice, and `fit` also aggregates that cell's context totals. A large
corpus is processed in waves (ranges of cells), so only one wave's shuffle is on disk at a time.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    zeroifnull,
)

from coldcount.llm import arrays, slices
from coldcount.llm.kneser_ney import (
    START,
    NGrams,
    discount_for_count,
    estimate_discounts,
    uniform_probability,
)
from coldcount.llm.packing import Columns, coalesce_parts, concat_parts, pack, unpack
from coldcount.llm.slices import (
    SHUFFLE_BLOCK_SCHEMA,
    Batches,
    RecordsByKind,
    cut,
    distinct,
    hash_records,
    map_batches,
    iter_rows,
)
from coldcount.llm.texts import share
from coldcount.llm.weights import split_by_frequency
from coldcount.scratch import eager_shuffle_cleanup, materialize, working_folder
from coldcount.sources.parquet import write_table

SLICE_SETTING = "spark.coldcount.sliceRecords"
_LEAST_RECORDS, _MOST_RECORDS = 1 << 18, 1 << 21
_CELLS = 1 << 16
_HOT_CELL_SLICES = 2
_SLICES_PER_TASK = 16
_SLICES_PER_WAVE = 32
_TOKEN_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Record kinds sent to a slice, in processing order: training n-grams, context totals, queries.
_COUNTED, _CONTEXTS, _ASKED = range(3)
# Record kinds that `fit` aggregates in addition to `_CONTEXTS`.
_UNIGRAMS, _COUNTS_OF_COUNTS = 3, 4
# The small set of deduplicated records from a repetitive corpus, which `fit` stores for scoring.
_MERGED = 5
_SUMS_SCHEMA = (
    "amount long, model long, kind long, length long, cell long, key long, grade long"
)


class Corpus(NamedTuple):
    """A materialized binary column of text `blocks` that yields about `size` n-gram records.

    `read(block)` returns the tokens, plus each text's token count, model and row ID. Set
    `repetitive` if duplicate n-grams are common enough to pre-aggregate before the shuffle.
    """

    blocks: DataFrame
    size: int
    read: Callable[[bytes], Columns]
    repetitive: bool = False


def _padded_cells(
    ngrams: NGrams, tokens: np.ndarray, token_counts: np.ndarray, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded tokens and the cell of the n-gram that would end at each position."""
    padded = ngrams.padded(tokens, token_counts)
    pivots = np.roll(padded.astype(np.uint16), min(ngrams.order - 1, 1))
    return padded, pivots + np.repeat(
        models.astype(np.uint16), token_counts + ngrams.order
    )


def _assign_cells(ngrams: NGrams, records: Columns) -> np.ndarray:
    """Return the cell of each record, given as `uses`, `model` and the tokens in reverse order."""
    return records[1] + records[min(ngrams.order + 1, 3)] & _CELLS - 1


def _num_tasks(df: DataFrame, num_splits: int) -> int:
    """Return the task count for `num_splits` slices or batches, using all cores if possible."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(num_splits, cores * math.ceil(num_splits / _SLICES_PER_TASK / cores))


@dataclass(frozen=True)
class _Wave:
    """A range of cells from `start`, with each one's `first` slice and, if hot, its slice count `ways`."""

    start: int
    first: np.ndarray
    ways: np.ndarray
    batch_records: int

    @property
    def size(self) -> int:
        """The number of slices."""
        return int((self.first + np.maximum(self.ways, 1)).max())

    def hot_cells(self, slice_id: int) -> np.ndarray:
        """Return an array with the hot cell this slice belongs to, or an empty array."""
        contains_slice = (self.first <= slice_id) & (slice_id < self.first + self.ways)
        return self.start + np.flatnonzero(contains_slice)

    def _cut(
        self, kind: int, parts: Iterable[Columns], ngrams: NGrams
    ) -> Iterator[list]:
        def assign_slices(records: Columns) -> np.ndarray:
            cells = _assign_cells(ngrams, records) - self.start
            slice_ids = self.first[cells]
            split_counts = self.ways[cells]
            hot_idx = np.flatnonzero(split_counts > 0)
            slice_ids[hot_idx] += (
                records[2][hot_idx] * _TOKEN_HASH_MULTIPLIER >> 34 & 2**30 - 1
            ) * split_counts[hot_idx] >> 30
            return slice_ids

        return cut(kind, parts, assign_slices, self.batch_records)

    def ngram_pieces(self, corpus: Corpus, ngrams: NGrams, kind: int) -> DataFrame:
        """Build shuffle blocks of `uses`, `model`, the reversed tokens and, for queries, `row`."""
        read_block = corpus.read
        is_repetitive = corpus.repetitive

        def extract_ngrams(block: bytes) -> Columns:
            tokens, token_counts, models, row_ids = read_block(block)
            padded, cells = _padded_cells(ngrams, tokens, token_counts, models)
            positions = np.flatnonzero(
                (cells - self.start < len(self.first)) & (padded != START)
            )
            ngrams_per_text = np.diff(
                np.searchsorted(
                    positions, arrays.group_offsets(token_counts + ngrams.order)
                )
            )
            token_columns = (padded[positions - lag] for lag in range(ngrams.order))
            query_columns = (
                [np.repeat(row_ids, ngrams_per_text)] if kind == _ASKED else []
            )
            records = [
                np.ones_like(positions),
                np.repeat(models, ngrams_per_text),
                *token_columns,
                *query_columns,
            ]
            return distinct(records) if is_repetitive else records

        def partition_records(batches: Batches) -> Iterator[list]:
            parts = (extract_ngrams(block) for (block,) in iter_rows(batches))
            if is_repetitive and kind == _COUNTED:
                parts = slices.sum_by_key(parts)
            return self._cut(kind, parts, ngrams)

        return map_batches(
            corpus.blocks.coalesce(_num_tasks(corpus.blocks, self.size)),
            partition_records,
            SHUFFLE_BLOCK_SCHEMA,
        )

    def merged_pieces(self, merged_df: DataFrame, ngrams: NGrams) -> DataFrame:
        """Build the training `ngram_pieces` from the records stored by `fit` instead of the texts."""

        def filter_to_wave(packed: bytes) -> Columns:
            records = unpack(packed)
            cells = _assign_cells(ngrams, records) - self.start
            return [
                column[(cells >= 0) & (cells < len(self.first))] for column in records
            ]

        def partition_records(batches: Batches) -> Iterator[list]:
            return self._cut(
                _COUNTED, (filter_to_wave(*row) for row in iter_rows(batches)), ngrams
            )

        return map_batches(
            merged_df.coalesce(_num_tasks(merged_df, self.size)),
            partition_records,
            SHUFFLE_BLOCK_SCHEMA,
        )

    def context_pieces(self, contexts_df: DataFrame) -> DataFrame:
        """Replicate packed `amount`, `model`, `length`, `key` and `grade` to their cell's slices."""

        def replicate_contexts(batches: Batches) -> Iterator[list]:
            parts = (
                [column.to_numpy() for column in batch.columns] for batch in batches
            )
            for cells, *records in coalesce_parts(parts, _LEAST_RECORDS):
                for cell in np.unique(cells):
                    packed = pack([column[cells == cell] for column in records])
                    first_slice, num_splits = (
                        self.first[cell - self.start],
                        self.ways[cell - self.start],
                    )
                    yield from (
                        [[first_slice + offset], [_CONTEXTS], [packed]]
                        for offset in range(num_splits)
                    )

        wave_contexts_df = contexts_df.filter(
            col("cell").between(self.start, self.start + len(self.first) - 1)
        )
        records_df = wave_contexts_df.select(
            "cell", "amount", "model", "length", "key", "grade"
        )
        return map_batches(
            records_df.coalesce(math.ceil(self.ways.sum() / _SLICES_PER_TASK)),
            replicate_contexts,
            SHUFFLE_BLOCK_SCHEMA,
        )

    def by_slice(self, blocks_df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Run `slices.by_slice` over this wave's slices."""
        return slices.by_slice(
            blocks_df, _num_tasks(blocks_df, self.size), func, schema
        )

    def counted(self, parts: Iterable[Columns]) -> Columns:
        """Concatenate a slice's training records, merging duplicates between batches."""
        batches = coalesce_parts(parts, self.batch_records)
        return functools.reduce(
            lambda acc, batch: concat_parts([distinct(acc), batch]), batches
        )


class _NGramLevel(NamedTuple):
    """The distinct n-grams of one `length`. `at` holds their positions in `index`."""

    length: int
    index: arrays.KeyIndex
    at: np.ndarray
    counts: np.ndarray
    models: np.ndarray
    contexts: np.ndarray
    tokens: np.ndarray


def _keys(
    models: np.ndarray, tokens: np.ndarray, *context_tokens: np.ndarray
) -> Columns:
    """Return the hash keys of the n-grams and of their contexts."""
    context_keys = hash_records(models, *context_tokens)
    return [context_keys + tokens * _TOKEN_HASH_MULTIPLIER, context_keys]


def _levels(counted: Columns) -> Iterator[_NGramLevel]:
    """Yield the n-grams of each order, highest first. Lower orders use continuation counts."""
    amounts, models, tokens, *context_tokens = counted
    for length in range(len(context_tokens) + 1, 0, -1):
        keys, context_keys = _keys(models, tokens, *context_tokens)
        index = arrays.KeyIndex(keys)
        first_idx = index.firsts()
        columns = (
            index.sums(amounts),
            context_keys,
            models,
            tokens,
            *context_tokens[:-1],
        )
        counts, context_keys, models, tokens, *context_tokens = (
            column[first_idx] for column in columns
        )
        amounts = np.ones_like(first_idx)
        yield _NGramLevel(
            length, index, first_idx, counts, models, context_keys, tokens
        )


def _slice_sums(counted: Columns, hot_cells: np.ndarray) -> Iterator[Columns]:
    """Yield a slice's partial aggregates in the `_SUMS_SCHEMA` layout."""
    for length, _, _, counts, models, context_keys, tokens in _levels(counted):
        if length == 1:
            yield np.broadcast_arrays(counts, models, _UNIGRAMS, length, 0, tokens, 0)
            continue
        is_model_start = arrays.run_start_mask(models)
        amounts = np.bincount(
            5 * (np.cumsum(is_model_start) - 1) + np.minimum(counts, 5) - 1
        )
        bins = np.flatnonzero(amounts)
        group_models = models[is_model_start][bins // 5]
        grades = bins % 5 + 1
        yield np.broadcast_arrays(
            amounts[bins], group_models, _COUNTS_OF_COUNTS, length, 0, 0, grades
        )
        for cell in hot_cells:
            # Grade 0 is a context's total count. Grades 1-3 count its successors with count 1, 2 and 3+.
            for amounts, grades in (counts, 0), (1, np.minimum(counts, 3)):
                context_records = np.broadcast_arrays(
                    amounts, models, context_keys, grades
                )
                amounts, group_models, *key_columns = distinct(context_records)
                yield np.broadcast_arrays(
                    amounts, group_models, _CONTEXTS, length, cell, *key_columns
                )


class _Smoothing:
    """Lookup of each model's discounts and minimum unigram probability."""

    def __init__(self, levels: pa.Table):
        self._index = arrays.KeyIndex(
            levels["model"].to_numpy() + levels["length"].to_numpy()
        )
        discounts = np.array(levels["discounts"].to_pylist(), float).reshape(-1, 3)
        self._discounts = np.pad(discounts, ((0, 1), (1, 0))).ravel()
        self._floors = np.append(levels["floor"].to_numpy(), 0)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        run_starts = np.flatnonzero(arrays.run_start_mask(keys))
        return np.repeat(
            self._index.find(keys[run_starts]), np.diff(run_starts, append=len(keys))
        )

    def discounts(
        self, models: np.ndarray, length: np.ndarray | int, counts: np.ndarray
    ):
        """Return the discount for each count. Zero counts are not discounted."""
        return self._discounts[4 * self._find(models + length) + np.minimum(counts, 3)]

    def floors(self, models: np.ndarray) -> np.ndarray:
        """Return each model's minimum unigram probability, or zero if it has no training data."""
        return self._floors[self._find(models + 1)]

    def masses(self, contexts: Columns) -> Columns:
        """Return the total count, discount mass and key of a hot cell's contexts."""
        amounts, models, lengths, keys, grades = contexts
        return [
            amounts * (grades == 0),
            amounts * self.discounts(models, lengths, grades),
            keys,
        ]


def _index_contexts(masses: Columns) -> tuple[arrays.KeyIndex, np.ndarray, np.ndarray]:
    """Return an index of the contexts, with each one's total count and discount mass."""
    *amounts, keys = masses
    index = arrays.KeyIndex(keys)
    return index, *map(index.sums, amounts)


class _SliceModel:
    """A slice's discounted counts and context totals for n-grams of order two and higher."""

    def __init__(
        self, counted: Columns, hot_contexts: list[Columns], smoothing: _Smoothing
    ):
        self._levels = []
        context_stats = hot_contexts and _index_contexts(concat_parts(hot_contexts))
        for level in islice(_levels(counted), len(counted) - 3):
            discounts = smoothing.discounts(level.models, level.length, level.counts)
            discounted_counts = np.zeros(len(level.index) + 1)
            discounted_counts[level.at] = level.counts - discounts
            if not hot_contexts:
                masses = [level.counts, discounts, level.contexts]
                # Bigram contexts are just the few pivots, so deduplicating keeps the index small.
                context_stats = _index_contexts(
                    distinct(masses, 2) if level.length == 2 else masses
                )
            self._levels.insert(0, (level.index, discounted_counts, *context_stats))

    def terms(self, models: np.ndarray, token_columns: Columns) -> Columns:
        """Return the terms of `probability = ngram_prob + backoff * unigram probability`."""
        ngram_prob = np.zeros(len(models))
        backoff = np.ones(len(models))
        for length, (
            ngram_index,
            discounted_counts,
            context_index,
            totals,
            discount_mass,
        ) in enumerate(self._levels, 2):
            keys, context_keys = _keys(models, *token_columns[:length])
            positions = context_index.find(context_keys)
            matched = np.flatnonzero(positions >= 0)
            positions = positions[matched]
            total = totals[positions].astype(float)
            weight = discount_mass[positions] / total
            ngram_prob[matched] = (
                discounted_counts[ngram_index.find(keys[matched])] / total
                + weight * ngram_prob[matched]
            )
            backoff[matched] *= weight
        return [ngram_prob, backoff]


def _records_per_slice(corpus: Corpus) -> int:
    """Return the target number of training records per slice.

    Every batch sends a shuffle block to every slice, so both sizes must grow with the corpus.
    """
    default = min(max(40 * math.isqrt(corpus.size), _LEAST_RECORDS), _MOST_RECORDS)
    return int(corpus.blocks.sparkSession.conf.get(SLICE_SETTING, str(default)))


def _estimate_cell_loads(corpus: Corpus, ngrams: NGrams) -> np.ndarray:
    """Estimate the number of corpus records in each cell."""
    num_slices = math.ceil(corpus.size / _records_per_slice(corpus))
    read_block = corpus.read
    if num_slices <= _HOT_CELL_SLICES:
        return np.full(_CELLS, corpus.size / _CELLS)

    def count_by_cell(batches: Batches) -> Iterator[Columns]:
        cell_counts = np.zeros(_CELLS, np.int64)
        for (block,) in iter_rows(batches):
            padded, cells = _padded_cells(ngrams, *read_block(block)[:3])
            cell_counts += np.bincount(cells[padded != START], minlength=_CELLS)
        yield [np.flatnonzero(cell_counts), cell_counts[cell_counts > 0]]

    blocks_df = corpus.blocks.coalesce(
        _num_tasks(corpus.blocks, math.ceil(num_slices / _HOT_CELL_SLICES))
    )
    table = (
        map_batches(blocks_df, count_by_cell, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    cell_counts = np.bincount(table[0].to_numpy(), table[1].to_numpy(), _CELLS)
    return cell_counts * corpus.size / max(cell_counts.sum(), 1)


def _plan_waves(
    loads: np.ndarray, hot_splits: Columns, slice_size: int, max_waves: int
) -> list[_Wave]:
    """Plan up to `max_waves` balanced waves with about `slice_size` records per slice."""
    split_counts = np.zeros(_CELLS, np.int32)
    total_load = loads.sum() + 1
    split_counts[hot_splits[0]] = hot_splits[1]
    num_waves = min(math.ceil(total_load / slice_size / _SLICES_PER_WAVE), max_waves)
    starts = {
        0,
        *np.searchsorted(
            np.cumsum(loads[:-1]), np.arange(num_waves) * total_load / num_waves
        ).tolist(),
    }
    bounds, waves = [*sorted(starts), _CELLS], []
    for start, end in zip(bounds, bounds[1:]):
        wave_splits = split_counts[start:end]
        cold_loads = np.where(wave_splits, 0, loads[start:end])
        # Assign each cell by the midpoint of its load, so a large cell gets a slice to itself.
        cold_slices = (
            np.cumsum(
                arrays.run_start_mask(
                    (np.cumsum(cold_loads) - cold_loads / 2) // slice_size
                )
            )
            - 1
        )
        first_slices = np.where(
            wave_splits,
            cold_slices[-1] + 1 + np.cumsum(wave_splits) - wave_splits,
            cold_slices,
        ).astype(np.int32)
        waves.append(
            _Wave(
                start,
                first_slices,
                wave_splits,
                min(_HOT_CELL_SLICES * slice_size, _MOST_RECORDS),
            )
        )
    return waves


class SlicedModels(NamedTuple):
    """The training corpus and the global statistics that no single slice can compute."""

    corpus: Corpus
    grams: NGrams
    most_waves: int
    loads: np.ndarray
    hot: Columns
    merged: DataFrame | None
    contexts: DataFrame
    unigrams: DataFrame
    levels: pa.Table


def fit(corpus: Corpus, ngrams: NGrams, max_waves: int = 3) -> SlicedModels:
    """Fit one model per `model` hash in `corpus`, collecting only summary statistics to the driver.

    Scoring uses up to `max_waves` waves and fitting half as many. More waves use less disk space
    but take longer.
    """
    spark = corpus.blocks.sparkSession
    slice_size = _records_per_slice(corpus)
    wave_dfs = []
    loads = _estimate_cell_loads(corpus, ngrams)
    num_sum_slices = corpus.size // (_SLICES_PER_TASK * slice_size) + 1
    split_counts = np.ceil(loads / (_HOT_CELL_SLICES * slice_size)).astype(np.int64)
    hot_splits = [np.flatnonzero(split_counts > 1), split_counts[split_counts > 1]]
    store_merged = corpus.repetitive and corpus.size > slice_size

    def aggregate_slices(
        wave: _Wave, task_slices: Iterator[tuple[int, RecordsByKind]]
    ) -> Iterator[list]:
        running_sums = slices.RunningSums()
        for slice_id, records_by_kind in task_slices:
            counted = wave.counted(next(records_by_kind)[1])
            if store_merged:
                counted = distinct(counted)
                yield [[slice_id], [_MERGED], [pack(counted)]]
            for partial_sums in _slice_sums(counted, wave.hot_cells(slice_id)):
                yield from slices.partition_sums(
                    running_sums.add(partial_sums), num_sum_slices
                )
        yield from slices.partition_sums(running_sums.drain(), num_sum_slices)

    kind, amount = col("kind"), col("amount")
    with eager_shuffle_cleanup(spark), working_folder(spark, "ngram-sums") as folder:
        for wave in _plan_waves(
            loads, hot_splits, slice_size, math.ceil(max_waves / 2)
        ):
            blocks_df = wave.ngram_pieces(corpus, ngrams, _COUNTED)
            partial_sums_df = wave.by_slice(
                blocks_df,
                functools.partial(aggregate_slices, wave),
                SHUFFLE_BLOCK_SCHEMA,
            )
            wave_dfs.append(write_table(partial_sums_df, f"{folder}/wave-{wave.start}"))
        blocks_df, merged_df = functools.reduce(DataFrame.union, wave_dfs), None
        if store_merged:
            merged_df = materialize(
                blocks_df.filter(kind == _MERGED).select("records"), "merged-ngrams"
            )
        aggregated_df = slices.totals(
            blocks_df.filter(kind != _MERGED), num_sum_slices, _SUMS_SCHEMA
        )
        sums_df = write_table(aggregated_df, f"{folder}/all")
        tokens_df = sums_df.filter(kind == _UNIGRAMS).select("model", "key", amount)
        unigram_counts_df = materialize(
            tokens_df.toDF("model", "token", "count"), "unigram-counts"
        )
        sums_df = materialize(sums_df.filter(kind != _UNIGRAMS), "ngram-totals")

    count = col("count")
    counts_of_counts = [count_if(count == 1), count_if(count == 2), count_if(count > 2)]
    discounts = estimate_discounts(lambda frequency: count_if(count == frequency))
    backoff_weight = sum(
        discounts[i] * num_types for i, num_types in enumerate(counts_of_counts)
    ) / F.sum(count)
    unigram_stats_df = unigram_counts_df.groupBy(
        "model", lit(1).cast("long").alias("length")
    ).agg(
        discounts.alias("discounts"),
        F.sum(count).alias("total"),
        (backoff_weight * uniform_probability(ngrams)).alias("floor"),
    )
    discounts = estimate_discounts(
        lambda frequency: F.sum(amount * (col("grade") == frequency).cast("long"))
    )
    higher_order_groups = sums_df.filter(kind == _COUNTS_OF_COUNTS).groupBy(
        "model", "length"
    )
    all_stats_df = unigram_stats_df.unionByName(
        higher_order_groups.agg(discounts.alias("discounts")), allowMissingColumns=True
    )
    levels_df = materialize(all_stats_df.fillna(0), "discounts")
    unigrams_df = unigram_counts_df.join(
        broadcast(levels_df.filter(col("length") == 1)), "model"
    ).select(
        col("model").bitwiseXOR(col("token")).alias("key"),
        count.alias("uses"),
        ((count - discount_for_count("count")) / col("total")).alias("share"),
    )
    tables = (
        merged_df,
        sums_df.filter(kind == _CONTEXTS),
        unigrams_df,
        levels_df.toArrow(),
    )
    return SlicedModels(corpus, ngrams, max_waves, loads, hot_splits, *tables)


def _pack_unigram_probabilities(unigrams_df: DataFrame) -> bytes:
    """Pack unigram keys and probabilities, most likely first, for compactness and fast lookups."""
    table = unigrams_df.select("key", "share").toArrow()
    keys, probs = (column.to_numpy() for column in table.columns)
    order = np.argsort(-probs)
    return pack([keys[order], np.append(probs[order], 0).view(np.int64)])


def log_probabilities(query_corpus: Corpus, fitted: SlicedModels) -> DataFrame:
    """Return materialized `row` and `log_prob` records that sum to each text's natural log probability.

    Texts whose model has no training data are omitted.
    """
    spark = query_corpus.blocks.sparkSession
    ngrams = fitted.grams
    common_df, rare_df = split_by_frequency(fitted.unigrams)
    is_fully_broadcast = rare_df is None
    broadcast_stats = share(
        spark, (_pack_unigram_probabilities(common_df), _Smoothing(fitted.levels))
    )

    def compute_terms(wave: _Wave, records_by_kind: RecordsByKind) -> Iterator[Columns]:
        """Yield the count, model, token, row ID and probability terms of a slice's query n-grams."""
        counted = [np.empty(0, np.int64)] * (ngrams.order + 2)
        hot_contexts = []
        _, smoothing = broadcast_stats.value
        for kind, parts in records_by_kind:
            if kind == _COUNTED:
                counted = wave.counted(parts)
            elif kind == _CONTEXTS:
                hot_contexts = list(
                    slices.sum_by_key(map(smoothing.masses, parts), amounts=2)
                )
            else:
                model = _SliceModel(counted, hot_contexts, smoothing)
                counted = None
                for counts, models, *token_columns, row_ids in coalesce_parts(
                    parts, slices.CACHED_RECORDS
                ):
                    yield [
                        counts,
                        models,
                        token_columns[0],
                        row_ids,
                        *model.terms(models, token_columns),
                    ]

    def to_output_columns(sums: Columns) -> list:
        log_probs, row_ids = sums
        return [row_ids, log_probs, *[pa.nulls(len(row_ids))] * 4]

    def score_slices(
        wave: _Wave, task_slices: Iterator[tuple[int, RecordsByKind]]
    ) -> Iterator[list]:
        packed, smoothing = broadcast_stats.value
        keys, prob_bits = unpack(packed)
        unigram_index = arrays.KeyIndex(keys)
        unigram_probs = prob_bits.view(float)
        running_sums = slices.RunningSums()
        for _, records_by_kind in task_slices:
            for counts, models, tokens, row_ids, ngram_prob, backoff in compute_terms(
                wave, records_by_kind
            ):
                keys, floor = models ^ tokens, smoothing.floors(models)
                positions = unigram_index.find(keys)
                is_resolved = floor > 0
                known_prob = ngram_prob + backoff * (floor + unigram_probs[positions])
                if not is_fully_broadcast:
                    # Unigram probabilities missing from the broadcast are added by a later join.
                    needs_join, is_resolved = is_resolved & (
                        positions < 0
                    ), is_resolved & (positions >= 0)
                    yield [
                        column[needs_join]
                        for column in (
                            row_ids,
                            0 * known_prob,
                            keys,
                            counts,
                            known_prob,
                            backoff,
                        )
                    ]
                log_probs = counts[is_resolved] * np.log(known_prob[is_resolved])
                yield from map(
                    to_output_columns,
                    running_sums.add([log_probs, row_ids[is_resolved]]),
                )
        yield from map(to_output_columns, running_sums.drain())

    schema = (
        "row long, log_prob double, key long, uses long, known double, backoff double"
    )
    loads = fitted.loads + max(query_corpus.size - fitted.corpus.size, 0) / _CELLS
    slice_size = max(map(_records_per_slice, (fitted.corpus, query_corpus)))
    wave_dfs = []
    for wave in _plan_waves(loads, fitted.hot, slice_size, fitted.most_waves):
        blocks_df = wave.ngram_pieces(query_corpus, ngrams, _ASKED)
        if fitted.merged is None:
            blocks_df = blocks_df.union(
                wave.ngram_pieces(fitted.corpus, ngrams, _COUNTED)
            )
        else:
            blocks_df = blocks_df.union(wave.merged_pieces(fitted.merged, ngrams))
        if wave.ways.any():
            blocks_df = blocks_df.union(wave.context_pieces(fitted.contexts))
        terms_df = wave.by_slice(
            blocks_df, functools.partial(score_slices, wave), schema
        )
        if not is_fully_broadcast:
            probability = col("known") + col("backoff") * zeroifnull("share")
            terms_df = (
                terms_df.groupBy("row", "key", "known", "backoff")
                .agg(*(F.sum(name).alias(name) for name in ("log_prob", "uses")))
                .withColumn("key", coalesce("key", "row"))
                .join(rare_df.drop("uses").hint("merge"), "key", "left")
                .withColumn(
                    "log_prob", coalesce(col("uses") * log(probability), "log_prob")
                )
            )
        log_probs_df = terms_df.groupBy("row").agg(F.sum("log_prob").alias("log_prob"))
        with eager_shuffle_cleanup(spark):
            wave_dfs.append(materialize(log_probs_df, "log-probabilities"))
    broadcast_stats.destroy()
    return functools.reduce(DataFrame.union, wave_dfs)
