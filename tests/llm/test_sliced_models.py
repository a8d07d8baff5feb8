"""Test sliced model scoring against the full weight table. All texts are synthetic."""

import pickle
import time
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from coldcount.llm import arrays, sliced_models, slices
from coldcount.llm.kneser_ney import FIRST_TOKEN, NGrams, estimate_weights
from coldcount.llm.packing import concat_parts, pack, unpack
from coldcount.operators.lookups import BROADCAST_SETTING
from coldcount.scratch import eager_shuffle_cleanup, materialize
from tests.support.compare import rows_of

TOKENS = [
    *range(FIRST_TOKEN, FIRST_TOKEN + 40),
    *arrays.mix64(np.arange(10, 60)).tolist(),
]
MODELS = arrays.mix64(np.arange(1, 4))


def block(seed, num_models):
    counts = np.arange(40)
    tokens = Random(seed).choices(
        TOKENS, [rank**-1.5 for rank in range(1, 91)], k=counts.sum()
    )
    return [np.array(tokens), counts, MODELS[counts % num_models], 100 * seed + counts]


def make_corpus(spark, blocks):
    blocks_df = spark.createDataFrame(pa.table({"block": list(map(pack, blocks))}))
    return sliced_models.Corpus(
        blocks_df, sum(len(columns[0]) for columns in blocks), unpack
    )


def test_packed_columns_are_compact_and_round_trip():
    columns = [[], [0, 0], [-(2**63), -1, 2**63 - 1], [256, 65536], list(range(1000))]
    packed = pack([np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in unpack(packed)] == columns
    assert len(packed) < 1000


@pytest.mark.parametrize("order", [1, 3])
def test_batching_hot_key_splits_and_unigram_joins_preserve_scores(
    spark, settings, order
):
    grams = NGrams(order, tokens=10)
    train_blocks = [block(0, 2), block(1, 2)]
    eval_block = block(2, 3)
    tokens, counts, models, _ = map(np.concatenate, zip(*train_blocks))
    weights_df = estimate_weights(
        spark.createDataFrame(pa.table(grams.counted(tokens, counts, models))), grams
    )
    weights = dict(rows_of(weights_df, "key", "log_prob"))
    keys, row_indices = grams.weighed(*eval_block[:3])
    sums = np.bincount(row_indices, [weights.get(key, 0) for key in keys.tolist()])

    settings({sliced_models.SLICE_SETTING: "40", BROADCAST_SETTING: "500"})
    fitted = sliced_models.fit(make_corpus(spark, train_blocks), grams)
    assert len(fitted.hot[0])
    log_probs_df = sliced_models.log_probabilities(
        make_corpus(spark, [eval_block]), fitted
    )
    actual = dict(log_probs_df.groupBy("row").sum("log_prob").collect())
    assert actual == pytest.approx(
        {r: s for r, s in zip(eval_block[3].tolist(), sums) if s}, rel=1e-10
    )


def expected_scores(spark, grams, train_blocks, eval_block):
    tokens, counts, models, _ = map(np.concatenate, zip(*train_blocks))
    weights_df = estimate_weights(
        spark.createDataFrame(pa.table(grams.counted(tokens, counts, models))), grams
    )
    weights = dict(rows_of(weights_df, "key", "log_prob"))
    keys, row_indices = grams.weighed(*eval_block[:3])
    sums = np.bincount(row_indices, [weights.get(key, 0) for key in keys.tolist()])
    return {row: total for row, total in zip(eval_block[3].tolist(), sums) if total}


@pytest.mark.parametrize("order", [2, 4])
def test_scoring_does_not_reread_repetitive_training_corpus(spark, settings, order):
    grams = NGrams(order, tokens=10)
    train_blocks = [block(0, 2), block(1, 2)]
    eval_block = block(2, 3)
    settings({sliced_models.SLICE_SETTING: "20"})
    fitted = sliced_models.fit(
        make_corpus(spark, train_blocks)._replace(repetitive=True), grams
    )
    without_reader = fitted._replace(corpus=fitted.corpus._replace(read=None))
    log_probs_df = sliced_models.log_probabilities(
        make_corpus(spark, [eval_block]), without_reader
    )
    actual = dict(log_probs_df.groupBy("row").sum("log_prob").collect())
    assert actual == pytest.approx(
        expected_scores(spark, grams, train_blocks, eval_block), rel=1e-10
    )


def test_slice_load_is_at_most_twice_the_target():
    loads = 1e6 / np.arange(1, 2**16 + 1)
    target_size = 50_000
    splits = np.ceil(loads / (2 * target_size)).astype(int)
    waves = sliced_models._plan_waves(
        loads, [np.flatnonzero(splits > 1), splits[splits > 1]], target_size, 3
    )
    assert [wave.start for wave in waves] + [len(loads)] == [
        0,
        *(wave.start + len(wave.first) for wave in waves),
    ]
    for wave in waves:
        unsplit = np.flatnonzero(wave.ways == 0)
        assert (
            np.bincount(wave.first[unsplit], loads[wave.start + unsplit]).max()
            <= 2 * target_size
        )
        assert not any(
            len(wave.hot_cells(slice_id)) for slice_id in set(wave.first[unsplit])
        )


def test_sum_by_key_preserves_totals_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(slices, "_HELD_RECORDS", 64)
    keys = np.random.default_rng(0).zipf(1.2, 5000)
    parts = list(
        slices.sum_by_key([np.ones_like(part), part] for part in np.split(keys, 100))
    )
    assert len(parts) > 1 and max(len(part[0]) for part in parts) < 3 * 64
    totals, distinct_keys = slices.distinct(concat_parts(parts))
    assert dict(zip(distinct_keys.tolist(), totals.tolist())) == Counter(keys.tolist())


def test_key_index_finds_only_indexed_keys():
    keys = np.arange(-100_000, 100_000)
    indexed_keys = np.tile(keys[::2], 2)
    positions = pickle.loads(pickle.dumps(arrays.KeyIndex(indexed_keys))).find(keys)
    assert (indexed_keys[positions[::2]] == keys[::2]).all() and (
        positions[1::2] == -1
    ).all()
    assert (arrays.KeyIndex(keys[:0]).find(keys) == -1).all()


def test_shuffle_files_are_deleted_after_action_completes(spark):
    env = spark.sparkContext._jsc.sc().env()
    local_dirs = [
        Path(d.getPath()) for d in env.blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    existing = list_shuffle_files()
    with eager_shuffle_cleanup(spark):
        materialized_df = materialize(spark.range(1000).repartition(3), "numbers")
    assert len(materialized_df.collect()) == 1000
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files() <= existing
