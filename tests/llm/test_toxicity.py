"""Test toxicity feature extraction, training and scoring. All insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from coldcount.llm import arrays
from coldcount.llm.texts import Texts
from coldcount.llm.toxicity import fit_toxicity, score_toxicity
from coldcount.llm.toxicity_features import FEATURES, extract_dense_features
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of


def extract_features(text, own_label=-1):
    keys = Texts(pa.array(["grelb"])).words().hashes()
    lexicon = arrays.SortedTable(keys, {"toxic": np.array([2]), "clean": np.array([0])})
    (row,) = extract_dense_features(
        Texts(pa.array([text])), np.array([own_label]), lexicon, 0.1
    )
    return dict(zip(FEATURES, row, strict=True))


def test_features_match_hand_computed_values():
    features = extract_features("YOU are an 1d10t!! But far from here lives a moron")
    assert (features["words"], features["seed_count"], features["seed_density"]) == (
        11,
        2,
        2 / 11,
    )
    categories = ["second_person", "addressed", "obfuscated", "obfuscated_insult"]
    assert [features[f"{kind}_count"] for kind in categories] == [1, 1, 1, 1]
    assert (features["capitals"], features["exclamations"], features["symbols"]) == (
        4 / 51,
        2 / 51,
        0,
    )
    assert not any(extract_features("").values())


def test_lexicon_features_use_leave_one_out_counts_for_training_text():
    assert extract_features("grelb")["word_0.4_count"] == 1
    assert extract_features("grelb", own_label=1)["word_0.4_count"] == 0


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def make_comment(seed):
    return prose(seed, 20 + seed % 83) + (
        f" grelbnak{seed % 7}" if seed % 4 == 0 else ""
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_comment(n if n < 300 else 0)) for n in range(400)]
    labels = [(n, int(n % 4 == 0 or n >= 300)) for n in range(400)]
    edge_cases = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (9000, 0),
        (9008, 0),
        (9009, 0),
        (77_777, 1),
    ]
    docs_df = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    return fit_toxicity(
        docs_df, make_labels_df(spark, [*labels, *edge_cases]), tree_count=4
    )


def test_detects_unseen_variants_of_learned_insult(spark, model):
    rows = [
        (n, prose(n) + (" Gr3lbnakish" if n % 2 else "")) for n in range(1000, 1060)
    ]
    scores = rows_of(score_toxicity(make_documents_df(spark, rows), model))
    assert [(doc_id % 2 == 1) for doc_id, _ in scores] == [
        score >= 0.5 for _, score in scores
    ]


def test_edge_case_rows_are_scored_as_clean(spark, model):
    scores = rows_of(score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model))
    assert_same_rows(
        [(i, 0 <= s < 0.5) for i, s in scores],
        [(row[0], True) for row in EDGE_CASE_ROWS],
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("known, score", [([], 0.0), ([(1, 1), (2, 1), (3, 1)], 0.75)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, known, score):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (3, None)])
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, known))
    )
    assert rows_of(scores_df, "score") == [(score,)] * 3
