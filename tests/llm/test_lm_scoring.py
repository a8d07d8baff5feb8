"""Test lattice likelihoods against a brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from coldcount.llm.bpe import tokenizer_file
from coldcount.llm.lattice import Pieces, read_pieces
from coldcount.llm.lm_scoring import END_PRIOR, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words_of
from tests.support.compare import assert_same_rows, rows_of

WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | {
    b" a": 90,
    b"ab": 60,
    b"ba": 40,
    b" aba": 7,
}
PRIOR = {piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()}
PIECES = Pieces(list(PRIOR), np.log(list(PRIOR.values())))
BASE_SCORE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
END = None


def reference_base_scores(rows, is_held_out):
    tokenized_docs = [(doc_id, [*words_of(text), END]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        probs = [
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in tokens
        ]
        num_known = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(tokens), num_known, total, sum(
            map(math.log10, probs)
        )


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [piece for piece in PRIOR if data.startswith(piece)]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(data[len(prefix) :])
    ]


def score_segmentations(text, piece_probs):
    """Return `(pieces, probability)` for each segmentation of the full text."""
    normalized = b"".join(b" " + word for word in words_of(text))
    segmentations = [[*pieces, END] for pieces in enumerate_segmentations(normalized)]
    return [
        (pieces, math.prod(map(piece_probs.get, pieces))) for pieces in segmentations
    ]


def compute_likelihood(text, piece_probs):
    return sum(prob for _, prob in score_segmentations(text, piece_probs))


def test_scores_sum_over_all_segmentations(spark):
    rows = [(0, "ABAba ab"), (1, "abab\tñ"), (2, "ba aba\nab"), (3, None), (4, "")]
    prior = {piece: prob * (1 - END_PRIOR) for piece, prob in PRIOR.items()} | {
        END: END_PRIOR
    }
    piece_counts = Counter({piece: 5 * prob for piece, prob in prior.items()})
    for _, text in rows[::2]:
        for pieces, prob in score_segmentations(text, prior):
            for piece in pieces:
                piece_counts[piece] += prob / compute_likelihood(text, prior)
    adapted = {
        piece: count / piece_counts.total() for piece, count in piece_counts.items()
    }

    scored_df = score_documents(
        make_documents_df(spark, rows), PIECES, col("doc_id") % 2 == 1, prior_uses=5
    )
    expected = [
        (i, *(math.log10(compute_likelihood(t, p)) for p in (prior, adapted)))
        for i, t in rows
    ]
    assert_same_rows(
        rows_of(scored_df, "doc_id", "vocabulary_score", "score"), expected
    )


def test_scores_edge_case_rows_with_shuffle_join(spark, tiny_broadcasts):
    scored_df = score_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), PIECES, col("doc_id").isin(9005, 9009)
    )
    assert_same_rows(
        rows_of(scored_df, *BASE_SCORE_COLUMNS),
        reference_base_scores(EDGE_CASE_ROWS, lambda i: i in (9005, 9009)),
    )
    assert all(-math.inf < score < 0 for (score,) in rows_of(scored_df, "score"))


@pytest.mark.parametrize("rows", [[], [(1, "ab")], [(1, None)]])
def test_handles_empty_training_set(spark, rows):
    scored_df = score_documents(make_documents_df(spark, rows), PIECES, lit(True))
    assert_same_rows(
        rows_of(scored_df, *BASE_SCORE_COLUMNS),
        reference_base_scores(rows, lambda _: True),
    )


def test_piece_probabilities_sum_to_one_and_preserve_rank_order():
    log_probs = dict(zip(*read_pieces(tokenizer_file("piece_bpe_32k.model"))))
    assert math.isclose(sum(map(math.exp, log_probs.values())), 1)
    assert (
        log_probs[b" t"]
        > log_probs[b" the"]
        > log_probs[b" Device"]
        > log_probs[b"\xff"]
    )
