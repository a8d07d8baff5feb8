"""Score documents by their marginal probability under a unigram model of subword pieces.

The model samples pieces independently until it emits the end token. A text's probability is the sum
over all its segmentations. Pieces never cross word boundaries, so the sum factorizes over words and
the forward algorithm runs once per distinct word in the corpus rather than once per occurrence.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit

from coldcount.llm.lattice import Lattice, Pieces, build_piece_trie
from coldcount.llm.texts import COUNTING_CHUNK_BYTES, Texts, flat_map_texts, share
from coldcount.llm.weights import ExtractedKeys, sum_weights
from coldcount.scratch import materialize

END_PRIOR = 1e-3
_LATTICE_BYTES = 1 << 17


def _count_words(texts: Texts, held_out: pa.Array) -> dict:
    words = texts.words()
    encoded = words.strings(np.arange(len(words))).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    train_mask = ~held_out.to_numpy(zero_copy_only=False)[words.owners]
    return {
        "word": encoded.dictionary,
        "uses": np.bincount(word_ids, minlength=vocab_size),
        "train_uses": np.bincount(word_ids[train_mask], minlength=vocab_size),
    }


def _word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct word as space-prefixed `text` with its `uses` and `train_uses` counts."""
    schema = "word string, uses long, train_uses long"
    partial_counts = flat_map_texts(
        docs, _count_words, schema, "held_out", chunk_bytes=COUNTING_CHUNK_BYTES
    )
    totals = partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("uses", "train_uses"))
    )
    prefixed_word = concat(lit(" "), "word").alias("text")
    return materialize(
        totals.select(prefixed_word, "uses", "train_uses"), "word-counts"
    )


def _adapt_piece_model(
    word_counts: DataFrame,
    trie: Broadcast,
    log_prior: np.ndarray,
    num_train_docs: int,
    prior_uses: float,
) -> np.ndarray:
    """Re-estimate the log probabilities of the pieces and the end token from the training words."""

    def compute_expected_counts(texts: Texts, train_counts: pa.Array) -> dict:
        expected = Lattice(texts, trie.value).expected_uses(
            log_prior, train_counts.to_numpy()
        )
        return {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}

    train_words = word_counts.filter(col("train_uses") > 0)
    schema = "piece long, uses double"
    expected = flat_map_texts(
        train_words,
        compute_expected_counts,
        schema,
        "train_uses",
        chunk_bytes=_LATTICE_BYTES,
    )
    totals = expected.groupBy("piece").sum("uses").toArrow()
    counts = prior_uses * np.exp(log_prior)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    counts[-1] += num_train_docs
    return np.log(counts / counts.sum())


def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    held_out: Column | None = None,
    prior_uses: float = 10_000,
) -> DataFrame:
    """Compute log10 scores for every document, training on those that aren't `held_out`.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, followed by one end token.
    Returns one row per input row, regardless of ID, with `doc_id`, `held_out` (false if null), and:

    - `n_tokens`: the token count, of which `n_known` were seen in training;
    - `train_tokens`: the total number of training tokens;
    - `base_score`: the score under a whole-token unigram model with add-0.5 smoothing;
    - `vocabulary_score`: the lattice likelihood under the original piece probabilities;
    - `score`: the lattice likelihood after adapting those probabilities to the training words.
      The vocabulary is fixed. Expected piece counts under the original probabilities are added to
      `prior_uses` pseudo-counts, distributed according to the same probabilities.

    Null or blank text is scored as the end token alone.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    flagged_docs = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    word_counts = _word_counts(flagged_docs)
    num_train_docs = flagged_docs.filter(~col("held_out")).count()
    num_train_words, vocab_size = word_counts.agg(
        F.sum("train_uses"), count_if(word_counts.train_uses > 0)
    ).first()
    num_train_tokens = (num_train_words or 0) + num_train_docs
    smoothed_total = num_train_tokens + 0.5 * (vocab_size + (num_train_docs > 0) + 1)

    trie = share(docs.sparkSession, build_piece_trie(pieces))
    log_prior = np.append(
        pieces.log_probs + math.log1p(-END_PRIOR), math.log(END_PRIOR)
    )
    models = np.column_stack(
        [
            log_prior,
            _adapt_piece_model(
                word_counts, trie, log_prior, num_train_docs, prior_uses
            ),
        ]
    )

    def compute_token_weights(
        train_counts: np.ndarray, log_likelihoods: np.ndarray
    ) -> dict:
        return {
            "n_known": (train_counts > 0).astype(float),
            "base_score": np.log10((train_counts + 0.5) / smoothed_total),
            "vocabulary_score": log_likelihoods[..., 0] / math.log(10),
            "score": log_likelihoods[..., 1] / math.log(10),
        }

    def score_words(texts: Texts, counts: pa.Array, train_counts: pa.Array) -> dict:
        log_likelihoods = Lattice(texts, trie.value).log_likelihoods(models)
        weights = compute_token_weights(train_counts.to_numpy(), log_likelihoods)
        return {"key": texts.words().hashes(), "uses": counts, **weights}

    def extract_keys(texts: Texts) -> ExtractedKeys:
        words = texts.words()
        return ExtractedKeys(
            words.hashes(), words.owners, {"n_tokens": words.counts + 1}
        )

    end_weights = compute_token_weights(np.int64(num_train_docs), models[-1])
    schema = ", ".join(
        ["key long, uses long", *(f"{name} double" for name in end_weights)]
    )
    word_weights = flat_map_texts(
        word_counts,
        score_words,
        schema,
        "uses",
        "train_uses",
        chunk_bytes=_LATTICE_BYTES,
    )
    doc_totals = sum_weights(
        flagged_docs,
        materialize(word_weights, "word-weights"),
        extract_keys,
        "n_tokens long",
    )
    return doc_totals.withColumns(
        {name: col(name) + float(end_weights[name]) for name in end_weights}
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("long"),
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "vocabulary_score",
    )
