"""Test base quality metrics and the Kneser-Ney model against references, plus band filtering."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from coldcount.llm import quality, texts
from coldcount.llm.kneser_ney import END, FIRST_TOKEN, START, NGrams, estimate_weights
from coldcount.operators.lookups import BROADCAST_SETTING
from coldcount.scratch import get_scratch_root
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.support.compare import assert_same_rows, rows_of


def reference_counts(doc_id, text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def ngrams(tokens, order):
    padded = [START] * (order - 1) + [*tokens, END]
    return [tuple(padded[start : start + order]) for start in range(len(tokens) + 1)]


def reference_ngram_probability(counts, vocab_size):
    """Return an n-gram probability function using Chen and Goodman's recursion."""
    if not next(iter(counts)):
        return lambda _: 1 / vocab_size
    lower_order = reference_ngram_probability(
        Counter(gram[1:] for gram in counts), vocab_size
    )
    n = Counter(counts.values())
    discounts = [0]
    counts_by_context = defaultdict(list)
    for k in (1, 2, 3):
        value = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1]
            else 0
        )
        discounts.append(value if 0 < value < k else k / 2)
    for gram, count in counts.items():
        counts_by_context[gram[:-1]].append(count)

    def probability(gram):
        context_counts = counts_by_context[gram[:-1]]
        count = counts[gram]
        if not context_counts:
            return lower_order(gram[1:])
        backoff_mass = sum(discounts[min(c, 3)] for c in context_counts)
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order(gram[1:])
        ) / sum(context_counts)

    return probability


@pytest.mark.parametrize("order", [1, 3])
def test_summed_weights_match_modified_kneser_ney_log_probabilities(spark, order):
    rng = Random(order)
    grams = NGrams(order, tokens=60)
    vocab = range(FIRST_TOKEN, FIRST_TOKEN + grams.tokens)
    corpus = [rng.choices(vocab, [t**-2 for t in vocab], k=size) for size in range(50)]
    counts = grams.counted(np.array(sum(corpus, [])), np.arange(50), np.zeros(50, int))
    weights_df = estimate_weights(spark.createDataFrame(pa.table(counts)), grams)
    weights = dict(rows_of(weights_df, "key", "log_prob"))

    ngram_counts = Counter(gram for text in corpus for gram in ngrams(text, order))
    probability = reference_ngram_probability(ngram_counts, len(vocab) + 1)
    context = (FIRST_TOKEN,) * (order - 1)
    assert math.isclose(
        sum(probability((*context, token)) for token in (*vocab, END)), 1
    )
    for text in [*corpus, rng.choices(vocab, k=200)]:
        keys, _ = grams.weighed(
            np.array(text, int), np.array([len(text)]), np.zeros(1, int)
        )
        expected = sum(math.log(probability(gram)) for gram in ngrams(text, order))
        assert math.isclose(sum(weights.get(key, 0) for key in keys.tolist()), expected)


def make_synthetic_text(seed, shuffled=False):
    """Generate text in a synthetic language with a highly predictable word order."""
    rng, position, words = Random(seed), 0, []
    for _ in range(100):
        position += rng.randint(1, 4)
        words.append(f"w{position % 50}")
    return " ".join(rng.sample(words, len(words)) if shuffled else words)


CLEAN_ROWS = [(n, prose(n, 150), "prose") for n in range(150)]
CLEAN_ROWS += [(n, make_synthetic_text(n), "chant") for n in range(200, 300)]
CLEAN_ROWS += [
    (n, replace_random_words(prose(0, 150), n, n % 2), "prose") for n in range(300, 500)
]
# Synthetic junk: perplexity too low, perplexity too high, and the wrong language.
JUNK_ROWS = [
    (1000, " ".join(f"BUY{n}NOW!!" for n in range(150)), "prose"),
    (1001, " ".join(f"WIN{n}BIG!!" for n in range(150)), "prose"),
    (1002, make_synthetic_text(0, shuffled=True), "chant"),
    (1003, prose("stray", 150), "chant"),
]
ROWS = [*CLEAN_ROWS, *JUNK_ROWS, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def models(spark):
    return quality.fit_language_models(
        make_documents_df(spark, ROWS), vocabulary_size=50
    )


@pytest.fixture(scope="module")
def judged(spark, models):
    return quality.evaluate_quality(make_documents_df(spark, ROWS), models)


def test_base_counts(judged):
    actual = rows_of(judged, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
    assert_same_rows(actual, [reference_counts(*row[:2]) for row in ROWS])


def test_perplexity_bands_reject_outliers_despite_many_duplicates(judged):
    rejected = {
        row.doc_id: row
        for row in judged.filter("lang is not null and not kept").collect()
    }
    assert rejected.keys() == {row[0] for row in JUNK_ROWS}
    assert rejected[1000].perplexity < rejected[1000].lower
    assert rejected[1002].perplexity > rejected[1002].upper


def test_model_too_large_to_broadcast_gives_same_results(
    spark, settings, models, judged
):
    settings({BROADCAST_SETTING: "2000"})
    result_df = quality.evaluate_quality(make_documents_df(spark, ROWS), models)
    assert_same_rows(result_df.collect(), judged.collect())


def test_batched_rare_word_join_gives_same_results(
    spark, settings, judged, monkeypatch
):
    monkeypatch.setattr(quality, "_RARE_USES_PER_PART", 1)
    monkeypatch.setattr(quality, "_MOST_PARTS", 2)
    settings({BROADCAST_SETTING: "12000"})
    docs_df = make_documents_df(spark, ROWS)
    fitted = quality.fit_language_models(docs_df, vocabulary_size=50)
    assert fitted.vocabulary.rare is not None
    assert_same_rows(
        quality.evaluate_quality(docs_df, fitted).collect(), judged.collect()
    )


def test_fit_leaves_no_partial_counts_on_disk(spark, models):
    labels = {
        folder.name.rpartition("-")[0]
        for folder in Path(get_scratch_root(spark)).iterdir()
    }
    assert "unigram-counts" in labels and "ngram-sums" not in labels


def test_rejects_text_with_rare_words_replaced_by_gibberish(spark, models):
    word_counts = Counter(
        word for _, text, _ in CLEAN_ROWS[:150] for word in text.split()
    )
    common = dict(word_counts.most_common(80))
    rng = Random(0)
    text = prose("probe", 300)
    # Deliberately corrupt the text by replacing every less common word with random letters.
    garbled = [
        w if w in common else "".join(rng.choices("qxzjwy", k=6)) for w in text.split()
    ]
    rows = [*CLEAN_ROWS, (2000, text, "prose"), (2001, " ".join(garbled), "prose")]
    result_df = quality.evaluate_quality(make_documents_df(spark, rows), models)
    clean, corrupted = result_df.filter("doc_id >= 2000").orderBy("doc_id").collect()
    assert clean.kept and not corrupted.kept
    assert not corrupted.lower <= corrupted.perplexity <= corrupted.upper
    assert (
        corrupted.outline_lower
        <= corrupted.outline_perplexity
        <= corrupted.outline_upper
    )


def test_drops_rejected_rows_and_leaves_others_unchanged(spark, models):
    phrase = prose("eight", 8)
    filler = [f"f{n}" for n in range(38)]
    rows = [
        (1, " ".join([phrase, *filler, phrase]), "unknown"),
        (1, " ".join([phrase, *filler[1:], phrase]), "unknown"),
        (None, " ".join(filler[:20]), "unknown"),
        (None, " ".join(filler[:19]), "unknown"),
        (2, None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = quality.drop_low_quality(docs_df, models=models)
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id", "text", "lang") == [rows[0], rows[2]]


def test_flags_one_row_per_duplicate_pair_in_large_corpus(spark):
    text_expr = "concat('w', id % 399990) AS text"
    docs_df = spark.range(400_000).selectExpr(
        "id AS doc_id", text_expr, "'numbers' AS lang"
    )
    metrics_df = quality.compute_quality_metrics(
        docs_df, quality.fit_language_models(docs_df)
    )
    duplicates = rows_of(metrics_df.filter("copy"), "doc_id")
    assert sorted(doc_id % 399_990 for (doc_id,) in duplicates) == list(range(10))


def test_evaluation_scratch_files_are_smaller_than_input_text(spark):
    folder = Path(get_scratch_root(spark))
    rows = [(n, prose(n, 1000), "prose") for n in range(200)]
    existing = set(folder.glob("*/*.parquet"))
    assert quality.evaluate_quality(make_documents_df(spark, rows)).count() == len(rows)
    scratch_bytes = sum(
        file.stat().st_size for file in set(folder.glob("*/*.parquet")) - existing
    )
    assert 0 < scratch_bytes < sum(len(text) for _, text, _ in rows)


def test_limits_arrow_batch_size_for_long_texts(spark, settings, monkeypatch):
    original_chunks = texts.chunks
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def chunks_with_size_check(batch, *args):
        if batch.nbytes > 5_000_000:
            raise MemoryError(f"A batch of {batch.nbytes} bytes.")
        return original_chunks(batch, *args)

    monkeypatch.setattr(texts, "chunks", chunks_with_size_check)
    settings({conf_key: "64m"})
    original_value = spark.conf.get(conf_key)
    text_expr = "repeat(concat(sha2(string(id), 512), ' '), 500) AS text"
    docs_df = spark.range(0, 150, 1, 1).selectExpr(
        "id AS doc_id", text_expr, "'hex' AS lang"
    )
    assert quality.evaluate_quality(docs_df).count() == 150
    assert spark.conf.get(conf_key) == original_value


def test_empty_input(spark):
    assert quality.evaluate_quality(make_documents_df(spark, [])).collect() == []
