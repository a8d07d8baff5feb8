"""Filter out documents whose perplexity is too high or too low for their language.

Each language's documents, with duplicates counted once, are split into two folds ("halves"), and a
modified Kneser-Ney model is trained on each. A document is scored out of fold, by the model that
was not trained on it. Tokens are whole words, except that a word seen at most once in the training
fold is replaced by its word shape.

Word-level perplexity varies so much among good texts that lists and all-caps text often stay within
its bounds. A second model therefore scores a text's outline, in which all but the language's most
common words are replaced by shapes, capturing structure rather than topic. A document must pass
both checks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    desc,
    exp,
    greatest,
    lit,
    log,
    median,
    monotonically_increasing_id,
    percentile,
    pmod,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from coldcount.llm import arrays, documents, sliced_models, slices
from coldcount.llm.copies import mark_duplicates
from coldcount.llm.kneser_ney import FIRST_TOKEN, NGrams
from coldcount.llm.packing import Columns, pack, unpack
from coldcount.llm.sieve import join_back
from coldcount.llm.texts import (
    COUNTING_CHUNK_BYTES,
    Texts,
    Words,
    byte_class,
    chunks,
    flat_map_texts,
    map_texts,
    share,
    limit_batch_size,
    sanitize_text,
)
from coldcount.llm.weights import split_by_frequency
from coldcount.operators.lookups import lookup
from coldcount.scratch import eager_shuffle_cleanup, materialize, working_folder
from coldcount.session import run_concurrently
from coldcount.sources.parquet import write_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_NGRAM_SIZE = 8
_SYMBOLS = byte_class(lambda byte: byte in b"#*$%&|<>")
_CONTINUATION_BYTES = byte_class(lambda byte: byte[0] >> 6 == 0b10)

_NUM_CHAR_CLASSES = 5
_NUM_SHAPES = 2 * _NUM_CHAR_CLASSES * _NUM_CHAR_CLASSES
_FIRST_WORD_TOKEN = FIRST_TOKEN + _NUM_SHAPES
_LONG_WORD_BYTES = 32
# `roles` is a vocabulary membership bitmask: one bit per fold, then one for the outline.
_OUTLINE_BIT = 2
_ROLE_BITS = 3
# The two views of a text, identified by their column prefixes.
_VIEWS = _WORDS, _OUTLINE = "", "outline_"
BAND_COLUMNS = tuple(
    view + name for view in _VIEWS for name in ("perplexity", "lower", "upper")
)
_BLOCK_COLUMNS = ("block_0", "block_1")
_BLOCK_BYTES = 1 << 20
# Join texts to their rare words in a few passes to avoid shuffling all texts at once.
_RARE_USES_PER_PART = 2_000_000
_MOST_PARTS = 6
# Outline n-grams are highly repetitive, so their shuffle is small.
_TOKENS_PER_RECORD = {_WORDS: 1, _OUTLINE: 3}
_MAX_WAVES = {_WORDS: 3, _OUTLINE: 1}
_SMALL_CORPUS_TOKENS = 1 << 23
# Ratio of standard deviation to interquartile range for a normal distribution.
_SPREAD_PER_IQR = 0.7413
_MIN_SPREAD = 0.15


class _Corpus(NamedTuple):
    """Tokenized `docs`: `size` tokens, in per-fold blocks on some of the text-free `rows`."""

    docs: DataFrame
    rows: DataFrame
    size: int


class _CommonWords(NamedTuple):
    """Common word keys by descending frequency, and their `roles` with a trailing zero sentinel."""

    keys: arrays.KeyIndex
    roles: np.ndarray


class _Vocabulary(NamedTuple):
    """A broadcast of the common words and a materialized table of the rare words, if any."""

    common: Broadcast
    rare: DataFrame | None


class LanguageModels(NamedTuple):
    """Per-language vocabularies, models keyed by view and fold, and their training corpus."""

    corpus: _Corpus
    floods: DataFrame
    vocabulary: _Vocabulary
    models: dict[tuple[str, int], sliced_models.SlicedModels]


def _char_class(byte: bytes) -> int:
    """Classify a byte as lowercase or non-ASCII, uppercase, digit, one of `.,;:`, or other."""
    tests = (
        byte.islower() or not byte.isascii(),
        byte.isupper(),
        byte.isdigit(),
        byte in b".,;:",
    )
    return [*tests, True].index(True)


_BYTE_CHAR_CLASSES = np.array([_char_class(bytes([code])) for code in range(256)])


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first and last character classes and whether it is very long."""
    codes = np.frombuffer(words.data, np.uint8)
    classes = (
        _BYTE_CHAR_CLASSES[codes[words.starts]] * _NUM_CHAR_CLASSES
        + _BYTE_CHAR_CLASSES[codes[words.ends - 1]]
    )
    return 2 * classes + (words.ends - words.starts > _LONG_WORD_BYTES)


def _lookup_tokens(
    keys: np.ndarray, common: _CommonWords, rare_words: pa.Array
) -> Columns:
    """Look up each word's token and roles. Common words get small ids; rare words use their key."""
    indices = common.keys.find(keys)
    tokens = (_FIRST_WORD_TOKEN + indices) * (indices >= 0)
    roles = common.roles[indices]
    if len(entries := rare_words.flatten().to_numpy()):
        rare = arrays.SortedTable(
            entries >> _ROLE_BITS, {"roles": entries % (1 << _ROLE_BITS)}
        )
        misses = np.flatnonzero(indices < 0)
        roles[misses] = rare.get("roles", keys[misses] >> _ROLE_BITS)
        tokens[misses] = np.where(roles[misses], keys[misses], 0)
    return [tokens, roles]


def _read_block(view: str, half: int, counted: bool, block: bytes) -> Columns:
    """Unpack a block for training (if `counted`) or scoring, mapping unknown words to shapes."""
    row_ids, languages, is_duplicate, counts, tokens, features = unpack(block)
    # Duplicates are last in a block, so training can slice them off.
    num_texts = len(row_ids) - is_duplicate.sum() * counted
    num_tokens = counts[:num_texts].sum()
    role_bit = _OUTLINE_BIT if view == _OUTLINE else half
    tokens = tokens[:num_tokens]
    features = features[:num_tokens].astype(np.int16)
    in_vocabulary = features >> role_bit & 1
    tokens *= in_vocabulary
    tokens += (FIRST_TOKEN + (features >> _ROLE_BITS)) * (1 - in_vocabulary)
    return [
        tokens,
        counts[:num_texts],
        arrays.mix64(languages[:num_texts]),
        row_ids[:num_texts],
    ]


def _model_corpus(
    corpus: _Corpus, view: str, half: int, counted: bool
) -> sliced_models.Corpus:
    blocks = corpus.rows.select(_BLOCK_COLUMNS[half if counted else 1 - half]).dropna()
    size = corpus.size // 2 // _TOKENS_PER_RECORD[view]
    read_block = partial(_read_block, view, half, counted)
    return sliced_models.Corpus(blocks, size, read_block, repetitive=view == _OUTLINE)


def _for_each_model(corpus: _Corpus, func: Callable[[str, int], object]) -> dict:
    """Run `func` per view and fold: concurrently for a small corpus, else serially to save disk."""
    spark = corpus.rows.sparkSession
    keys = [(view, half) for view in _VIEWS for half in (0, 1)]
    with eager_shuffle_cleanup(spark), limit_batch_size(spark):
        if corpus.size > _SMALL_CORPUS_TOKENS:
            return {key: func(*key) for key in keys}
        return dict(
            zip(keys, run_concurrently(spark, *(partial(func, *key) for key in keys)))
        )


def _assign_folds(
    docs: DataFrame, heavy_hitters: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    rows = docs.select("doc_id", "text", "lang", xxhash64("lang").alias("language"))
    marked, heavy_hitters = mark_duplicates(rows, heavy_hitters)
    return marked.withColumn("half", col("family").bitwiseAND(1)), heavy_hitters


def _top_words_by_doc_frequency(totals: DataFrame, size: int) -> DataFrame:
    """Return each language's top words by document frequency. A histogram avoids a full sort."""
    window = Window.partitionBy("language").orderBy(desc("docs"))
    num_more_frequent = F.sum("count").over(window) - col("count")
    histogram = (
        totals.groupBy("language", "docs")
        .count()
        .withColumn("wider", num_more_frequent)
    )
    top_frequencies = lookup(
        histogram.filter(col("wider") < size).select("language", "docs")
    )
    rank = row_number().over(window.orderBy(desc("docs"), "key"))
    ranked = totals.join(top_frequencies, ["language", "docs"]).withColumn("rank", rank)
    return ranked.filter(col("rank") <= size)


def _vocabulary(marked: DataFrame, outline_size: int) -> DataFrame:
    """Materialize the `key`, `uses` and `roles` of every word in any model's vocabulary."""
    num_partitions = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_words(texts: Texts, languages: pa.Array, folds: pa.Array) -> Columns:
        words = texts.words(lower=False)
        languages = languages.to_numpy()[words.owners]
        folds = folds.to_numpy()[words.owners]
        keys = words.hashes() ^ languages
        order, group_starts = arrays.group_hashes(keys)
        is_first_in_doc = arrays.run_start_mask(words.owners[order])
        is_first_in_doc[group_starts] = True
        return [
            np.add.reduceat(is_first_in_doc, group_starts, dtype=np.int64),
            np.diff(group_starts, append=len(order)),
            np.add.reduceat(folds[order], group_starts),
            languages[order[group_starts]],
            keys[order[group_starts]],
        ]

    def partition_counts(batches: slices.Batches) -> Iterator[list]:
        counts = (
            count_words(*chunk)
            for batch in batches
            for chunk in chunks(batch, COUNTING_CHUNK_BYTES)
        )
        return slices.partition_sums(
            slices.sum_by_key(counts, amounts=3), num_partitions, amounts=3
        )

    rows = marked.filter(~col("copy")).select(sanitize_text("text"), "language", "half")
    schema = "docs long, uses long, second long, language long, key long"
    word_counts = slices.totals(
        slices.map_batches(rows, partition_counts, slices.SHUFFLE_BLOCK_SCHEMA),
        num_partitions,
        schema,
        amounts=3,
    )

    def with_role(bit: int, df: DataFrame) -> DataFrame:
        return df.select("key", "uses", lit(1 << bit).cast("long").alias("role"))

    with working_folder(marked.sparkSession, "word-counts") as folder:
        totals = write_table(word_counts, folder)
        roles = (
            with_role(0, totals.filter(col("uses") - col("second") > 1))
            .union(with_role(1, totals.filter(col("second") > 1)))
            .union(
                with_role(
                    _OUTLINE_BIT, _top_words_by_doc_frequency(totals, outline_size)
                )
            )
        )
        merged = roles.groupBy("key", "uses").agg(bit_or("role").alias("roles"))
        return materialize(merged, "vocabulary")


def _rank_common_words(common_df: DataFrame) -> _CommonWords:
    """Index words by descending frequency, so that more frequent words get smaller token ids."""
    table = common_df.toArrow()
    keys, counts, roles = (table[name].to_numpy() for name in ("key", "uses", "roles"))
    order = np.lexsort((keys, -counts))
    return _CommonWords(
        arrays.KeyIndex(keys[order]), np.append(roles[order], 0).astype(np.int8)
    )


def _with_rare_words(
    marked: DataFrame, common: Broadcast, rare: DataFrame | None
) -> DataFrame:
    """Attach each document's non-broadcast words, as keys with their roles in the low bits."""
    if rare is None:
        return marked.withColumn("rare_words", lit(None).cast("array<long>"))

    def extract_rare_keys(
        texts: Texts, languages: pa.Array, join_keys: pa.Array
    ) -> dict:
        words = texts.words(lower=False)
        keys = words.hashes() ^ languages.to_numpy()[words.owners]
        misses = np.flatnonzero(common.value.keys.find(keys) < 0)
        distinct = misses[arrays.distinct_per_group(keys[misses], words.owners[misses])]
        return {
            "ticket": join_keys.to_numpy()[words.owners[distinct]],
            "key": keys[distinct],
        }

    entry = col("key").bitwiseAND(-1 << _ROLE_BITS).bitwiseOR(col("roles"))
    rare_by_doc = (
        flat_map_texts(
            marked, extract_rare_keys, "ticket long, key long", "language", "ticket"
        )
        .join(rare.hint("merge"), "key")
        .groupBy("ticket")
        .agg(collect_set(entry).alias("rare_words"))
    )
    return join_back(marked, [col("ticket")], rare_by_doc, "left").select(
        "row.*", "rare_words"
    )


def _tokenize_corpus(
    docs: DataFrame, marked: DataFrame, vocabulary: _Vocabulary
) -> _Corpus:
    """Compute `COUNT_COLUMNS` and the tokens shared by all models in one pass over the texts."""
    common, rare = vocabulary

    def tokenize(texts: Texts, rare_words: pa.Array, *metadata: pa.Array) -> dict:
        row_ids, languages, folds, is_duplicate = (
            column.to_numpy(zero_copy_only=False) for column in metadata
        )
        words = texts.words(lower=False)
        hashes = words.hashes()
        tokens, roles = _lookup_tokens(
            hashes ^ languages[words.owners], common.value, rare_words
        )
        features = _word_shapes(words) << _ROLE_BITS | roles

        def pack_block(half: int) -> list:
            doc_indices = np.flatnonzero(folds == half)
            doc_indices = doc_indices[
                np.argsort(is_duplicate[doc_indices], kind="stable")
            ]
            word_indices = arrays.concat_ranges(
                words.bounds[doc_indices], words.counts[doc_indices]
            )
            doc_columns = [
                column[doc_indices]
                for column in (row_ids, languages, is_duplicate, words.counts)
            ]
            return [
                pack([*doc_columns, tokens[word_indices], features[word_indices]]),
                *[None] * (len(texts) - 1),
            ]

        word_bytes = np.diff(
            arrays.group_offsets(words.ends - words.starts)[words.bounds]
        )
        return {
            "n_words": words.counts,
            "word_chars": word_bytes - texts.count(_CONTINUATION_BYTES),
            "n_symbols": texts.count(_SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(texts, words),
            "n_repeat_words": _count_repeated_words(words, hashes),
            **{name: pack_block(half) for half, name in enumerate(_BLOCK_COLUMNS)},
        }

    schema = ", ".join(
        [
            *(f"{n} long" for n in COUNT_COLUMNS),
            *(f"{n} binary" for n in _BLOCK_COLUMNS),
        ]
    )
    inputs = ("text", "rare_words", "row", "language", "half", "copy")
    tokenized = map_texts(tokenize, schema, *inputs, chunk_bytes=_BLOCK_BYTES).alias(
        "reading"
    )
    rare_occurrences = 1 if rare is None else rare.select(F.sum("uses")).first()[0]
    num_parts = min(math.ceil(rare_occurrences / _RARE_USES_PER_PART), _MOST_PARTS)
    part_dfs = []
    for part in range(num_parts):
        rows = (
            _with_rare_words(
                marked.filter(pmod("ticket", lit(num_parts)) == part), common, rare
            )
            .withColumn("row", monotonically_increasing_id() * num_parts + part)
            .select("*", documents.text_hash(), tokenized)
            .select("*", "reading.*")
        )
        part_dfs.append(
            materialize(rows.drop("text", "rare_words", "reading"), "tokens")
        )
    common.unpersist()
    rows = reduce(DataFrame.union, part_dfs)
    return _Corpus(docs, rows, rows.select(F.sum(col("n_words") + 1)).first()[0] or 0)


def fit_language_models(
    docs: DataFrame, order: int = 3, vocabulary_size: int = 200
) -> LanguageModels:
    """Fit the models for each `lang` on all its documents, treating null as a separate language.

    The outline vocabulary is the top `vocabulary_size` words by document frequency. The word-level
    vocabulary has no size limit.
    """
    spark = docs.sparkSession
    ngrams = NGrams(order, _NUM_SHAPES)
    with eager_shuffle_cleanup(spark), limit_batch_size(spark):
        marked, heavy_hitters = _assign_folds(docs)
        common_df, rare_df = split_by_frequency(_vocabulary(marked, vocabulary_size))
        vocabulary = _Vocabulary(share(spark, _rank_common_words(common_df)), rare_df)
        corpus = _tokenize_corpus(docs, marked, vocabulary)

    def fit(view: str, half: int) -> sliced_models.SlicedModels:
        training_corpus = _model_corpus(corpus, view, half, counted=True)
        return sliced_models.fit(training_corpus, ngrams, _MAX_WAVES[view])

    return LanguageModels(
        corpus, heavy_hitters, vocabulary, _for_each_model(corpus, fit)
    )


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    bounds = texts.line_bounds()
    nonblank = np.flatnonzero(np.diff(np.searchsorted(words.starts, bounds)))
    doc_indices = np.searchsorted(texts.bounds, bounds[nonblank], "right") - 1
    hashes = arrays.span_hashes(texts.data, bounds[nonblank], bounds[nonblank + 1])
    duplicates = np.delete(doc_indices, arrays.distinct_per_group(hashes, doc_indices))
    return np.bincount(duplicates, minlength=len(texts))


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = words.shingle_starts(_REPEAT_NGRAM_SIZE)
    ngram_hashes = (
        arrays.rolling_hashes(hashes, _REPEAT_NGRAM_SIZE)[starts] + words.owners[starts]
    )
    order, sorted_hashes = arrays.sort_hashes(arrays.mix64(ngram_hashes))
    is_run_start = arrays.run_start_mask(sorted_hashes)
    repeated = np.sort(starts[order[~(is_run_start & np.roll(is_run_start, -1))]])
    newly_covered = np.minimum(
        np.diff(repeated, prepend=-_REPEAT_NGRAM_SIZE), _REPEAT_NGRAM_SIZE
    )
    return np.bincount(words.owners[repeated], newly_covered, len(words.counts)).astype(
        np.int64
    )


def compute_quality_metrics(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Return each row's identity, `lang`, `COUNT_COLUMNS`, `base_failed` and `log_perplexity`.

    Words are split on ASCII whitespace and are case-sensitive. `word_chars` counts their code
    points, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that
    duplicate an earlier line, and `n_repeat_words` the words covered by 8-grams that occur more
    than once. A text fails the base rules if it is too short or too repetitive. The end of a text
    counts as a token. Perplexity is null for a language that has no model.
    `outline_log_perplexity` is the log perplexity of the text's outline.
    """
    corpus = fitted.corpus
    if docs is not corpus.docs:
        with eager_shuffle_cleanup(docs.sparkSession), limit_batch_size(
            docs.sparkSession
        ):
            marked, _ = _assign_folds(docs, fitted.floods)
            corpus = _tokenize_corpus(docs, marked, fitted.vocabulary)

    def score(view: str, half: int) -> DataFrame:
        scoring_corpus = _model_corpus(corpus, view, half, counted=False)
        log_probs = sliced_models.log_probabilities(
            scoring_corpus, fitted.models[view, half]
        )
        return log_probs.withColumn("view", lit(f"{view}log_prob"))

    larger_corpus = max(corpus, fitted.corpus, key=lambda c: c.size)
    log_probs = reduce(DataFrame.union, _for_each_model(larger_corpus, score).values())
    names = [f"{view}log_prob" for view in _VIEWS]
    sums = (
        F.sum(when(col("view") == name, col("log_prob"))).alias(name) for name in names
    )
    totals = log_probs.groupBy("row").agg(*sums).hint("merge")
    rows = (
        corpus.rows.drop(*_BLOCK_COLUMNS).join(totals, "row", "left").fillna(0.0, names)
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    new_columns = {"base_failed": (n_words < MIN_WORDS) | is_repetitive}
    for view in _VIEWS:
        log_prob = col(f"{view}log_prob")
        new_columns[f"{view}log_perplexity"] = when(
            log_prob != 0, -log_prob / (n_words + 1)
        )
    return materialize(rows.drop("row"), "measures").withColumns(new_columns)


def compute_language_baselines(metrics: DataFrame) -> DataFrame:
    """Return the `centre` and `spread` of each log perplexity, and `usual_words`, per `language`.

    These are derived from the quartiles of all documents that pass the base rules. Duplicates and
    most near duplicates count once, so that a heavily duplicated text can't skew the baseline.
    Values are rounded first to keep the histograms for the exact quantiles small.
    """
    values, statistics = [], []
    for view in _VIEWS:
        values.append(F.round(F.max(f"{view}log_perplexity"), 3).alias(f"{view}value"))
        quartiles = percentile(f"{view}value", [0.25, 0.5, 0.75])
        spread = greatest(
            (quartiles[2] - quartiles[0]) * _SPREAD_PER_IQR, lit(_MIN_SPREAD)
        )
        statistics += [
            quartiles[1].alias(f"{view}centre"),
            spread.alias(f"{view}spread"),
        ]
    return (
        metrics.filter(~col("base_failed") & ~col("copy"))
        .groupBy("language", "text_hash")
        .agg(*values, F.max("n_words").alias("words"))
        .groupBy("language")
        .agg(*statistics, exp(median(F.round(log("words"), 2))).alias("usual_words"))
    )


def evaluate_quality(
    docs: DataFrame, models: LanguageModels | None = None, width: float = 4.5
) -> DataFrame:
    """Return quality metrics with `perplexity`, its `lower` and `upper` bounds, and a `kept` flag.

    The same three columns prefixed with `outline_` describe the text's outline. The bounds are
    `width` spreads from the language's centre, and wider for texts shorter than usual, whose
    perplexity is noisier. A document is kept if it passes the base rules and is within both sets of
    bounds, where they exist. Null and empty texts fail the base rules. Each row is evaluated on its
    own text and `lang`, regardless of its id. If `models` is omitted, they are fitted on `docs`.
    """
    metrics = compute_quality_metrics(docs, models or fit_language_models(docs))
    noise_factor = sqrt(greatest(col("usual_words") / (col("n_words") + 1), lit(1.0)))
    log_columns, is_kept = [], ~col("base_failed")
    for view in _VIEWS:
        value = col(f"{view}log_perplexity")
        centre = col(f"{view}centre")
        margin = width * col(f"{view}spread") * noise_factor
        log_columns += [value, centre - margin, centre + margin]
        is_kept &= coalesce(value.between(centre - margin, centre + margin), lit(True))
    return metrics.join(
        lookup(compute_language_baselines(metrics)), "language", "left"
    ).select(
        *documents.IDENTITY_COLUMNS,
        "lang",
        *COUNT_COLUMNS,
        "base_failed",
        *(exp(column).alias(name) for name, column in zip(BAND_COLUMNS, log_columns)),
        is_kept.alias("kept"),
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    return documents.without(
        docs, evaluate_quality(docs, **options).filter(~col("kept"))
    )
