"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, represented as sets of shingles with offsets.
A document segment of the same length matches a window if they share enough shingles. With a
window's shingles sorted by ascending corpus frequency, any match must include one from a short
prefix of that order. Only prefix shingles are therefore joined. Length and positional filters prune
candidates that can't reach the required overlap, and the rest are verified word by word.

Neither side has to fit in memory. A fixed-size Bloom filter drops corpus shingles that appear in no
window before the shuffle; saturation only increases its false positive rate.
"""

import functools
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from coldcount.llm import arrays, documents
from coldcount.llm.sieve import build_bloom_filter, might_contain
from coldcount.llm.texts import ALPHANUMERIC, Texts, Words, flat_map_texts, map_texts
from coldcount.operators.lookups import join_lookup
from coldcount.scratch import materialize

_SHINGLE_SIZE = 3


def _item_windows(texts: Texts, item_ids: pa.Array, window_words: int) -> dict:
    words = texts.words(ALPHANUMERIC)
    counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    sizes = np.repeat(np.minimum(words.counts, window_words), counts)
    spans = np.minimum(sizes, _SHINGLE_SIZE)
    shingle_counts = sizes - spans + 1
    pos = arrays.concat_ranges(starts, shingle_counts)
    lengths = np.repeat(spans, shingle_counts)
    hashes = words.hashes()
    shingles = np.zeros(len(pos), np.int64)
    for span in np.unique(spans):
        shingles[lengths == span] = arrays.rolling_hashes(hashes, span)[
            pos[lengths == span]
        ]
    return {
        "item_id": item_ids.take(arrays.group_indices(counts)),
        "words": arrays.to_list_array(
            words.strings(arrays.concat_ranges(starts, sizes)), sizes
        ),
        "span": spans,
        "shingles": arrays.to_list_array(shingles, shingle_counts),
    }


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Build one row per window of each item. Identical windows share a `window` key."""
    windows = flat_map_texts(
        benchmark,
        functools.partial(_item_windows, window_words=window_words),
        "item_id string, words array<string>, span int, shingles array<long>",
        col("item_id").cast("string"),
    )
    key = unhex(md5(array_join("words", " ")))
    return materialize(windows.withColumn("window", key), "benchmark-windows")


def _filter_shingles(
    words: Words, spans: Sequence[int], bloom: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start indices and hashes of shingles passing the Bloom filter, per shingle size."""
    hashes = words.hashes()
    for span in spans:
        shingles = arrays.rolling_hashes(hashes, span)
        starts = np.flatnonzero(might_contain(shingles, bloom))
        starts = starts[words.owners[starts] == words.owners[starts + span - 1]]
        yield starts, shingles[starts]


def _build_prefixes(
    docs: DataFrame, windows: DataFrame, spans: Sequence[int], containment: Fraction
) -> DataFrame:
    """Select the least frequent shingles of each distinct window as its prefix.

    The prefix is one shingle longer than the minimum, so a match shares two prefix shingles where
    two are available, and the positional filter can prune segments that share only one.
    """
    distinct = windows.drop("item_id").distinct()
    shingles = distinct.select(
        "window", posexplode("shingles").alias("offset", "shingle")
    )
    bloom = build_bloom_filter(
        windows.select(explode("shingles").alias("shingle")), col("shingle")
    )

    def count_shingles(texts: Texts) -> dict:
        hits = [
            hashes
            for _, hashes in _filter_shingles(
                texts.words(ALPHANUMERIC), spans, bloom.value
            )
        ]
        return dict(
            zip(
                ("shingle", "uses"), np.unique(np.concatenate(hits), return_counts=True)
            )
        )

    partial_counts = flat_map_texts(docs, count_shingles, "shingle long, uses long")
    counts = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    by_count = Window.partitionBy("window").orderBy(
        zeroifnull("uses"), "shingle", "offset"
    )
    size = F.size("shingles")
    min_overlap = ceil(size * containment.numerator / containment.denominator)
    bounds = {
        "size": size,
        "needed": min_overlap,
        "prefix": least(size - min_overlap + 2, size),
    }
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", row_number().over(by_count)
    )
    prefixes = ranked.join(
        distinct.withColumns(bounds).drop("shingles"), "window"
    ).filter((col("rank") <= col("prefix")) & (col("uses") > 0))
    return materialize(prefixes.drop("rank", "uses"), "benchmark-prefixes")


def _probe_documents(
    docs: DataFrame, prefixes: DataFrame, spans: Sequence[int], radius: int
) -> DataFrame:
    """Return one row per document with its candidate prefix shingles and their context words."""
    bloom = build_bloom_filter(prefixes, col("shingle"))

    def probe(texts: Texts) -> dict:
        words = texts.words(ALPHANUMERIC)
        pos, shingles = map(
            np.concatenate, zip(*_filter_shingles(words, spans, bloom.value))
        )
        order = np.argsort(pos, kind="stable")
        pos, doc_idx = pos[order], words.owners[pos[order]]
        starts = np.maximum(pos - radius + 1, words.bounds[doc_idx])
        sizes = np.minimum(pos + radius, words.bounds[doc_idx + 1]) - starts
        columns = {
            "shingle": shingles[order],
            "position": pos - words.bounds[doc_idx],
            "context_start": starts - words.bounds[doc_idx],
            "context": arrays.to_list_array(
                words.strings(arrays.concat_ranges(starts, sizes)), sizes
            ),
        }
        probes = pa.record_batch(columns).to_struct_array()
        counts = np.bincount(doc_idx, minlength=len(texts))
        return {"n_words": words.counts, "probes": arrays.to_list_array(probes, counts)}

    fields = (
        "shingle: long, position: long, context_start: long, context: array<string>"
    )
    result = map_texts(probe, f"n_words long, probes array<struct<{fields}>>", "text")
    probed = docs.select("doc_id", documents.text_hash(), result.alias("read"))
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        probed.select(row_id, *documents.IDENTITY_COLUMNS, "read.*"), "benchmark-probes"
    )


def _count_overlap(segment: Column) -> Column:
    """Count the window's shingles that match the segment exactly at the same offset."""
    span = col("span")
    offsets = sequence(lit(1), col("size"))
    matches = F.filter(
        offsets, lambda i: F.slice(segment, i, span) == F.slice("words", i, span)
    )
    return F.size(matches)


def _occurrences(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Find each occurrence of a window in a row, as the word range [`start`, `end`)."""
    start = col("position") - col("offset")
    length = F.size("words")
    segment = F.slice("context", (start - col("context_start") + 1).cast("int"), length)
    candidates = (
        join_lookup(
            probed.select("row", "n_words", inline("probes")), prefixes, ["shingle"]
        )
        .filter((length <= col("n_words")) & start.between(0, col("n_words") - length))
        .withColumns({"start": start, "stretch": segment})
        .groupBy("row", "start", "window", "words", "span", "size", "needed", "prefix")
        .agg(count("*").alias("shared"), any_value("stretch").alias("stretch"))
    )
    can_match = col("shared") + col("size") - col("prefix") >= col("needed")
    verified = candidates.filter(
        when(can_match, _count_overlap(col("stretch")) >= col("needed"))
    )
    matches = verified.select(
        "row", "window", "start", (col("start") + length).alias("end")
    )
    return materialize(matches, "benchmark-occurrences")


def _hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent occurrences into spans and count their words."""
    by_start = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("run", count_if("opens").over(by_start))
        .groupBy("row", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_hit_share: float = 0.05,
) -> DataFrame:
    """Report where each document overlaps the `text` of benchmark items, identified by `item_id`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    window is `window_words` consecutive words of an item, or the entire item if shorter. It matches
    where at least the fraction `containment` of its three-word shingles appear at the same offsets;
    1 requires an exact match.

    Returns one row per input row, including null and duplicate ids, with `doc_id`, `text_hash`,
    `n_words`, `spans` (matched word ranges, from `start` to exclusive `end`), `n_hit` (matched word
    count), `item_ids` (distinct, sorted as strings) and `contaminated` (true if the fraction of
    matched words is nonzero and at least `min_hit_share`). Items without words produce no windows.
    Items with a null id can match but are omitted from `item_ids`.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError("window_words must be positive and containment within (0, 1].")
    windows = _build_windows(benchmark, window_words)
    spans, max_window_words = windows.agg(
        collect_set("span"), F.max(F.size("words"))
    ).first()
    spans = spans or [_SHINGLE_SIZE]
    prefixes = _build_prefixes(
        docs, windows, spans, Fraction(containment).limit_denominator(1000)
    )
    probed = _probe_documents(docs, prefixes, spans, max_window_words or 1)
    occurrences = _occurrences(probed, prefixes)
    window_items = materialize(
        windows.select("window", "item_id").distinct(), "benchmark-items"
    )
    matched_items = (
        join_lookup(
            occurrences.select("row", "window").distinct(), window_items, ["window"]
        )
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = _hit_spans(occurrences).join(matched_items.hint("merge"), "row")
    n_hit = zeroifnull("n_hit")
    threshold = Fraction(min_hit_share).limit_denominator(10_000)
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return probed.join(hits.hint("merge"), "row", "left").select(
        *documents.IDENTITY_COLUMNS,
        "n_words",
        coalesce("spans", array()).alias("spans"),
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    report = find_contamination(docs, benchmark, **options)
    return documents.without(docs, report.filter("contaminated"))
