"""Line-level near-deduplication of a corpus using an exact set-similarity join.

Each line is treated as a set of words. The join follows Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008): with words sorted by ascending frequency, similar lines must
share a word in their short prefixes. Length and positional filters prune most of these candidates.
A parity sketch, whose Hamming distance is a lower bound on the number of differing words, prunes
nearly all other non-matches. Text is fetched only for the remaining candidates, to verify their
Jaccard similarity.

One earlier match is enough to remove a line, so groups are never expanded into all pairs. Identical
sets are deduplicated up front, and each line is first verified against only its best candidates.
The few unmatched lines that may have more candidates are then compared against all of them.
"""

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coldcount.llm import arrays
from coldcount.llm.sieve import build_bloom_filter, join_back, might_contain
from coldcount.llm.texts import Texts, chunks, flat_map_texts, share, sanitize_text
from coldcount.llm.tiles import (
    TILE_ROWS,
    Columns,
    compare_by_key,
    in_slices,
    assign_tiles,
    pair_blocks,
)
from coldcount.operators.lookups import fits_broadcast, join_lookup, lookup
from coldcount.scratch import checkpoint, materialize

_FREQUENCY_SLOTS = 1 << 22
_SLOTS_PER_BLOCK = 1 << 12
_SKETCH_LANES = ("lane0", "lane1", "lane2", "lane3")
_LINE_NUMBER_MASK = 2**32 - 1
_POSITION_COLUMNS = ("doc", "spot")
_PAIR_FIELDS = (*_POSITION_COLUMNS, "earlier_doc", "earlier_spot")
_PAIR_SCHEMA = ", ".join(f"{name} long" for name in _PAIR_FIELDS)


def _first_line_position(docs: DataFrame) -> list[Column]:
    """Return the position (`doc`, `spot`) of each document's first line.

    `spot` increases by one per line, so positions define a total order over all lines. A hash of
    the text disambiguates documents with null or duplicate IDs.
    """
    text_hash = xxhash64(docs["text"])
    fallback_id = shiftrightunsigned(text_hash, 2).bitwiseOR(1 << 62)
    position = shiftleft(text_hash.bitwiseAND(2**31 - 1), 32)
    return [coalesce(docs["doc_id"], fallback_id).alias("doc"), position.alias("spot")]


def _lookup_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Fetch the `line` text at each of `positions`.

    A Bloom filter is applied during the scan, so the result may include a few false positives.
    """
    # A line's position hash is that of its document's first line, XORed with the line number.
    position_hash = xxhash64("doc", shiftright("spot", 32)).bitwiseXOR(col("spot"))
    bloom_filter = build_bloom_filter(positions, position_hash)

    def filter_lines(
        texts: Texts, doc_ids: pa.Array, start_positions: pa.Array, hashes: pa.Array
    ) -> dict:
        lines = texts.lines()
        line_numbers = np.arange(len(lines)) - lines.bounds[lines.owners]
        hits = np.flatnonzero(
            might_contain(
                hashes.to_numpy()[lines.owners] ^ line_numbers, bloom_filter.value
            )
        )
        doc_indices = lines.owners[hits]
        position = start_positions.to_numpy()[doc_indices] + line_numbers[hits]
        return {
            "doc": doc_ids.take(doc_indices),
            "spot": position,
            "line": lines.strings(hits),
        }

    indexed_docs = docs.select("text", *_first_line_position(docs))
    candidates = flat_map_texts(
        indexed_docs,
        filter_lines,
        "doc long, spot long, line string",
        *_POSITION_COLUMNS,
        position_hash,
    )
    return materialize(candidates.distinct(), "candidate-lines")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's words per hash slot, addressing each slot by block and offset."""
    slot_counts = np.zeros(_FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        for (texts,) in chunks(batch):
            np.add.at(slot_counts, texts.words().hashes() & (_FREQUENCY_SLOTS - 1), 1)
    used_slots = np.flatnonzero(slot_counts).astype(np.int32)
    blocks, sizes = np.unique(used_slots // _SLOTS_PER_BLOCK, return_counts=True)
    offsets = arrays.to_list_array(
        (used_slots % _SLOTS_PER_BLOCK).astype(np.int16), sizes
    )
    counts = arrays.to_list_array(slot_counts[used_slots].astype(np.float32), sizes)
    yield pa.record_batch({"block": blocks, "offsets": offsets, "uses": counts})


def _log_frequency(uses: np.ndarray | int) -> np.ndarray:
    return (2 * np.log2(uses)).astype(np.int8)


def _word_log_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slot_counts = np.zeros(_FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        offsets, counts = (
            batch[name].flatten().to_numpy() for name in ("offsets", "uses")
        )
        blocks = np.repeat(
            batch["block"].to_numpy(), batch["uses"].value_lengths().to_numpy()
        )
        np.add.at(
            slot_counts, blocks * _SLOTS_PER_BLOCK + offsets, counts.astype(np.int64)
        )
    used_slots = np.flatnonzero(slot_counts).astype(np.int32)
    yield pa.record_batch(
        {"slot": used_slots, "grade": _log_frequency(slot_counts[used_slots])}
    )


def _broadcast_word_frequencies(docs: DataFrame) -> Broadcast:
    """Broadcast a table of log-scaled corpus frequencies, indexed by word hash.

    Slot collisions can slow the join down but never cause a missed match.
    """
    schema = "block int, offsets array<short>, uses array<float>"
    counts = docs.select(sanitize_text("text")).mapInArrow(_count_words, schema)
    log_freqs = (
        counts.repartition("block")
        .mapInArrow(_word_log_frequencies, "slot int, grade byte")
        .toArrow()
    )
    freq_table = np.zeros(_FREQUENCY_SLOTS, np.uint8)
    freq_table[log_freqs[0].to_numpy()] = log_freqs[1].to_numpy()
    return share(docs.sparkSession, freq_table)


def _lanes_used(sizes: np.ndarray) -> np.ndarray:
    """Return the number of 64-bit sketch lanes per line; longer lines need more to be told apart."""
    return np.select([sizes <= 64, sizes <= 160], [1, 2], 4)


def _compute_line_features(
    texts: Texts,
    doc_ids: pa.Array,
    start_positions: pa.Array,
    freq_table: np.ndarray,
    threshold: Fraction,
    tile_rows: int,
) -> dict:
    words = texts.words()
    line_bounds = texts.line_bounds()
    word_counts = np.diff(np.searchsorted(words.starts, line_bounds))
    nonblank_lines = np.flatnonzero(word_counts)
    hashes = words.hashes()
    line_ids = arrays.group_indices(word_counts[nonblank_lines])

    line_bits = max(len(nonblank_lines).bit_length(), 1)
    log_freqs = freq_table[hashes & (_FREQUENCY_SLOTS - 1)].astype(np.uint64)
    sort_keys = log_freqs << 56 | hashes.view(np.uint64) >> 8
    hashes = hashes[
        np.argsort(
            line_ids.view(np.uint64) << (64 - line_bits) | sort_keys >> line_bits
        )
    ]
    is_first = arrays.run_start_mask(hashes) | arrays.run_start_mask(line_ids)
    hashes = hashes[is_first]
    sizes = np.bincount(line_ids[is_first])
    starts = arrays.group_offsets(sizes)[:-1]

    bits = 1 << (hashes >> 22 & 63)
    lanes = hashes >> 28 & np.repeat(_lanes_used(sizes) - 1, sizes)
    sketch = [
        np.bitwise_xor.reduceat(bits * (lanes == k), starts)
        for k in range(len(_SKETCH_LANES))
    ]
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    prefix_hashes = hashes[arrays.concat_ranges(starts, prefix_lengths)]
    is_rare = freq_table[prefix_hashes & (_FREQUENCY_SLOTS - 1)] < _log_frequency(
        tile_rows
    )
    first_lines = np.searchsorted(line_bounds, texts.bounds)
    doc_indices = arrays.group_indices(np.diff(first_lines))[nonblank_lines]
    return {
        "doc": doc_ids.take(doc_indices),
        "spot": start_positions.to_numpy()[doc_indices]
        + nonblank_lines
        - first_lines[doc_indices],
        "set_hash": np.add.reduceat(hashes, starts),
        "size": sizes,
        "prefix": arrays.to_list_array(
            (prefix_hashes >> 32).astype(np.int32), prefix_lengths
        ),
        "rare": np.bincount(
            arrays.group_indices(prefix_lengths)[is_rare], minlength=len(prefix_lengths)
        ),
        **dict(zip(_SKETCH_LANES, sketch)),
    }


def _line_sets(docs: DataFrame, threshold: Fraction, tile_rows: int) -> DataFrame:
    """Return each non-blank line's position and the hash, size, prefix and sketch of its word set.

    The first `rare` words of the prefix occur too infrequently in the corpus to fill a tile.
    """
    freq_table = _broadcast_word_frequencies(docs)
    sketch_schema = ", ".join(f"{lane} long" for lane in _SKETCH_LANES)
    lines = flat_map_texts(
        docs,
        lambda *chunk: _compute_line_features(
            *chunk, freq_table.value, threshold, tile_rows
        ),
        f"doc long, spot long, set_hash long, size long, prefix array<int>, rare int, {sketch_schema}",
        *_first_line_position(docs),
    )
    return materialize(lines, "line-sets")


def _split_exact_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first line with each word set, and the positions of its later duplicates."""
    set_keys = ["set_hash", _SKETCH_LANES[0]]
    position = struct(*_POSITION_COLUMNS)
    word_sets = lines.groupBy(*set_keys).agg(
        F.min(position).alias("first"), count("*").alias("lines")
    )
    duplicate_sets = checkpoint(word_sets.filter(col("lines") > 1).drop("lines"))
    marked = join_lookup(lines, duplicate_sets, set_keys, "left")
    if not fits_broadcast(duplicate_sets):
        # Materialize so that later passes over the lines don't repeat this join's shuffle.
        marked = materialize(marked, "marked-line-sets")
    is_duplicate = coalesce("first", position) < position
    return marked.filter(~is_duplicate), marked.filter(is_duplicate).select(
        *_POSITION_COLUMNS
    )


def _sketch_distance(
    entries: Columns, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance after XOR-folding the wider sketch to the narrower."""
    a, b, c, d = (
        (entries[lane][left] ^ entries[lane][right]).view(np.uint64)
        for lane in _SKETCH_LANES
    )
    folded_by_width = {1: [a ^ b ^ c ^ d], 2: [a ^ c, b ^ d], 4: [a, b, c, d]}
    num_lanes = _lanes_used(
        np.minimum(entries["extent"][left], entries["extent"][right]) >> 32
    )
    distances = [
        np.bitwise_count(lanes).sum(axis=0, dtype=np.int64)
        for lanes in folded_by_width.values()
    ]
    return np.select([num_lanes == width for width in folded_by_width], distances)


def _candidate_pairs(
    entries: Columns, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield blocks of (probe index, earlier target index, sketch distance) that pass all filters.

    At threshold `t`, the overlap of similar lines is at least `t / (1 + t)` of their combined size.
    It cannot exceed the number of words `remaining` in either line, counted from the first shared
    word.
    """
    overlap_num = threshold.numerator
    overlap_den = threshold.numerator + threshold.denominator
    (size, remaining), doc, position = (
        np.divmod(entries["extent"], 1 << 32),
        entries["doc"],
        entries["spot"],
    )
    group = entries["key"] << 32
    order = np.argsort(group | size)
    all_rows = np.ones(len(size), bool)
    probes, targets = (
        order[entries.get(role, all_rows)[order]] for role in ("seeker", "target")
    )
    min_size = -(-size * overlap_num // threshold.denominator)
    max_size = remaining * overlap_den // overlap_num - size
    starts = np.searchsorted(
        (group | size)[targets], (group | min_size)[probes], "left"
    )
    ends = np.searchsorted((group | size)[targets], (group | max_size)[probes], "right")
    for left, right in pair_blocks(starts, ends):
        left, right = probes[left], targets[right]
        is_earlier = np.where(
            doc[right] == doc[left],
            position[right] < position[left],
            doc[right] < doc[left],
        )
        is_candidate = is_earlier & (
            remaining[right] * overlap_den >= (size[left] + size[right]) * overlap_num
        )
        left = left[is_candidate]
        right = right[is_candidate]
        distance = _sketch_distance(entries, left, right)
        is_close = distance * overlap_den <= (size[left] + size[right]) * (
            overlap_den - 2 * overlap_num
        )
        yield left[is_close], right[is_close], distance[is_close]


def _pair_columns(entries: Columns, left: np.ndarray, right: np.ndarray) -> dict:
    return dict(
        zip(
            _PAIR_FIELDS,
            (
                entries[name][side]
                for side in (left, right)
                for name in _POSITION_COLUMNS
            ),
        )
    )


def _all_candidates(entries: Columns, threshold: Fraction) -> Iterator[Columns]:
    for left, right, _ in _candidate_pairs(entries, threshold):
        yield _pair_columns(entries, left, right)


def _best_candidates(entries: Columns, threshold: Fraction) -> Iterator[Columns]:
    """Yield each line's closest candidate per prefix word.

    A self-pair is also emitted to flag a line that may have more candidates for that word.
    """
    may_have_more = entries["sliced"].copy()
    for left, right, distance in _candidate_pairs(entries, threshold):
        order = np.argsort(left << 16 | distance)
        is_best = arrays.run_start_mask(left[order])
        may_have_more[left[order[~is_best]]] = True
        yield _pair_columns(entries, left[order[is_best]], right[order[is_best]])
    yield _pair_columns(entries, may_have_more, may_have_more)


def _verify_pairs(docs: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return positions of lines whose exact Jaccard similarity to a candidate meets `threshold`."""
    positions = pairs.select(*_POSITION_COLUMNS).union(
        pairs.select("earlier_doc", "earlier_spot")
    )
    lines = _lookup_lines(docs, positions)

    def is_similar(left: str, right: str) -> bool:
        a, b = (set(line.encode().lower().split()) for line in (left, right))
        return len(a & b) * threshold.denominator >= len(a | b) * threshold.numerator

    @arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(is_similar, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    earlier_lines = lines.toDF("earlier_doc", "earlier_spot", "earlier_line")
    line_pairs = pairs.join(lines, list(_POSITION_COLUMNS)).join(
        earlier_lines, ["earlier_doc", "earlier_spot"]
    )
    return materialize(
        line_pairs.filter(is_similar_udf("line", "earlier_line")).select(
            *_POSITION_COLUMNS
        ),
        "similar-lines",
    )


def _explode_prefixes(lines: DataFrame) -> DataFrame:
    """Return one row per prefix word; `extent` packs the set size and the remaining word count."""
    return lines.select("*", posexplode("prefix")).select(
        col("col").cast("long").alias("key"),
        *_POSITION_COLUMNS,
        (shiftleft("size", 32) + col("size") - col("pos")).alias("extent"),
        *_SKETCH_LANES,
    )


def _find_near_duplicates(
    docs: DataFrame, lines: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Return the positions of `lines` that match an earlier one. All word sets must be distinct."""
    entries = _explode_prefixes(lines)
    position_hash = xxhash64(*_POSITION_COLUMNS)

    def generate_pairs(grouped: DataFrame, candidate_fn) -> DataFrame:
        compare = functools.partial(candidate_fn, threshold=threshold)
        return materialize(
            compare_by_key(grouped, compare, _PAIR_SCHEMA).distinct(), "line-pairs"
        )

    frequent_keys = F.slice("prefix", col("rare") + 1, F.size("prefix")).cast(
        "array<long>"
    )
    key_counts = (
        lines.select(explode(frequent_keys).alias("key")).groupBy("key").count()
    )
    best_pairs = generate_pairs(
        in_slices(entries, key_counts, position_hash, tile_rows), _best_candidates
    )
    is_self_pair = (col("doc") == col("earlier_doc")) & (
        col("spot") == col("earlier_spot")
    )
    matched = _verify_pairs(docs, best_pairs.filter(~is_self_pair), threshold)
    unresolved = best_pairs.filter(is_self_pair).join(
        matched, list(_POSITION_COLUMNS), "left_anti"
    )
    unresolved = lookup(
        unresolved.select(*_POSITION_COLUMNS, lit(True).alias("unsettled"))
    )
    if unresolved.isEmpty():
        return matched

    probe_entries = _explode_prefixes(
        lines.join(unresolved, list(_POSITION_COLUMNS), "left_semi")
    )
    probe_keys = checkpoint(probe_entries.select("key").distinct())
    fallback_entries = join_lookup(entries, probe_keys, ["key"], "left_semi").join(
        unresolved, list(_POSITION_COLUMNS), "left"
    )
    roles = {"seeker": col("unsettled").isNotNull(), "target": lit(True)}
    fallback_entries = materialize(
        fallback_entries.withColumns(roles).drop("unsettled"), "unsettled-lines"
    )
    # These few rows mostly belong to hot keys, so use smaller tiles to distribute the work.
    fallback_pairs = generate_pairs(
        assign_tiles(fallback_entries, position_hash, max(tile_rows // 8, 2)),
        _all_candidates,
    )
    return matched.union(_verify_pairs(docs, fallback_pairs, threshold))


def _find_lines_to_remove(
    docs: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each `row` of `docs` with the sorted `numbers` of its duplicate lines (null if none)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be within (0, 1].")
    rational_threshold = Fraction(threshold).limit_denominator(1000)
    doc_texts = docs.select("doc_id", "text")
    distinct_lines, exact_duplicates = _split_exact_duplicates(
        _line_sets(doc_texts, rational_threshold, tile_rows)
    )
    duplicates = exact_duplicates.union(
        _find_near_duplicates(doc_texts, distinct_lines, rational_threshold, tile_rows)
    )
    line_number = col("spot").bitwiseAND(_LINE_NUMBER_MASK)
    by_document = duplicates.groupBy("doc", (col("spot") - line_number).alias("spot"))
    line_numbers = by_document.agg(
        sort_array(collect_set(line_number.cast("int"))).alias("numbers")
    )
    return join_back(docs, _first_line_position(docs), line_numbers, "left")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Wrap the lines in a one-element array so the split is evaluated once, not once per line.
    deduplicated = transform(array(split(text, "\n")), join_retained_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(deduplicated)


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Returns `doc_id`, the remaining `text` and the zero-based `removed_lines` for each input row.

    A line is removed if its Jaccard similarity to any earlier line, removed or not, is at least
    `threshold`. Words are split on ASCII whitespace, with A-Z lowercased. Lines are ordered by
    `doc_id` (nulls last, ties broken by text hash), then by line number. Duplicate rows count as
    one document and get identical results. Blank lines and null texts are preserved.
    """
    return _find_lines_to_remove(
        docs.select("doc_id", "text"), threshold, tile_rows
    ).select(
        "row.doc_id",
        _remove_lines(col("row.text"), col("numbers")).alias("text"),
        coalesce("numbers", array()).alias("removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Apply `remove_repeated_lines` to `text`, leaving all other columns unchanged.

    Documents that lose all their words are dropped. Those that had none to begin with are kept.
    """
    line_numbers = col("numbers")
    row = col("row").withField("text", _remove_lines(col("row.text"), line_numbers))
    retained_rows = F.filter(
        array(row), lambda doc: line_numbers.isNull() | doc["text"].rlike(r"\S")
    )
    return _find_lines_to_remove(docs, threshold, TILE_ROWS).select(
        inline(retained_rows)
    )
