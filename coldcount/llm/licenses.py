"""Detect the license of each file in a collection of repositories.

A file's own notice or header is matched to templates by cosine similarity of sparse TF-IDF vectors.
A file without one inherits from the nearest enclosing directory that has a license file, found by
joining each distinct directory's ancestors to the licensed directories.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    max_by,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from coldcount.llm import arrays
from coldcount.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from coldcount.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    Texts,
    Words,
    byte_class,
    map_texts,
    share,
)
from coldcount.operators.lookups import join_lookup
from coldcount.scratch import checkpoint, materialize

UNRECOGNISED = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_PASSAGES_PER_BLOCK = 256
_COSINE_DIGITS = 9
_SENTENCE_DELIMITERS = byte_class(lambda byte: byte in b".;!?|/")


def _term_counts(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage index, term and sublinear TF for each passage's unique unigrams and bigrams."""
    unigrams = hashes[arrays.concat_ranges(starts, lengths)]
    bigram_counts = np.maximum(lengths - 1, 0)
    bigrams = arrays.rolling_hashes(unigrams, 2)[
        arrays.concat_ranges(arrays.group_offsets(lengths)[:-1], bigram_counts)
    ]
    terms = np.concatenate([unigrams, bigrams])
    passages = np.concatenate(
        [arrays.group_indices(lengths), arrays.group_indices(bigram_counts)]
    )
    unique_indices, counts = arrays.unique_counts(terms + passages)
    return passages[unique_indices], terms[unique_indices], 1 + np.log(counts)


def _l2_normalize(passages: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(passages, weights**2))[passages]


def _argmax_per_group(
    groups: np.ndarray, scores: np.ndarray, tiebreakers: np.ndarray
) -> np.ndarray:
    order = np.lexsort([tiebreakers, -scores, groups])
    return order[arrays.run_start_mask(groups[order])]


class TemplateIndex:
    """An inverted index of the templates' TF-IDF vectors.

    Document frequency is the number of licenses using a term, so unseen terms get the highest IDF.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        names, template_texts = zip(*sorted(templates))
        words = Texts(pa.array(template_texts)).words(ALPHANUMERIC)
        self.licenses = pa.array(names)
        self.strengths = np.where(
            np.array(names) == ALL_RIGHTS_RESERVED, 0, words.counts
        )
        template_ids, terms, term_freqs = _term_counts(
            words.hashes(), words.bounds[:-1], words.counts
        )
        vocabulary, term_ids, posting_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        distinct_licenses, license_ids = np.unique(names, return_inverse=True)
        doc_freqs = np.bincount(
            term_ids[arrays.distinct_per_group(terms, license_ids[template_ids])]
        )
        self._license_count = len(distinct_licenses)
        columns = {
            "users": doc_freqs,
            "first": arrays.group_offsets(posting_counts)[:-1],
            "postings": posting_counts,
        }
        self.terms = arrays.SortedTable(vocabulary, columns)
        order = np.argsort(term_ids)
        self._holders = template_ids[order]
        self._weights = _l2_normalize(
            template_ids, term_freqs * self._idf(doc_freqs[term_ids])
        )[order]

    def _idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + self._license_count) / (1 + doc_freqs))

    def nearest(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_similarity: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word offset, nearest template and cosine for passages meeting `min_similarity`.

        Cosine similarity is bounded by the norm of a passage's in-vocabulary components, so most
        passages are pruned without reading the posting lists.
        """
        passages, terms, term_freqs = _term_counts(hashes, starts, lengths)
        term_ids = self.terms.find(terms)
        doc_freqs, offsets, posting_counts = (
            self.terms.columns[c][term_ids] for c in ("users", "first", "postings")
        )
        weights = _l2_normalize(passages, term_freqs * self._idf(doc_freqs))
        upper_bounds = np.sqrt(
            np.bincount(passages, (term_ids >= 0) * weights**2)
        ).round(_COSINE_DIGITS)
        posting_counts = posting_counts * (upper_bounds[passages] >= min_similarity)
        postings = arrays.concat_ranges(offsets, posting_counts)
        pair_keys = (
            np.repeat(passages, posting_counts) * len(self.licenses)
            + self._holders[postings]
        )
        pair_keys, pair_ids = np.unique(pair_keys, return_inverse=True)
        products = np.repeat(weights, posting_counts) * self._weights[postings]
        cosines = np.bincount(pair_ids, products).round(_COSINE_DIGITS)
        is_match = cosines >= min_similarity
        passages, template_ids = np.divmod(pair_keys[is_match], len(self.licenses))
        best = _argmax_per_group(passages, cosines[is_match], template_ids)
        return starts[passages[best]], template_ids[best], cosines[is_match][best]


def _in_vocabulary_segments(
    words: Words, in_vocab: np.ndarray, byte_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index and start/end word offsets of each segment that is mostly in-vocabulary."""
    bounds = np.searchsorted(words.starts, byte_bounds)
    segments = np.flatnonzero(
        2 * np.diff(arrays.group_offsets(in_vocab)[bounds]) > np.diff(bounds)
    )
    return segments, bounds[segments], bounds[segments + 1]


def _candidate_passages(
    texts: Texts, words: Words, in_vocab: np.ndarray, is_license_file: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and length of each candidate license notice.

    Candidates are mostly in-vocabulary lines (individually, merged into paragraphs, and merged
    across blank lines), mostly in-vocabulary sentences within any line, and entire license files.
    """
    line_bounds = texts.line_bounds()
    sentence_ends = np.flatnonzero(
        texts.mask(_SENTENCE_DELIMITERS)[:-1] & ~texts.mask(NON_SPACE)[1:]
    )
    _, *sentences = _in_vocabulary_segments(
        words, in_vocab, np.union1d(line_bounds, sentence_ends)
    )
    lines, starts, ends = _in_vocabulary_segments(words, in_vocab, line_bounds)
    is_new_run = arrays.run_start_mask(words.owners[starts]) | (
        starts != np.roll(ends, 1)
    )
    is_new_paragraph = is_new_run | (np.diff(lines, prepend=0) > 1)
    spans = [
        (starts, ends),
        sentences,
        (words.bounds[:-1][is_license_file], words.bounds[1:][is_license_file]),
    ]
    spans += [
        (starts[is_start], ends[np.roll(is_start, -1)])
        for is_start in (is_new_paragraph, is_new_run)
    ]
    packed_spans = np.unique(
        np.concatenate([start << 32 | (end - start) for start, end in spans])
    )
    return np.divmod(packed_spans, 1 << 32)


def _match_licenses(
    texts: Texts, is_license_file: pa.Array, index: TemplateIndex, min_similarity: float
) -> dict:
    words = texts.words(ALPHANUMERIC)
    hashes = words.hashes()
    in_vocab = index.terms.find(hashes) >= 0
    starts, lengths = _candidate_passages(
        texts, words, in_vocab, is_license_file.to_numpy(zero_copy_only=False)
    )
    blocks = np.array_split(
        np.arange(len(starts)), len(starts) // _PASSAGES_PER_BLOCK + 1
    )
    matches = [
        index.nearest(hashes, starts[block], lengths[block], min_similarity)
        for block in blocks
    ]
    match_starts, template_ids, cosines = map(np.concatenate, zip(*matches))
    text_indices = words.owners[match_starts]
    best = _argmax_per_group(
        text_indices, cosines * index.strengths[template_ids], template_ids
    )
    match_indices = np.full(len(texts), -1)
    match_indices[text_indices[best]] = best
    match_indices = pa.array(match_indices, mask=match_indices < 0)
    return {
        "own_license": index.licenses.take(template_ids).take(match_indices),
        "similarity": pa.array(cosines, pa.float64()).take(match_indices),
    }


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `repo`, `path`, `is_license_file`, `own_license` and `similarity` per row.

    The entire `text` is searched for notices, and a license file is also compared as one passage.
    The match covering the most template words is selected, with ties broken by license name.
    "All rights reserved" ranks below any license. If nothing matches, `own_license` is
    `NOASSERTION` for license files and null for other files.
    """
    index = share(files.sparkSession, TemplateIndex(templates or common_templates()))
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    best_match = map_texts(
        lambda *batch: _match_licenses(*batch, index.value, min_similarity),
        "own_license string, similarity double",
        "text",
        is_license_file,
    )
    own_license = coalesce(
        best_match["own_license"], when(is_license_file, UNRECOGNISED)
    )
    return files.select(
        "doc_id",
        "repo",
        "path",
        is_license_file.alias("is_license_file"),
        own_license.alias("own_license"),
        best_match["similarity"].alias("similarity"),
    )


def _directory() -> Column:
    """Return a file's directory as an array of path segments from the repository root."""
    segments = split(regexp_replace("path", "[^/]*$", ""), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def inherit_licenses(detected: DataFrame) -> DataFrame:
    """Add the effective `license` and, if inherited, its source directory as `inherited_from`.

    Multiple licenses in one directory are sorted and joined with `AND`. `NOASSERTION` is inherited
    too, since unrecognized terms still apply. Rows with a null `repo` or `path` do not inherit.
    """
    files = detected.withColumn("directory", _directory())
    dir_keys = ["repo", "directory"]
    files_with_dir = files.dropna(subset=dir_keys)
    license_expr = array_join(sort_array(collect_set("own_license")), " AND ").alias(
        "terms"
    )
    licensed_dirs = (
        files_with_dir.filter("is_license_file").groupBy(*dir_keys).agg(license_expr)
    )
    depths = sequence(lit(0), size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    dir_ancestors = (
        files_with_dir.select(*dir_keys)
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    ancestor_keys = ["repo", "ancestor"]
    nearest_licenses = checkpoint(
        join_lookup(
            dir_ancestors,
            checkpoint(licensed_dirs.toDF(*ancestor_keys, "terms")),
            ancestor_keys,
        )
        .groupBy(*dir_keys)
        .agg(max_by(struct("ancestor", "terms"), size("ancestor")).alias("nearest"))
    )
    source_dir = concat(lit("/"), array_join("nearest.ancestor", "/"))
    return join_lookup(files, nearest_licenses, dir_keys, "left").select(
        *detected.columns,
        coalesce("own_license", "nearest.terms").alias("license"),
        when(col("own_license").isNull(), source_dir).alias("inherited_from"),
    )


def scan_licenses(files: DataFrame, **options) -> DataFrame:
    """Run `detect_licenses`, then `inherit_licenses`, on `doc_id`, `repo`, `path` and `text`.

    Returns one row per input row, including null and duplicate IDs and paths. `license` is null if
    a file neither declares nor inherits one. Texts are read once and never shuffled.
    """
    return inherit_licenses(materialize(detect_licenses(files, **options), "licenses"))
