"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from fractions import Fraction
from random import Random

import pytest

from coldcount.llm import line_dedup
from coldcount.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from coldcount.llm.tiles import in_slices
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    words_of,
)
from tests.support.compare import assert_same_rows, rows_of


def reference_line_dedup(rows, threshold=0.8):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen = set()

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap * denominator >= (len(left) + len(right) - overlap) * numerator

    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_index, words in enumerate(map(frozenset, map(words_of, lines))):
            if words and any(is_similar(words, other) for other in seen):
                removed.append(line_index)
            seen.add(words)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), removed


def families():
    """Build documents with line variants above and below the threshold for every sketch width."""
    rng, lines = Random(5), []
    for size in (1, 2, 4, 5, 9, 20, 60, 66, 150, 170, 400):
        words = [f"w{word_id}" for word_id in rng.sample(range(3 * size), size)]
        for variant in range(40):
            truncated = " ".join(words[: size - rng.randint(0, size // 4)])
            lines.append(
                replace_random_words(
                    truncated, variant % 20, rng.randint(0, 1 + size // 8)
                )
            )
    lines += [" ".join(rng.choices("abcdefghijkl", k=9)) for _ in range(200)] + [
        " "
    ] * 20
    rng.shuffle(lines)
    return [
        (-start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize("threshold, tile_rows", [(0.8, 2048), (0.8, 4), (0.55, 16)])
def test_line_dedup_matches_reference(spark, tiny_broadcasts, threshold, tile_rows):
    result_df = remove_repeated_lines(
        make_documents_df(spark, families()), threshold, tile_rows
    )
    assert_same_rows(result_df.collect(), reference_line_dedup(families(), threshold))


def test_splits_hot_key_without_counting_rare_keys(spark, monkeypatch):
    captured = {}

    def spy_in_slices(df, hot_keys_df, *args):
        captured.update(crowds=hot_keys_df, sliced=in_slices(df, hot_keys_df, *args))
        return captured["sliced"]

    monkeypatch.setattr(line_dedup, "in_slices", spy_in_slices)
    rows = [(doc_id, f"page p{doc_id} of the list") for doc_id in range(400)]
    result_df = remove_repeated_lines(make_documents_df(spark, rows), tile_rows=100)
    assert_same_rows(result_df.collect(), [(*row, []) for row in rows])
    assert rows_of(captured["crowds"], "count") == [(400,)]
    assert max(rows_of(captured["sliced"].groupBy("key").count(), "count")) < (150,)


def test_drops_duplicate_lines_and_emptied_documents(spark):
    rows = [
        (1, "a b c d\n\nA  B c d d"),
        (2, "a b c d e\n\nb c d e\na b c x"),
        (3, "x c b a\n"),
    ]
    docs = make_documents_df(
        spark, [*rows, (4, None), (5, " "), (None, "a b c d\nnew")]
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "a b c d\n"), (2, "\na b c x"), (4, None), (5, " "), (None, "new")]
    assert rows_of(deduped_df, "doc_id", "text", "numbers") == [
        (*row, "numbers") for row in expected
    ]


def test_preserves_edge_case_rows_without_duplicate_lines(spark):
    result_df = remove_repeated_lines(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_same_rows(result_df.collect(), [(*row, []) for row in EDGE_CASE_ROWS])


def test_deduplicates_lines_across_texts_with_same_id(spark):
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, "same\nleft"), (1, "same\nright")])
    )
    assert sorted(row.removed_lines for row in result_df.collect()) == [[], [0]]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_preserves_corpus_without_words(spark, rows):
    assert (
        rows_of(remove_repeated_lines(make_documents_df(spark, rows)), "doc_id", "text")
        == rows
    )
