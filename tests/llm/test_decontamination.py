"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import re

import pytest

from coldcount.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of

QUESTION = prose("question", 30)
PASSAGE = " ".join(QUESTION.split()[5:18])
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (3, "Two, words!"),
    (4, "one"),
    (5, "echo " * 15),
    (6, "a short item of five"),
    (7, None),
    (8, "?!"),
    (None, prose("unnamed item", 14)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, QUESTION.title().replace(" ", "_-\n")),
    (2, f"{prose(2, 247)} {PASSAGE}"),
    (3, f"{PASSAGE} {prose(3, 248)}"),
    (4, f"{PASSAGE} {PASSAGE} gap {QUESTION}"),
    (5, PASSAGE.rpartition(" ")[0]),
    (6, PASSAGE.rpartition(" ")[2]),
    (7, " ".join(reversed(QUESTION.split()))),
    (8, "echo " * 40 + "stop " + "echo " * 12),
    (9, f"a short item of five a short item {prose('unnamed item', 14)}"),
    *((n, replace_random_words(QUESTION, n, 2)) for n in range(10, 20)),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def reference_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def contains(candidate, window, containment):
    if containment == 1:
        return candidate == window
    offsets = range(max(len(window) - 2, 1))
    shared_trigrams = sum(candidate[i : i + 3] == window[i : i + 3] for i in offsets)
    return shared_trigrams >= math.ceil(containment * len(offsets))


def reference_report(doc_id, text, containment):
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_words(item)
        for window in {
            item[i : i + 13] for i in range(max(len(item) - 12, bool(item)))
        }:
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                if contains(candidate, window, containment):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    starts, ends = (
        sorted(i for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [(start, end + 1) for start, end in zip(starts, ends)]
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        20 * len(hit_positions) >= max(len(words), 1),
        spans,
    )


@pytest.mark.parametrize(
    "containment, rows", [(1.0, ROWS), (0.5, ROWS[len(EDGE_CASE_ROWS) :])]
)
def test_contamination_report_matches_reference(
    spark, tiny_broadcasts, containment, rows
):
    report_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        13,
        containment,
    )
    actual = rows_of(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "spans"
    )
    assert_same_rows(actual, [reference_report(*row, containment) for row in rows])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [row for row in ROWS if row[0] in (2, 3)]
    rows += [(None, QUESTION), (3, QUESTION), (None, None)]
    docs = make_documents_df(spark, rows)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "text") == [rows[1], (None, None)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report_df = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert rows_of(report_df.drop("text_hash")) == [(1, 30, [], 0, [], False)]
