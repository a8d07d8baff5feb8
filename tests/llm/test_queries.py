"""Test each report on the sample tables against the operator tests' reference implementations."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import duckdb
import pytest

from coldcount.llm import quality, queries
from tests.llm.corpus import read_sample_rows
from tests.llm.test_bpe import library_ids
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_lm_scoring import BASE_SCORE_COLUMNS, reference_base_scores
from tests.llm.test_quality import reference_counts
from tests.llm.test_sharding import assert_contiguous_positions, sum_bytes_per_shard
from tests.llm.test_simhash import reference_components
from tests.support.compare import assert_same_rows, rows_of


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_sample_rows(sample_dir, "documents", "doc_id", "text")


def test_benchmark_contamination(spark, sample_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.execute(queries.reference_sql("benchmark_contamination"))
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert report_df.columns == [column[0] for column in expected.description]
    assert_same_rows(rows := report_df.collect(), expected.fetchall())
    assert any(row.contaminated for row in rows)


def test_bpe_round_trip(spark, sample_dir, texts):
    encoded = [(doc_id, library_ids(text), text) for doc_id, text in texts]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(t))
        for i, ids, t in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir).collect(), expected)


def test_language_model_scores(spark, sample_dir, texts):
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(
        rows_of(scores_df, *BASE_SCORE_COLUMNS),
        reference_base_scores(texts, lambda doc_id: assign_fold(doc_id) == 1),
    )
    adapted, baseline = (
        scores_df.filter("held_out").groupBy().sum("score", "vocabulary_score").first()
    )
    assert baseline < adapted < 0


def test_simhash_groups(spark, sample_dir, texts):
    expected = [
        (i, f"{bits:016x}", min_id) for i, bits, min_id in reference_components(texts)
    ]
    groups_df = queries.simhash_groups(spark, sample_dir)
    assert_same_rows(groups_df.drop("group_rows").collect(), expected)


def test_page_texts(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).drop("path").collect(), expected
    )


def test_quality_verdicts(spark, sample_dir, texts):
    result_df = queries.quality_verdicts(spark, sample_dir)
    counts = rows_of(result_df, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
    assert_same_rows(counts, [reference_counts(*row) for row in texts])
    kept_by_id = dict(rows_of(result_df.filter("not base_failed"), "doc_id", "kept"))
    labels = [
        row for row in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    ]
    junk, clean = (
        [kept_by_id[i] for i, q in labels if q == label and i in kept_by_id]
        for label in (0, 1)
    )
    assert sum(clean) >= 0.99 * len(clean) and sum(junk) <= 0.2 * len(junk)


def test_shard_layout(spark, sample_dir, texts):
    assignments = queries.shard_layout(spark, sample_dir).collect()
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes") for i, t in texts
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    assert_contiguous_positions(assignments)
    totals = sum_bytes_per_shard(assignments)
    assert all(abs(totals[shard] * 8 / totals.total() - 1) < 0.1 for shard in range(8))


def test_toxicity_scores_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (assign_fold(doc_id) == 0) for doc_id, row in scored.items()
    )
    labels = read_sample_rows(data_dir, "labels", "doc_id", "toxic")
    held_out = [
        (scored[doc_id], toxic) for doc_id, toxic in labels if assign_fold(doc_id) == 0
    ]
    clean, toxic = (
        [row.predicted for row, t in held_out if t == label] for label in (0, 1)
    )
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.01 * len(clean)
    assert sum((row.score - t) ** 2 for row, t in held_out) / len(held_out) < 0.02


def test_deduplicated_lines(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.001"))
    expected = reference_line_dedup(
        read_sample_rows(data_dir, "documents", "doc_id", "text")
    )
    result = queries.deduplicated_lines(spark, data_dir).collect()
    assert_same_rows(result, [(*row, len(row[2])) for row in expected])
