"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from coldcount.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.llm.test_bpe import library_ids
from tests.support.compare import assert_same_rows, rows_of

QUESTION = prose("question", 20)
FOOTER = "all news from our own desk"
CLEAN_ROWS = [(n, f"{prose(n, 80)}\n{FOOTER}") for n in range(30)]
SHORT, COPY, REWRAPPED, LEAK = 100, 101, 102, 103
INJECTED_ROWS = [
    (SHORT, "too short"),
    (COPY, CLEAN_ROWS[1][1]),
    (
        REWRAPPED,
        "\n".join(
            " ".join(prose(2, 80).split()[start : start + 40]) for start in (0, 40)
        ),
    ),
    (LEAK, f"{prose(LEAK, 60)} {QUESTION}"),
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def corpus(spark, rows):
    return make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs, dropped_ids = (
        corpus(spark, [*CLEAN_ROWS, *INJECTED_ROWS, *EDGE_CASE_ROWS]),
        [],
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, folder), name)
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(
            {
                i
                for (i,) in set(rows_of(docs, "doc_id"))
                - set(rows_of(filtered_df, "doc_id"))
            }
        )
        docs = filtered_df
    assert dropped_ids == [{SHORT, *range(9000, 9007)}, {COPY}, {REWRAPPED}, {LEAK}]

    final_rows = rows_of(docs, "doc_id", "text", "n_chars")
    assert len(set(final_rows)) == len(final_rows) and all(
        len(text) == n_chars for _, text, n_chars in final_rows
    )
    assert [doc_id for doc_id, text, _ in final_rows if FOOTER in text] == [0]
    encoded_rows = rows_of(tokenize(spark, docs, folder), "doc_id", "token_ids")
    assert_same_rows(
        encoded_rows, [(doc_id, library_ids(text)) for doc_id, text, _ in final_rows]
    )


def test_batch_size_limit_applies_to_lazily_evaluated_result(spark, settings, folder):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    docs = spark.range(0, 200, 1, 1).selectExpr(
        "id AS doc_id", "repeat(' a', 10000) AS text"
    )
    encoded_df = corpus_pipeline.tokenize(spark, docs, folder)
    batch_sizes = [
        size
        for (size,) in encoded_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert max(batch_sizes) < 5_000_000 < sum(batch_sizes)


def test_handles_empty_corpus(spark, folder):
    corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
