"""Check that streaming results do not depend on arrival order, batch boundaries or restarts."""

from datetime import datetime
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coldcount.schemas import LONG, schema
from coldcount.sources import parquet
from coldcount.sources.tables import INPUT_SCHEMAS, read_input, stream_input
from coldcount.streaming.deltas import DeltaTable
from coldcount.streaming.job import UpsertTable
from coldcount.streaming.ledger_monitor import LedgerMonitor
from coldcount.streaming.stock import LotRegister, StockTotals
from coldcount.streaming.verdicts import StreamingFileValidator
from coldcount.streaming.workbook_load import WorkbookLoad
from tests.support.compare import assert_matches_sql, connect, rows_of
from tests.support.odd_tables import make_edge_case_tables
from tests.support.rows import (
    MARCH_11,
    MARCH_12,
    make_arrow_table,
    make_fact_df,
    make_df,
    make_pallet,
    make_raw_row,
    list_data_files,
)
from tests.support.workbooks import make_workbook


@pytest.fixture(autouse=True)
def without_success_files(settings):
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})


def inject_failure_before_commit(job):
    """Make the job fail after writing a batch but before Spark commits it to the checkpoint."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.write_batch = write_then_fail
    return job


def ingest_with_restarts(spark, data_dir, table_name, batches, job_factory):
    """Write each batch as an input file and restart the job. The second fails and is replayed."""
    landing_dir = Path(data_dir, f"{table_name}.parquet")
    landing_dir.mkdir()
    for i, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[table_name], rows),
            landing_dir / f"{i}.parquet",
        )
        stream_df = stream_input(spark, str(data_dir), table_name)
        if i == 1:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                inject_failure_before_commit(job_factory()).catch_up(stream_df)
        result_df = job_factory().catch_up(stream_df)
    return result_df


@pytest.mark.parametrize(
    "job, table, known, expected",
    [
        (
            StreamingFileValidator,
            "report_rows",
            ["report_files"],
            "stream_file_outcomes",
        ),
        (StockTotals, "fact_history", [], "stream_stock_totals"),
        (LotRegister, "fact_history", [], "stream_current_lots"),
        (LedgerMonitor, "load_ledger", [], "stream_ledger_monitor"),
    ],
)
def test_matches_sql_after_out_of_order_batches_and_replay(
    spark, odd_dir, tmp_path, job, table, known, expected
):
    rows = make_edge_case_tables()[table]
    Random(1).shuffle(rows)
    static_dfs = [read_input(spark, odd_dir, name) for name in known]
    batches = [rows[:5], rows[5::2], rows[6::2]]
    job_factory = partial(job, spark, f"{tmp_path}/job", *static_dfs)
    result_df = ingest_with_restarts(spark, tmp_path, table, batches, job_factory)
    assert_matches_sql(result_df, connect(odd_dir), expected)
    assert not any(tmp_path.rglob("_SUCCESS"))
    assert (tmp_path / "job" / "progress" / "state").exists() == (
        job is StreamingFileValidator
    )


@pytest.mark.parametrize("job", [StockTotals, LotRegister])
def test_small_batch_writes_incrementally_without_rewriting_lots(spark, tmp_path, job):
    stream = job(spark, str(tmp_path))
    stream.write_batch(
        stream.prepare(
            make_fact_df(spark, [make_pallet(lote=f"{n}") for n in range(99)])
        ),
        0,
    )
    files_before = list_data_files(tmp_path)
    stream.write_batch(
        stream.prepare(
            make_fact_df(spark, [make_pallet(lote="7"), make_pallet(lote="new")])
        ),
        1,
    )
    changed_files = files_before ^ list_data_files(tmp_path)
    assert all("totals" in file.parts for file in changed_files & files_before)
    assert (
        sum(pq.read_metadata(file).num_rows for file in changed_files - files_before)
        <= 3
    )


def test_deltas_are_compacted_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr("coldcount.streaming.deltas._FAN_IN", 2)
    deltas = DeltaTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    for batch_id in range(6):
        changes_df = make_df(spark, COUNTS_SCHEMA, [{"key": 0, "n": 2**batch_id}])
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr("coldcount.sources.filesystem.touch", raise_interrupted)
            deltas.add(changes_df, batch_id)
        assert sum(n for _, n in rows_of(deltas.read())) == 2**batch_id - 1
        for _ in range(2):
            deltas.add(changes_df, batch_id)
    assert rows_of(deltas.before(6)) == [(0, 15), (0, 48)]


def test_only_newer_accepted_workbook_replaces_snapshot(spark, capacity, tmp_path):
    def make_inbox_entry(name, hour, **overrides):
        modified_at = datetime(2026, 3, 20, hour)
        return {
            "file_path": name,
            "modified_at": modified_at,
            "content": make_workbook([make_raw_row(**overrides)]),
        }

    def make_job():
        return WorkbookLoad(spark, f"{tmp_path}/job", capacity)

    batches = [
        [
            make_inbox_entry("b.xlsx", 10, company="Replaced"),
            make_inbox_entry("y.xlsx", 10, updated="2026-03-12"),
        ],
        [
            make_inbox_entry("a.xlsx", 11),
            make_inbox_entry("z.xlsx", 9, updated="2026-03-12"),
        ],
        [
            make_inbox_entry("rejected.xlsx", 23, qty="-1"),
            make_inbox_entry("~$a.xlsx", 23),
        ],
    ]
    fact_df = ingest_with_restarts(
        spark, tmp_path, "inbox_workbooks", batches, make_job
    )
    snapshot_sources = rows_of(fact_df, "fecha_corte", "source_file")
    assert snapshot_sources == [(MARCH_11, "a.xlsx"), (MARCH_12, "y.xlsx")]
    outputs = make_job().outputs
    assert rows_of(outputs.warehouse.read_table("dim_cliente"), "cliente") == [
        ("Acme",)
    ]
    logged_files = [
        name for (name,) in rows_of(outputs.ledger.read(), "archivo_original")
    ]
    assert logged_files == ["a.xlsx", "b.xlsx", "rejected.xlsx", "y.xlsx", "z.xlsx"]
    assert ("OK: superseded by y.xlsx",) in rows_of(
        outputs.ledger.read(), "observacion"
    )


COUNTS_SCHEMA = schema(key=LONG, n=LONG)


@pytest.fixture
def table(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path / "table"), COUNTS_SCHEMA, ["key"], col("key") % 2
    )
    upsert_table.initialise(
        make_df(spark, COUNTS_SCHEMA, [{"key": key, "n": 1} for key in range(3)])
    )
    return upsert_table


def test_upsert_rewrites_only_affected_buckets(spark, table):
    files_before = list_data_files(Path(table.path, "bucket=1"))
    table.upsert(
        make_df(spark, COUNTS_SCHEMA, [{"key": 2, "n": 9}, {"key": 4, "n": 9}]),
        batch_id=0,
    )
    assert rows_of(table.read()) == [(0, 1), (1, 1), (2, 9), (4, 9)]
    assert list_data_files(Path(table.path, "bucket=1")) == files_before


def test_replay_restores_bucket_lost_during_partition_swap(spark, table, monkeypatch):
    def delete_bucket_then_fail(*_):
        for file in list_data_files(Path(table.path, "bucket=0")):
            file.unlink()
        raise InterruptedError

    changes_df = make_df(spark, COUNTS_SCHEMA, [{"key": 2, "n": 9}])
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(parquet, "replace_partitions", delete_bucket_then_fail)
        table.upsert(changes_df, batch_id=0)
    table.upsert(changes_df, batch_id=0)
    assert rows_of(table.read()) == [(0, 1), (1, 1), (2, 9)]
