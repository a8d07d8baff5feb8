"""Ledger-to-warehouse reconciliation and retry metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    nvl2,
    when,
    zeroifnull,
)

from coldcount.functions.dates import parse_strict_date
from coldcount.operators.attempts import get_valid_attempts
from coldcount.operators.lookups import join_lookup
from coldcount.operators.snapshots import load_order, build_snapshot_catalogue
from coldcount.operators.validation import BLOCKED, LOADED
from coldcount.scratch import checkpoint

_FILE_NAME_COLUMN = "archivo_original"


def _attempts_with_file_name(ledger: DataFrame) -> DataFrame:
    return get_valid_attempts(ledger.filter(col(_FILE_NAME_COLUMN) != ""))


def ledger_reconciliation(ledger: DataFrame, fact: DataFrame) -> DataFrame:
    """Check whether each date's stored snapshot comes from the latest file logged as loaded."""
    latest_file = max_by(
        _FILE_NAME_COLUMN, load_order(_FILE_NAME_COLUMN, first=["attempted_at"])
    )
    logged = (
        _attempts_with_file_name(ledger)
        .filter(col("estado") == LOADED)
        .groupBy(parse_strict_date(col("fecha_archivo")).alias("fecha_corte"))
        .agg(count("*").alias("loads"), latest_file.alias("ledger_file"))
        .filter(isnotnull("fecha_corte"))
    )
    stored = build_snapshot_catalogue(fact).select(
        "fecha_corte", col("source_file").alias("stored_file"), "fact_rows"
    )
    finding = (
        when(col("fact_rows") == 0, "NOT_STORED")
        .when(col("loads") == 0, "NOT_LOGGED")
        .when(col("ledger_file") == col("stored_file"), "MATCH")
        .otherwise("OTHER_FILE")
    )
    joined = logged.join(stored, "fecha_corte", "full").fillna(
        0, ["loads", "fact_rows"]
    )
    return joined.withColumn("finding", finding)


def retry_history(ledger: DataFrame) -> DataFrame:
    """Summarize each file's load attempts, including failures and time until its first success."""
    attempts = _attempts_with_file_name(ledger)
    attempted_at = col("attempted_at")
    first_attempt = col("first_attempt")
    first_success = col("first_success")
    file_stats = checkpoint(
        attempts.groupBy(_FILE_NAME_COLUMN).agg(
            count("*").alias("attempts"),
            count_if(col("estado") == BLOCKED).alias("blocked"),
            F.min(attempted_at).alias("first_attempt"),
            F.min(when(col("estado") == LOADED, attempted_at)).alias("first_success"),
        )
    )
    recovered = file_stats.filter(first_attempt < first_success).select(
        _FILE_NAME_COLUMN, first_success
    )
    failures = join_lookup(attempts, recovered, [_FILE_NAME_COLUMN]).filter(
        attempted_at < first_success
    )
    return file_stats.join(
        failures.groupBy(_FILE_NAME_COLUMN).count(), _FILE_NAME_COLUMN, "left"
    ).select(
        _FILE_NAME_COLUMN,
        "attempts",
        "blocked",
        first_attempt.cast("string"),
        first_success.cast("string"),
        nvl2(first_success, zeroifnull("count"), "attempts").alias(
            "failures_before_success"
        ),
        (first_success - first_attempt).cast("long").alias("seconds_to_success"),
    )
