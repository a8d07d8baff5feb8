"""Helpers for building small test corpora. All text defined here is synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
)
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row size count text_hash fingerprint doc spot numbers model kept score label features "
    "n_words range shard slot place token_ids held_out host paths found sums read directory"
).split()
_SYLLABLES = "ka lo mi ne su ra ti vo ñé ßu".split()
_WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_WORDS) + 1)]


def prose(seed, num_words=60):
    return " ".join(Random(seed).choices(_WORDS, _ZIPF_WEIGHTS, k=num_words))


def replace_random_words(text, seed, num_replacements=1):
    """Return `text` with randomly chosen words replaced by new ones."""
    rng, words = Random(seed), text.split(" ")
    for i in range(num_replacements):
        words[rng.randrange(len(words))] = f"new{seed}x{i}"
    return " ".join(words)


LONG_TEXT = "\n".join(prose(f"long {line}", 3000) for line in range(40))
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c\n"),
    (9003, "One"),
    (9004, "TWO Words"),
    (9005, "ÀÉ no break \x1c \x00 İ 😀 漢字\r\n\nlast line\n"),
    (9006, "x" * 5000),
    (9007, LONG_TEXT),
    (9008, prose("repeated row")),
    (9008, prose("repeated row")),
    (9009, prose("one text under an id")),
    (9009, prose("another text under it")),
    (None, prose("no id")),
    (None, prose("no id either")),
    (None, None),
    (-(2**63), prose("least id")),
    (2**63 - 1, prose("greatest id")),
]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from `(doc_id, text[, lang])` rows, adding columns to test name conflicts."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3, "doc_id")
    )


def read_sample_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words_of(text):
    """Split `text` on ASCII whitespace into byte strings, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()
