"""Test BPE encoding and decoding against the `tokenizers` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldcount.llm import bpe
from coldcount.llm.texts import Texts
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, rows_of

TOKENIZER_PATH = bpe.tokenizer_file("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "re",
    "ll",
    " ",
    "\n",
    " ",
    "　",
    "a",
    "aaa",
    "0",
    "=",
    "<|endoftext|>",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(TOKENIZER_PATH)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        min_size=9,
    )
)
def test_encoding_matches_reference_tokenizer(vocabulary, texts):
    encoded = bpe._encode(Texts(pa.array(texts)), vocabulary)
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_round_trips_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "it's  <|endoftext|>'ll " + "=" * 333)]
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, rows), TOKENIZER_PATH, round_trip=True
    )
    expected = [(doc_id, library_ids(text), text or "", "key") for doc_id, text in rows]
    assert_same_rows(
        rows_of(encoded_df, "doc_id", "token_ids", "decoded", "key"), expected
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    id_lists = [None, [], library_ids("😀")[:1], [50256, 99_999, 64]]
    df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [None, -1]]], "token_ids array<int>"
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids or [], skip_special_tokens=False)
        for ids in id_lists
    ]
    assert [
        row.decoded for row in bpe.decode_documents(df, TOKENIZER_PATH).collect()
    ] == [*expected, ""]


def test_handles_empty_input(spark):
    assert (
        bpe.encode_documents(make_documents_df(spark, []), TOKENIZER_PATH).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(bpe.tokenizer_file("word_bpe_49k.json"))
