"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Each task processes its partition in bounded chunks, storing a chunk's distinct pre-tokenized pieces
as one linked list of symbols. An index maps the rank of each mergeable pair to its positions.
Merges are applied in ascending rank order, vectorized over all positions, and only the pairs
adjacent to a merge are reindexed. No shuffle is required.
"""

import heapq
import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from coldcount.llm import arrays
from coldcount.llm.pieces import TEXT_END, PieceSplitter
from coldcount.llm.texts import Texts, map_texts, share

_CHUNK_BYTES = 1 << 22
_SEPARATOR = -1


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes are stored as is, others from U+0100 up."""
    substitutes = map(chr, itertools.count(256))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return {
        chr(byte) if is_visible[byte] else next(substitutes): byte
        for byte in range(256)
    }


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in spec["added_tokens"] for flag in token_flags)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


class Vocabulary:
    """Byte-level BPE tokens and merges, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        byte_map = _unicode_to_bytes()
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
        ]
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_id.get(id_, -1) > rank
            for rank, m in enumerate(merges)
            for id_ in m[:2]
        ):
            raise ValueError("A merge uses a token that a later merge makes.")
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        self.byte_ids = np.array([ids[char] for char in byte_map], np.int32)
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.splitter = PieceSplitter(self.added)
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self._ranks = arrays.SortedTable(keys, {"rank": np.arange(1, len(keys) + 1)})

        decoder = {
            ids[t]: bytes(map(byte_map.get, t)) for t in ids.keys() - self.added.keys()
        }
        decoder |= {id_: token.encode() for token, id_ in self.added.items()}
        self.spellings = pa.array(
            [decoder.get(id_, b"") for id_ in range(max(decoder) + 2)]
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or -1 if it has no merge."""
        return self._ranks.get("rank", left.astype(np.int64) << 32 | right) - 1


class _PairIndex:
    """A linked list of symbols, with separators between pieces and an index of mergeable pairs."""

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary):
        self._symbols = symbols
        self._vocabulary = vocabulary
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._add(np.flatnonzero(symbols != _SEPARATOR))

    def _add(self, positions: np.ndarray) -> None:
        symbols = self._symbols
        ranks = self._vocabulary.ranks(
            symbols[positions], symbols[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(arrays.run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])

    def _occurrences(self, rank: int, left: int, right: int) -> np.ndarray:
        """Pop the pair's valid positions, resolving overlaps such as `aaa` from left to right."""
        starts = np.sort(np.concatenate(self._positions.pop(rank)))
        is_valid = (self._symbols[starts] == left) & (
            self._symbols[self._next[starts]] == right
        )
        starts = starts[is_valid & arrays.run_start_mask(starts)]
        if left == right and len(starts):
            indices = np.arange(len(starts))
            is_run_start = np.concatenate(
                [[True], self._next[starts[:-1]] != starts[1:]]
            )
            starts = starts[
                (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
            ]
        return starts

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with separators in the vacated positions."""
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = self._vocabulary.merges[rank].tolist()
            pos = self._occurrences(rank, left, right)
            if len(pos):
                right_pos = self._next[pos]
                prev_pos = self._previous[pos]
                next_pos = self._next[right_pos]
                self._symbols[pos], self._symbols[right_pos] = merged, _SEPARATOR
                self._next[pos], self._previous[next_pos] = next_pos, pos
                self._add(
                    np.concatenate(
                        [prev_pos[self._symbols[prev_pos] != _SEPARATOR], pos]
                    )
                )
        return self._symbols


def _encode(texts: Texts, vocabulary: Vocabulary) -> pa.ListArray:
    pieces = vocabulary.splitter.split(texts)
    dict_encoded = pieces.values.dictionary_encode()
    distinct = dict_encoded.dictionary
    offsets = arrays.group_offsets(pc.binary_length(distinct).to_numpy() + 1)
    buffer = pc.binary_join_element_wise(distinct, b"", bytes([TEXT_END])).buffers()[2]
    byte_values = np.frombuffer(buffer, np.uint8, offsets[-1])
    symbols = np.where(
        byte_values == TEXT_END, _SEPARATOR, vocabulary.byte_ids[byte_values]
    )
    added = pa.array(list(vocabulary.added), pa.binary())
    for index, id_ in zip(
        pc.index_in(added, distinct).to_pylist(), vocabulary.added.values()
    ):
        if index is not None:
            symbols[offsets[index] : offsets[index + 1]] = _SEPARATOR
            symbols[offsets[index]] = id_

    symbols = _PairIndex(symbols, vocabulary).merge_all()
    indices = np.flatnonzero(symbols != _SEPARATOR)
    by_piece = arrays.to_list_array(
        symbols[indices], np.diff(np.searchsorted(indices, offsets))
    )
    token_ids = by_piece.take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        token_ids.offsets.take(pieces.offsets), token_ids.values
    )


def _decode(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    unknown_id = len(vocabulary.spellings) - 1
    ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
    tokens = vocabulary.spellings.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    counts = token_ids.value_lengths().fill_null(0).to_numpy()
    joined = pc.binary_join(arrays.to_list_array(tokens, counts), b"")
    return pa.array(
        [data.as_py().decode(errors="replace") for data in joined], pa.string()
    )


def encode_documents(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode `text` into `token_ids` as the `tokenizers` library does, without adding tokens.

    A special token that appears literally in the text is encoded as that token. Null or empty text
    produces no ids. With `round_trip`, the ids are also decoded into `decoded` in the same pass.
    Every row is kept and encoded independently, regardless of its id. Existing columns with the
    output names are replaced.
    """
    shared_vocab = share(docs.sparkSession, Vocabulary(tokenizer_path))

    def encode(texts: Texts) -> dict:
        ids = _encode(texts, shared_vocab.value)
        return {
            "token_ids": ids,
            "decoded": _decode(ids, shared_vocab.value) if round_trip else None,
        }

    dtypes = {"token_ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})
    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    encoded = map_texts(encode, schema, "text", chunk_bytes=_CHUNK_BYTES)
    return docs.withColumns({name: encoded[name] for name in dtypes})


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, including special tokens, adding or replacing the `decoded` column.

    A null list produces an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    shared_vocab = share(encoded.sparkSession, Vocabulary(tokenizer_path))

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode(token_ids, shared_vocab.value)

    return encoded.withColumn("decoded", decode("token_ids"))
