r"""Pre-tokenization for byte-level BPE: split texts into the pieces within which merges apply.

Boundaries are computed from character classes for a whole chunk at once, and match the usual regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from coldcount.llm import arrays
from coldcount.llm.texts import Texts

# End-of-text sentinel. This byte never appears in valid UTF-8.
TEXT_END = 0xFF
_SIGN, _LETTER, _DIGIT, _SPACE, _FIXED = range(5)
_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the `tokenizers` library's regex engine, since engines differ in their Unicode version.
    """
    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    negated_patterns = {_LETTER: r"\P{L}+", _DIGIT: r"\P{N}+", _SPACE: r"\S+"}
    filters = {
        kind: normalizers.Replace(Regex(pattern), "")
        for kind, pattern in negated_patterns.items()
    }
    # Process one Unicode plane at a time, since the library needs many times the input size in memory.
    for plane in np.arange(len(classes), dtype="<u4").reshape(-1, 1 << 16):
        characters = plane.tobytes().decode("utf-32-le", errors="ignore")
        for kind, class_filter in filters.items():
            classes[_code_points(class_filter.normalize_str(characters))] = kind
    return classes


class PieceSplitter:
    """Split texts into pieces. Every occurrence of an added token becomes its own piece."""

    def __init__(self, added_tokens: Iterable[str]):
        self._classes = _character_classes()
        longest_first = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def _classify(self, byte_values: np.ndarray) -> np.ndarray:
        classes = self._classes[byte_values]
        non_ascii = np.flatnonzero(byte_values >= 0x80)
        code_points = _code_points(byte_values[non_ascii].tobytes().decode())
        classes[non_ascii] = np.repeat(
            self._classes[code_points],
            2 + (code_points >= 0x800) + (code_points > 0xFFFF),
        )
        return classes

    def split(self, texts: Texts) -> pa.ListArray:
        """Return each text's pieces as bytes, followed by a `TEXT_END` piece."""
        byte_values = np.frombuffer(texts.data, np.uint8).copy()
        classes = self._classify(byte_values)
        text_ends = texts.bounds[1:] - 1
        byte_values[text_ends], classes[text_ends] = TEXT_END, _FIXED
        data = byte_values.tobytes()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_ends] = is_boundary[texts.bounds] = True
        for start, end in map(re.Match.span, self._added.finditer(data)):
            classes[start:end], is_boundary[start], is_boundary[end] = (
                _FIXED,
                True,
                True,
            )
        is_boundary[:-1] |= arrays.run_start_mask(classes)

        # Split off the last whitespace character before a word; a plain space attaches to the word.
        last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
        is_boundary[last_spaces[byte_values[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation := byte_values[last_spaces] >> 6 == 0b10).any():
            last_spaces[is_continuation] -= 1
        is_boundary[last_spaces] = True

        for start, end in map(re.Match.span, _CONTRACTION.finditer(data)):
            if is_boundary[start] and _FIXED not in classes[start:end]:
                is_boundary[start + 1], is_boundary[end] = False, True

        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        return arrays.to_list_array(
            pieces, np.diff(np.searchsorted(offsets, texts.bounds))
        )
