"""Subword segmentation lattice, with forward-backward sums computed in log space."""

from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from coldcount.llm import arrays
from coldcount.llm.texts import Texts

_RANK_OFFSET = 10


class Pieces(NamedTuple):
    """Distinct pieces and their natural-log probabilities. A space marks the start of a word."""

    spellings: list[bytes]
    log_probs: np.ndarray


def read_pieces(model_path: str) -> Pieces:
    """Load the pieces and scores of a SentencePiece model, adding any missing single bytes.

    A unigram model's scores are already log probabilities. A BPE model's scores are integers that
    only rank its pieces, so the ranks are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_scores = {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_token_checks)
    }
    min_score = min(piece_scores.values())
    piece_scores = {bytes([byte]): min_score for byte in range(256)} | piece_scores
    scores = np.array(list(piece_scores.values()))
    if (scores == scores.round()).all():
        scores = -np.log(np.searchsorted(np.sort(-scores), -scores) + _RANK_OFFSET)
    return Pieces(list(piece_scores), scores - np.logaddexp.reduce(scores))


def build_piece_trie(pieces: Pieces) -> arrays.SortedTable:
    """Build a trie as a transition table keyed by `node * 256 + byte`.

    Each entry has the next `node` and the 1-based index of the `piece` ending there (0 if none).
    """
    transitions: dict[int, int] = {}
    terminals: dict[int, int] = {}
    for piece_id, piece_bytes in enumerate(pieces.spellings):
        if b"\n" not in piece_bytes:
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminals[node] = piece_id + 1
    nodes = list(transitions.values())
    columns = {
        "node": np.array(nodes),
        "piece": np.array([terminals.get(node, 0) for node in nodes]),
    }
    return arrays.SortedTable(np.array(list(transitions)), columns)


class Lattice:
    """All segmentations of a batch of words. Nodes are byte offsets and arcs are pieces."""

    def __init__(self, words: Texts, trie: arrays.SortedTable):
        byte_values = np.frombuffer(words.data, np.uint8)
        self._firsts = words.bounds[:-1]
        self._lasts = words.bounds[1:] - 1
        self._words = arrays.group_indices(np.diff(words.bounds))
        starts = np.arange(len(byte_values))
        nodes = np.zeros(len(byte_values), np.int64)
        arcs = []
        while len(starts):
            trie_rows = trie.find(nodes << 8 | byte_values[starts + len(arcs)])
            starts = starts[trie_rows >= 0]
            trie_rows = trie_rows[trie_rows >= 0]
            nodes = trie.columns["node"][trie_rows]
            piece_ids = trie.columns["piece"][trie_rows] - 1
            match_starts = starts[piece_ids >= 0]
            arcs.append(
                (match_starts, match_starts + len(arcs) + 1, piece_ids[piece_ids >= 0])
            )
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*arcs))

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Log-sum the path weights to each node from its word's origin, vectorized across words."""
        distances = np.abs(targets - origins[self._words[targets]])
        order = np.argsort(distances << 32 | targets)
        sources = sources[order]
        targets = targets[order]
        weights = log_probs[self._pieces[order]]
        is_new_target = arrays.run_start_mask(targets)
        log_sums = np.zeros((len(self._words), *log_probs.shape[1:]))
        bounds = [
            *np.flatnonzero(arrays.run_start_mask(distances[order])).tolist(),
            len(order),
        ]
        for step in map(slice, bounds, bounds[1:]):
            group_starts = is_new_target[step].nonzero()[0]
            path_scores = log_sums[sources[step]] + weights[step]
            log_sums[targets[step][group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_sums

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability over all segmentations, per column of `log_probs`."""
        return self._sweep(self._firsts, self._starts, self._ends, log_probs)[
            self._lasts
        ]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its probability."""
        forward = self._sweep(self._firsts, self._starts, self._ends, log_probs)
        backward = self._sweep(self._lasts, self._ends, self._starts, log_probs)
        word_indices = self._words[self._starts]
        arc_log_probs = (
            forward[self._starts] + log_probs[self._pieces] + backward[self._ends]
        )
        posteriors = np.exp(arc_log_probs - forward[self._lasts][word_indices])
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(log_probs)
        )
