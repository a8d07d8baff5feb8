"""Dense feature and lexicon term extraction for the toxicity classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coldcount.llm import arrays
from coldcount.llm.texts import Texts, Words, byte_class

# Common English insults, which are matched even without labelled data.
SEED_INSULTS = (
    "asshole bastard bitch disgusting dumb fool idiot idiots imbecile jerk loser moron pathetic "
    "scum stupid worthless"
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u tu toi vous votre du dich dir dein euch usted ustedes"
)
# Minimum lift over the base rate for each lexicon tier. The strictest threshold comes first, and
# stems before words, because the trees pick the first of equally good features.
LIFT_THRESHOLDS = (0.8, 0.6, 0.4)
_STEM_BYTES = (4, 5, 6, 7)
_CONTEXT_WINDOW_WORDS = 4
_LIFT_SMOOTHING = 2

_DISGUISES, _DISGUISED = b"013457@$", b"oieastas"
_DEOBFUSCATION_TABLE = bytes.maketrans(_DISGUISES, _DISGUISED)
_WORD_CHARS = byte_class(
    lambda byte: byte.isalnum() or not byte.isascii() or byte in b"@$*"
)
_OBFUSCATION_CHARS = byte_class(lambda byte: byte in _DISGUISES + b"*")
_LETTERS = byte_class(bytes.isalpha)
_RATE_CHAR_CLASSES = {
    "capitals": byte_class(bytes.isupper),
    "exclamations": byte_class(lambda byte: byte in b"!?"),
    "symbols": byte_class(lambda byte: byte in b"#$%&*@^~"),
}
_WORD_KINDS = (
    "seed",
    *(
        f"{kind}_{threshold}"
        for kind in ("stem", "word")
        for threshold in LIFT_THRESHOLDS
    ),
    "second_person",
    "addressed",
    "obfuscated",
    "obfuscated_insult",
)
FEATURES = (
    "words",
    *(f"{kind}_{measure}" for kind in _WORD_KINDS for measure in ("count", "density")),
    *_RATE_CHAR_CLASSES,
)


def compute_lift(toxic_count, clean_count, base_rate: float):
    """Compute a term's lift over the base rate, normalized so that 1 means always toxic.

    Smoothing shrinks the toxic rate of rare terms. Counts may be arrays or columns.
    """
    return (toxic_count / (toxic_count + clean_count + _LIFT_SMOOTHING) - base_rate) / (
        1 - base_rate
    )


def normalize_words(texts: Texts) -> tuple[Words, np.ndarray]:
    """Return lowercased, deobfuscated words (`1d10t` becomes `idiot`) and an obfuscation mask."""
    lowercased = Texts(pc.utf8_lower(texts.strings))
    words = lowercased.words(_WORD_CHARS, lower=False)
    is_letter = lowercased.mask(_LETTERS)
    substitute_idx = np.flatnonzero(lowercased.mask(_OBFUSCATION_CHARS))
    before_letter_idx = substitute_idx[is_letter[substitute_idx + 1]]
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[np.searchsorted(words.ends, before_letter_idx, "right")] = True
    deobfuscated = words.data.translate(_DEOBFUSCATION_TABLE)
    return Words(deobfuscated, words.starts, words.ends, words.bounds), is_obfuscated


def hash_stems(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, return the indices and prefix hashes of the words that exceed it.

    Stems let the lexicon match inflections and compounds missing from the labelled documents.
    """
    stems = []
    for size in _STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[word_idx]
        stems.append((word_idx, ~arrays.span_hashes(words.data, starts, starts + size)))
    return stems


def _is_in_word_list(hashes: np.ndarray, word_list: str) -> np.ndarray:
    return np.isin(hashes, Texts(pa.array([word_list])).words().hashes())


def _is_within_window(is_target: np.ndarray, words: Words) -> np.ndarray:
    """Return a mask of the words within the context window of a target word in the same text."""
    target_idx = np.flatnonzero(is_target)
    starts = np.maximum(
        target_idx - _CONTEXT_WINDOW_WORDS, words.bounds[words.owners[target_idx]]
    )
    ends = np.minimum(
        target_idx + _CONTEXT_WINDOW_WORDS + 1,
        words.bounds[words.owners[target_idx] + 1],
    )
    in_window = np.zeros(len(words), bool)
    in_window[arrays.concat_ranges(starts, ends - starts)] = True
    return in_window


def extract_dense_features(
    texts: Texts,
    training_labels: np.ndarray,
    lexicon: arrays.SortedTable,
    base_rate: float,
) -> np.ndarray:
    """Return a matrix with one row of `FEATURES` per text.

    `training_labels` holds the label of each text used to fit the lexicon, and -1 for the others.
    A training text's own count is excluded (leave-one-out) to avoid target leakage.
    """
    words, is_obfuscated = normalize_words(texts)
    hashes = words.hashes()
    labels = training_labels[words.owners]

    def compute_term_lifts(word_idx: np.ndarray, terms: np.ndarray) -> np.ndarray:
        term_idx = lexicon.find(terms)
        lifts = np.zeros(len(words))
        word_idx = word_idx[term_idx >= 0]
        term_idx = term_idx[term_idx >= 0]
        toxic = lexicon.columns["toxic"][term_idx] - (labels[word_idx] == 1)
        lifts[word_idx] = compute_lift(
            toxic,
            lexicon.columns["clean"][term_idx] - (labels[word_idx] == 0),
            base_rate,
        )
        return lifts

    word_lifts = compute_term_lifts(np.arange(len(words)), hashes)
    stem_lifts = np.max(
        [word_lifts, *(compute_term_lifts(*stem) for stem in hash_stems(words))], axis=0
    )
    is_seed = _is_in_word_list(hashes, SEED_INSULTS)
    is_pronoun = _is_in_word_list(hashes, SECOND_PERSON)
    tier_masks = [
        is_seed | (lifts >= threshold)
        for lifts in (stem_lifts, word_lifts)
        for threshold in LIFT_THRESHOLDS
    ]
    is_insult = is_seed | (stem_lifts >= LIFT_THRESHOLDS[1])
    is_directed_insult = is_insult & _is_within_window(is_pronoun, words)

    columns = [words.counts]
    for mask in (
        is_seed,
        *tier_masks,
        is_pronoun,
        is_directed_insult,
        is_obfuscated,
        is_insult & is_obfuscated,
    ):
        count = np.bincount(words.owners[mask], minlength=len(texts))
        columns += [count, count / np.maximum(words.counts, 1)]
    columns += [
        texts.count(char_class) / np.diff(texts.bounds)
        for char_class in _RATE_CHAR_CLASSES.values()
    ]
    return np.column_stack(columns)
