"""Test duplicate document detection. All text is synthetic."""

from collections import Counter
from pathlib import Path

from coldcount.llm.copies import find_duplicates, mark_duplicates
from coldcount.llm.toxicity import fit_toxicity
from coldcount.scratch import get_scratch_root
from tests.llm.corpus import make_documents_df, replace_random_words, prose

# Each pair has a Jaccard similarity of about 0.5 over five-word shingles.
SHARED_BOILERPLATE_ROWS = [
    (n, f"{prose('boilerplate', 100)} {prose(n, 50)}") for n in range(40)
]


def make_word_sequence(prefix, num_words):
    return " ".join(f"{prefix}{n}" for n in range(num_words))


def test_marks_only_exact_and_verified_near_duplicates(spark, tiny_broadcasts):
    groups = {
        "sharing": [text for _, text in SHARED_BOILERPLATE_ROWS] * 2,
        "edited": [replace_random_words(prose("edited", 300), n) for n in range(10)],
        "80 of 100": [make_word_sequence("a", 84), make_word_sequence("a", 104)],
        "79 of 100": [make_word_sequence("b", 83), make_word_sequence("b", 104)],
        "short": ["one two", "one two", "two one"],
    }
    labeled_texts = [(text, name) for name, texts in groups.items() for text in texts]
    marked_df, _ = mark_duplicates(
        make_documents_df(spark, [(n, *row) for n, row in enumerate(labeled_texts)])
    )
    rows = marked_df.collect()
    unique_counts = Counter(row.lang for row in rows if not row.copy)
    assert unique_counts == {
        "sharing": 40,
        "edited": 1,
        "80 of 100": 1,
        "79 of 100": 2,
        "short": 2,
    }
    assert len(rows) == len(labeled_texts)
    assert len({row.family for row in rows if row.lang == "edited"}) == 1


def test_deletes_shingle_scratch_files_after_comparison(spark):
    docs = make_documents_df(
        spark, [(n, replace_random_words(prose("edited", 300), n)) for n in range(5)]
    )
    duplicates_df = find_duplicates(docs)
    assert not list(Path(get_scratch_root(spark)).glob("shingle-sets-*"))
    assert duplicates_df.count() == 4


def test_training_keeps_all_documents_with_shared_boilerplate(spark):
    labels_df = spark.createDataFrame(
        [(n, 1) for n, _ in SHARED_BOILERPLATE_ROWS], "doc_id long, toxic int"
    )
    assert (
        fit_toxicity(
            make_documents_df(spark, SHARED_BOILERPLATE_ROWS), labels_df
        ).lexicon.base_rate
        == 40 / 41
    )
