"""Test license detection and inheritance from the nearest directory. All files are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest

from coldcount.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    common_templates,
    read_templates,
)
from coldcount.llm.licenses import UNRECOGNISED, detect_licenses, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of

FULL_LICENSE_TEXTS = {name: text for name, text in reversed(common_templates())}
MIT = "Released under the MIT License."
APACHE = "SPDX-License-Identifier: Apache-2.0"


def files(spark, rows):
    schema = "doc_id long, repo string, path string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def make_license_header(name):
    comment = textwrap.indent(
        textwrap.fill(" ".join(FULL_LICENSE_TEXTS[name].split()), 70), " * "
    )
    return f"/* Copyright 2020 Someone\n * All rights reserved.\n *\n{comment}\n */\nint x = 0;"


def test_detects_headers_and_notices_at_any_position(spark):
    cases = [(make_license_header(name), name) for name in FULL_LICENSE_TEXTS]
    cases += [
        (f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            f"{prose(1)}\nThis project is licensed under the MIT license\n{prose(2)}",
            "MIT",
        ),
        ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nPreamble", "GPL-2.0"),
        (
            "Copyright (c) 2020 Acme Widgets Corporation. Licensed under the MIT license.",
            "MIT",
        ),
        ("(c) 2021 Acme Widgets Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("(c) 2021 Acme Widgets Ltd. All rights reserved. License: MIT", "MIT"),
        (
            "/*! widget v3.4 | (c) Acme | Released under the MIT license */ var q=7,z=8",
            "MIT",
        ),
        (f"{prose(3)}. Licensed under CC BY-SA 3.0. {prose(4)}", "CC-BY-SA-3.0"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
        ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
        ("The. " * 100_000 + "All rights reserved. " * 1000 + MIT, "MIT"),
        ("Ask them. This software is free. See the license. It is version 2.0.", None),
        ("This work is licensed under the Foo License.", None),
        ("She studied at MIT and has a driving license.", None),
        ("The of and to in the.", None),
    ]
    detected_df = detect_licenses(
        files(spark, [(n, "r", "a.c", c[0]) for n, c in enumerate(cases)])
    )
    assert_same_rows(
        rows_of(detected_df, "doc_id", "own_license"), enumerate(c[1] for c in cases)
    )


def test_similarity_matches_tf_idf_cosine(spark, tmp_path):
    templates = {"Free": "use it and share it freely", "Strict": "never use it"}
    for name, template in templates.items():
        (tmp_path / f"{name}.txt").write_text(template)

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {
            term: 1 + math.log(3 / (1 + doc_freq[term])) for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    text = "Use it, use it and gladly share it."
    cosine = sum(
        weight * vectorize(templates["Free"])[term]
        for term, weight in vectorize(text).items()
    )
    detected_df = detect_licenses(
        files(spark, [(1, "r", "a", text)]), read_templates(tmp_path), 0.1
    )
    assert rows_of(detected_df, "own_license", "similarity") == [
        ("Free", pytest.approx(cosine))
    ]


def test_inherits_license_from_nearest_licensed_directory(spark, tiny_broadcasts):
    cases = [
        ("r", "LICENSE", MIT, "MIT", None),
        ("r", "a.py", "", "MIT", "/"),
        ("r", "./src//deep/b.py", None, "MIT", "/"),
        ("r", "src/own.py", APACHE, "Apache-2.0", None),
        ("r", "src/license.py", "x = 1", "MIT", "/"),
        ("r", "vendor/COPYING.txt", "Ask us first.", UNRECOGNISED, None),
        ("r", "vendor/x/c.py", "", UNRECOGNISED, "/vendor"),
        ("r", "vendor2/d.py", "", "MIT", "/"),
        ("r", "vendor/dual/LICENSE-MIT", MIT, "MIT", None),
        ("r", "vendor/dual/LICENSE-APACHE", APACHE, "Apache-2.0", None),
        ("r", "/vendor/dual/e.py", "", "Apache-2.0 AND MIT", "/vendor/dual"),
        ("r", None, "", None, None),
        ("other", "a.py", "", None, None),
        (None, "LICENSE", MIT, "MIT", None),
        (None, "a.py", "", None, None),
    ]
    scanned_df = scan_licenses(
        files(spark, [(n, *row[:3]) for n, row in enumerate(cases)])
    )
    expected = [(n, *row[3:]) for n, row in enumerate(cases)]
    assert_same_rows(
        rows_of(scanned_df, "doc_id", "license", "inherited_from"), expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, "r", path, text)
        for doc_id, text in EDGE_CASE_ROWS
        for path in ("a/file", "a/LICENSE")
    ]
    scanned_df = scan_licenses(files(spark, rows))
    assert_same_rows(
        rows_of(scanned_df, "doc_id", "license"), [(r[0], UNRECOGNISED) for r in rows]
    )


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
