"""Test license matching against reference TF-IDF, and inheritance against hand-written cases."""

import math
from collections import Counter
from textwrap import fill

import pytest

from stafflake.frames import create_small_df
from stafflake.llm import licenses
from stafflake.llm.license_templates import PROPRIETARY, TEMPLATES
from stafflake.schemas import LONG, TEXT, record
from tests.llm.support import uses_python_udf, text_of
from tests.support import row_multiset

FILES = record(doc_id=LONG, repository=TEXT, path=TEXT, text=TEXT)
MIT_TEXT = "Copyright (c) 2020 Nobody\n\n" + fill(TEMPLATES[0][1], 72)
GPL_HEADER = fill(
    next(text for name, text in TEMPLATES if name == "GPL-2.0"),
    60,
    initial_indent="# ",
    subsequent_indent="# ",
)
GPL_TITLE = "\n   GNU GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n"
PUBLIC_DOMAIN = (
    "This is free and unencumbered software released into the public domain."
)
APACHE = "Licensed under the Apache License, Version 2.0."


def test_files_declare_or_inherit_their_license(spark):
    long_text = f"{text_of(1, 200_000)}\nLicensed under CC BY-NC 4.0."
    clauses = " ".join(f"This licence says {text_of(seed, 30)}." for seed in range(40))
    cases = [
        ("a", "LICENSE", MIT_TEXT, "MIT", "license_file", "LICENSE"),
        ("a", "src/deep/x.py", None, "MIT", "inherited", "LICENSE"),
        ("a", "src/deep/x.py", None, "MIT", "inherited", "LICENSE"),
        ("a", "src/y.py", f"{GPL_HEADER}\nimport os", "GPL-2.0", "header", "src/y.py"),
        (
            "a",
            "license.py",
            "A driving licence expires in time.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a", "lib/COPYING.md", APACHE, "Apache-2.0", "license_file", "lib/COPYING.md"),
        ("a", "lib/LICENSE", APACHE, "Apache-2.0", "license_file", "lib/LICENSE"),
        ("a", "./lib//b/z.c", "", "Apache-2.0", "inherited", "lib/COPYING.md"),
        ("a", "library/z.c", "", "MIT", "inherited", "LICENSE"),
        (
            "a",
            "own/Licence.txt",
            "Ask me.",
            "NOASSERTION",
            "license_file",
            "own/Licence.txt",
        ),
        ("a", "own/z.c", "", "NOASSERTION", "inherited", "own/Licence.txt"),
        ("a", None, "no path", None, None, None),
        ("b", "src/x.py", "print()", None, None, None),
        (
            "b",
            "c",
            "// SPDX-License-Identifier: MPL-2.0\nint a, b, c;",
            "MPL-2.0",
            "header",
            "c",
        ),
        ("b", "d", "All rights reserved.", PROPRIETARY, "header", "d"),
        ("b", "e", f"All rights reserved.\n{APACHE}", "Apache-2.0", "header", "e"),
        ("b", "f", long_text, "CC-BY-NC-4.0", "header", "f"),
        ("c", "COPYING", GPL_TITLE + clauses, "GPL-3.0", "license_file", "COPYING"),
        (None, "UNLICENSE", PUBLIC_DOMAIN, "Unlicense", "license_file", "UNLICENSE"),
        *(
            (None, f"{n}/x", "", "Unlicense", "inherited", "UNLICENSE")
            for n in range(300)
        ),
    ]
    files_df = create_small_df(spark, [(None, *case[:3]) for case in cases], FILES)
    result_df = licenses.scan_licenses(
        files_df.selectExpr("*", "1 AS license", "2 AS directory")
    )
    assert not uses_python_udf(result_df)
    actual = row_multiset(
        result_df, "repository", "path", "license", "origin", "license_path"
    )
    assert actual == Counter(case[:2] + case[3:] for case in cases)


def detect_licenses(spark, texts, templates=None):
    files_df = create_small_df(
        spark, [(n, "a", f"{n}.txt", text) for n, text in enumerate(texts)], FILES
    )
    return [
        row.license
        for row in sorted(licenses.scan_licenses(files_df, templates).collect())
    ]


def test_detects_notice_regardless_of_surrounding_text(spark):
    notices = {
        "Released under the MIT License.": "MIT",
        APACHE: "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": PROPRIETARY,
        "This work is licensed under the\nterms that we agreed on yesterday.": None,
    }
    prefix, suffix = text_of(1, 80), text_of(2, 80)
    layouts = [
        f"{prefix}\n{{}}",
        f"{prefix}\n{{}} {suffix}",
        f"{{}} Ask for permission before {suffix}.",
    ]
    texts = [layout.format(notice) for layout in layouts for notice in notices]
    assert detect_licenses(spark, texts) == [*notices.values()] * len(layouts)


def test_wrapped_sentence_takes_precedence_over_single_line_match(spark):
    wrapped = (
        "It is licensed under the GNU Lesser\nGeneral Public License, version 3.\n"
    )
    assert detect_licenses(spark, [wrapped]) == ["LGPL-3.0"]


def test_detects_every_template_as_a_header(spark):
    unlabelled = (
        "CC-BY-NC-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    )
    cases = [*TEMPLATES, unlabelled]
    texts = [f"{notice}\n\n{text_of(1, 80)}." for _, notice in cases]
    mentions = [
        "Version 2.0",
        "The MIT campus.",
        "Apache Spark",
        "In the source code.",
        "3.",
    ]
    detected = detect_licenses(spark, texts + mentions)
    assert sum(
        name == license_id for name, (license_id, _) in zip(detected, cases)
    ) == len(cases)
    assert detected[len(cases) :] == [None] * len(mentions)


def test_custom_templates_match_without_license_keywords(spark, tmp_path):
    # Both licenses are made up for the test.
    custom_templates = {
        "Tea": "Do as you like with this. If we meet, buy me a tea.",
        "Frei": "Für alle frei.",
    }
    for name, text in custom_templates.items():
        (tmp_path / f"{name}.txt").write_text(text, encoding="utf-8")
    texts = [
        f"{text_of(1, 80)}\n{notice}\n{text_of(2, 80)}"
        for notice in custom_templates.values()
    ]
    assert detect_licenses(
        spark, texts, licenses.read_templates(spark, str(tmp_path))
    ) == [*custom_templates]


def test_template_similarities_match_tf_idf_cosine_similarity(spark, tmp_path):
    templates = {"X": "use it freely use it", "Y": "use it never", "Z": "keep out"}
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text):
        words = text.split()
        return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])

    def vectorize(text):
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(
                    4
                    / (
                        1
                        + sum(
                            term in count_terms(template)
                            for template in templates.values()
                        )
                    )
                )
            )
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query = "you may use it freely freely"
    passages_df = create_small_df(spark, [(1, query)], record(key=LONG, text=TEXT))
    templates_df = licenses.read_templates(spark, str(tmp_path))
    result_df = licenses.template_similarities(passages_df, ["key"], templates_df).drop(
        "key"
    )
    expected = {
        name: sum(
            vectorize(query).get(term, 0) * value
            for term, value in vectorize(templates[name]).items()
        )
        for name in "XY"
    }
    assert dict(result_df.collect()) == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(create_small_df(spark, [], FILES)).collect() == []


def test_oversized_templates_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MOST_TEMPLATE_CHARS", 10)
    with pytest.raises(ValueError, match="characters"):
        licenses.scan_licenses(create_small_df(spark, [], FILES))
