"""Test detection of common license notices and license inheritance from parent directories."""

import math
import re
import textwrap
from collections import Counter

import pytest

from strayhit.llm.license_templates import TEMPLATES
from strayhit.llm.licenses import UNRECOGNIZED_LICENSE, builtin_templates, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id LONG, path STRING, text STRING"
LICENSE_TEXTS = dict(reversed(TEMPLATES))


def run_license_scan(spark, files, **options):
    files_df = spark.createDataFrame(
        [(i, *file) for i, file in enumerate(files)], SCHEMA
    )
    return sorted(scan_licenses(files_df, **options).collect())


def format_as_comment(text):
    # The copyright holder is fictitious.
    lines = [
        "Copyright (c) 2019 Zyx Quorble. All rights reserved.",
        "",
        *textwrap.wrap(text, 72),
    ]
    return "".join(f" * {line}\n" for line in lines)


def test_detects_notices_anywhere_in_text(spark):
    cases = [
        (license_id, format_as_comment(text) + generate_text(200))
        for license_id, text in LICENSE_TEXTS.items()
    ]
    cases += [
        (
            "MIT",
            f"{generate_text(30_000)}\nThis project is released under the MIT license",
        ),
        ("GPL-2.0", "# Licensed under the GNU General Public License version 2"),
        (
            "LGPL-3.0",
            f"{generate_text(99)}\n// SPDX-License-Identifier: LGPL-3.0\n{generate_text(99)}",
        ),
        ("CC-BY-NC-4.0", "© 2021 Some One, licensed under CC BY-NC 4.0"),
        (None, "The pub lost its licence and had no rights to the garden."),
        (None, "Licensed under the Frobnitz License."),
        (None, generate_text(200)),
    ]
    results = run_license_scan(
        spark, [(f"{i}.txt", text) for i, (_, text) in enumerate(cases)]
    )
    assert [row.license for row in results] == [license_id for license_id, _ in cases]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [("A", "license to copy copy this"), ("B", "no license to sell")]
    notice = "license license to copy that"

    def vectorize(text):
        counts = Counter(re.findall(r"\w+", text))
        doc_freq = {
            term: sum(term in template.split() for _, template in templates)
            for term in counts
        }
        idf = {
            term: 1 + math.log(3 / ((n or 2 / 3) + 1)) for term, n in doc_freq.items()
        }
        weights = {term: (1 + math.log(n)) * idf[term] for term, n in counts.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * vectorize(templates[0][1]).get(term, 0)
        for term, w in vectorize(notice).items()
    )
    custom_templates = builtin_templates(spark, templates)
    (row,) = run_license_scan(
        spark, [("a", notice)], templates=custom_templates, min_similarity=0.1
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


@pytest.mark.usefixtures("any_size")
def test_files_inherit_from_nearest_license_file(spark):
    cases = {
        ("r/LICENSE", LICENSE_TEXTS["MIT"]): ("MIT", "license_file", "r/LICENSE"),
        ("r/a.py", "x"): ("MIT", "inherited", "r/LICENSE"),
        ("/r//deep/er/b.py", None): ("MIT", "inherited", "r/LICENSE"),
        ("r/license.py", "x"): ("MIT", "inherited", "r/LICENSE"),
        ("r/c.py", LICENSE_TEXTS["MPL-2.0"]): ("MPL-2.0", "header", "r/c.py"),
        ("r/lib/COPYING.txt", LICENSE_TEXTS["ISC"]): (
            "ISC",
            "license_file",
            "r/lib/COPYING.txt",
        ),
        ("r/lib/LICENSE-2", LICENSE_TEXTS["GPL-3.0"]): (
            "GPL-3.0",
            "license_file",
            "r/lib/LICENSE-2",
        ),
        ("r/lib/x/d.c", "x"): ("ISC", "inherited", "r/lib/COPYING.txt"),
        ("r/library/e.c", "x"): ("MIT", "inherited", "r/LICENSE"),
        ("r/own/Licence.md", "Ask me."): (
            UNRECOGNIZED_LICENSE,
            "license_file",
            "r/own/Licence.md",
        ),
        ("r/own/f.c", "x"): (UNRECOGNIZED_LICENSE, "inherited", "r/own/Licence.md"),
        ("r2/g.c", "x"): (None, None, None),
        ("h.c", "x"): (None, None, None),
    }
    actual = [
        (row.license, row.origin, row.declared_in)
        for row in run_license_scan(spark, cases)
    ]
    assert actual == list(cases.values())


def test_handles_edge_case_rows(spark):
    rows = [(1, "LICENSE", LICENSE_TEXTS["MIT"])] * 2 + [
        (None, "a/b", text) for text in EDGE_CASE_TEXTS
    ]
    rows += [(2, None, "x"), (3, "", "x"), (4, None, LICENSE_TEXTS["ISC"])]
    rows.append((5, "c", "rights\n" * 20_000))
    results = scan_licenses(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    ).collect()
    expected = {(1, "MIT"): 2, (None, "MIT"): len(EDGE_CASE_TEXTS)}
    expected |= dict.fromkeys([(2, None), (3, "MIT"), (4, "ISC"), (5, "MIT")], 1)
    assert Counter((row.doc_id, row.license) for row in results) == expected
    assert run_license_scan(spark, []) == []
