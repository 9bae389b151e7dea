"""Tests for license scanning. The files and the names in their notices are fictional."""

import re
from collections import Counter
from itertools import pairwise
from math import hypot, log
from textwrap import fill

import pytest

from hubwright.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from hubwright.llm.licenses import UNRECOGNISED, scan_licenses
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import generate_text

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


@pytest.fixture
def scan(frame, with_clashing_columns):
    def run_scan(files: dict, **options) -> dict:
        files_df = frame(
            FILES_SCHEMA,
            *((doc_id, *file) for doc_id, file in enumerate(files.items())),
        )
        result_df = scan_licenses(with_clashing_columns(files_df), **options)
        return {row.path: row for row in result_df.collect()}

    return run_scan


def test_detects_every_template_in_line_wrapped_header(scan):
    def build_source_file(template_text: str) -> str:
        header = fill(template_text, 78, initial_indent="# ", subsequent_indent="# ")
        return f"# Copyright 2031 Example Ltd. All rights reserved.\n#\n{header}\n{generate_text(1, 300)}"

    results = scan(
        {
            f"{n}.py": build_source_file(template_text)
            for n, (_, template_text) in enumerate(TEMPLATES)
        }
    )
    assert [results[f"{n}.py"].license for n in range(len(results))] == [
        name for name, _ in TEMPLATES
    ]


@pytest.mark.usefixtures("as_if_large")
def test_files_inherit_from_nearest_license_file(scan):
    mit_path = "a/LICENSE"
    bsd_path = "a/vendor/COPYING.txt"
    inline_notice_path = "a/src/late.md"
    cases = {
        mit_path: (LONGEST_TEMPLATES["MIT"].replace(": ", ":\n\n"), "MIT", mit_path),
        "a/src/deep/er/x.py": ("pass", "MIT", mit_path),
        "./a//y.py": (None, "MIT", mit_path),
        "a/src/license.py": ("check_license()", "MIT", mit_path),
        inline_notice_path: (
            f"{generate_text(2, 300_000)}\nLicensed under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            inline_notice_path,
        ),
        bsd_path: (LONGEST_TEMPLATES["BSD-3-Clause"], "BSD-3-Clause", bsd_path),
        "a/vendor/z.c": ("", "BSD-3-Clause", bsd_path),
        "a/closed/LICENSE.md": ("Ask us first.", UNRECOGNISED, "a/closed/LICENSE.md"),
        "a/closed/w.c": ("", UNRECOGNISED, "a/closed/LICENSE.md"),
        "ab/outside.txt": ("You need a driving license for that.", None, None),
        None: ("Released under the ISC License.", "ISC", None),
    }
    results = scan({path: text for path, (text, *_) in cases.items()})
    for path, (_, license_name, declared_in) in cases.items():
        inherited = path != declared_in if license_name else None
        row = results[path]
        assert (row.license, row.declared_in, row.inherited) == (
            license_name,
            declared_in,
            inherited,
        ), path


def test_similarity_matches_tf_idf_cosine(scan):
    def count_terms(text: str) -> Counter:
        words = re.findall("[a-z]+", text)
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(text: str) -> dict:
        idf = {
            term: 1 + log(2 / doc_freq[term] if doc_freq[term] else 2**0.5)
            for term in count_terms(text)
        }
        return {
            term: (1 + log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }

    templates = [("A", "license to use and to share"), ("B", "license to read")]
    doc_freq = Counter(
        term for _, template_text in templates for term in count_terms(template_text)
    )
    text = "a license to use and to keep"
    notice_vector = compute_tf_idf(text)
    template_vector = compute_tf_idf(templates[0][1])
    dot_product = sum(
        weight * template_vector.get(term, 0) for term, weight in notice_vector.items()
    )
    expected = (
        dot_product / hypot(*notice_vector.values()) / hypot(*template_vector.values())
    )
    result = scan({"f": text}, templates=templates, min_similarity=0.1)["f"]
    assert (result.license, result.similarity) == (
        "A",
        pytest.approx(expected, abs=1e-6),
    )


def test_handles_ties_duplicates_nulls_and_empty_input(frame):
    rows = [
        (1, "LICENSE-MIT", "MIT License"),
        (1, "LICENSE-MIT", "MIT License"),
        (2, "LICENSE-2", "MIT License"),
        (3, "x/y", None),
        (4, None, None),
        (5, "z", "All rights reserved."),
        (None, "x/LICENSE", "ISC License"),
    ]
    assert collect_sorted_tuples(
        scan_licenses(frame(FILES_SCHEMA, *rows)), "doc_id", "license", "declared_in"
    ) == [
        (1, "MIT", "LICENSE-MIT"),
        (2, "MIT", "LICENSE-2"),
        (3, "MIT", "LICENSE-2"),
        (4, None, None),
        (5, ALL_RIGHTS_RESERVED, "z"),
    ]
    assert scan_licenses(frame(FILES_SCHEMA)).isEmpty()
