import math
import re
from collections import Counter

import pytest

from paytally.llm.filters.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from paytally.llm.filters.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import collect_row_counts, generate_text

# The authors and projects in these notices are fictional.
GPL_HEADER = """/*
 * Copyright (C) 2011 Ada Example
 *
 * Frobnicator is free software; you can redistribute it and/or modify it under the terms of the
 * GNU General Public License as published by the Free Software Foundation; either version 2 of
 * the License, or (at your option) any later version.
 */
int main() { return 0; }
"""
BSD_FILE = f"Copyright 2020 Example Ltd.\nAll rights reserved.\n\n{dict(TEMPLATES)['BSD-3-Clause']}"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_detects_notices_at_any_position(tables):
    cases = {
        GPL_HEADER: "GPL-2.0",
        BSD_FILE: "BSD-3-Clause",
        f"{generate_text(1, 30_000)}\n{APACHE}": "Apache-2.0",
        "# SPDX-License-Identifier: MPL-2.0\nimport os": "MPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "(c) 2020 Ada Example. Released under the MIT licence.\nAll rights reserved.": "MIT",
        f"{generate_text(2, 50)}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the Frobnicator License.": None,
        "You need a licence to fish here, and permission from the owner.": None,
        "": None,
        None: None,
    }
    files_df = tables.files([(i, "r", f"{i}.c", text) for i, text in enumerate(cases)])
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == list(
        cases.values()
    )


def test_detects_notices_embedded_in_other_text(tables):
    cases = {
        f"{generate_text(i, 300 + i)} {' '.join(text.split())} {generate_text(-1, 2_000)}": license_id
        for i, (license_id, text) in enumerate(TEMPLATES)
    }
    minified = ";".join(
        f"var {name}=f({i})" for i, name in enumerate(generate_text(3, 400).split())
    )
    cases |= {
        f"{generate_text(4, 20)} {MIT}": "MIT",
        f"{MIT} {generate_text(5, 40)}": "MIT",
        f"{minified}/*{APACHE}*/{minified}": "Apache-2.0",
        f"{minified}{' '.join(GPL_HEADER.split())}{minified}": "GPL-2.0",
        f"{generate_text(6, 40)} Released under the MIT\nLicense. {generate_text(7, 40)}": "MIT",
        f"All rights reserved.\n\n{generate_text(8, 40)} {MIT}": "MIT",
        f"{generate_text(9, 40)} Released under the Frobnicator License. {generate_text(10, 40)}": None,
        f"{generate_text(11, 40)} You need a licence to fish here, and permission from the owner.": None,
    }
    files_df = tables.files([(i, "r", f"{i}.js", text) for i, text in enumerate(cases)])
    assert [row.license for row in sorted(scan_licenses(files_df).collect())] == list(
        cases.values()
    )


def test_files_inherit_from_nearest_license_file(tables):
    cases = [
        (("r", "LICENSE", MIT), ("MIT", "license_file", None)),
        (("r", "a/b/c/deep.py", "pass"), ("MIT", "inherited", "")),
        (("r", "a/license_check.py", "pass"), ("MIT", "inherited", "")),
        (("r", "lib/LICENSE-APACHE", APACHE), ("Apache-2.0", "license_file", None)),
        (("r", "lib/COPYING.txt", BSD_FILE), ("BSD-3-Clause", "license_file", None)),
        (
            ("r", "./lib//x/y.c", None),
            ("Apache-2.0 AND BSD-3-Clause", "inherited", "lib"),
        ),
        (("r", "lib/own.c", GPL_HEADER), ("GPL-2.0", "notice", None)),
        (("r", "library/z.c", ""), ("MIT", "inherited", "")),
        (("r", "library/z.c", ""), ("MIT", "inherited", "")),
        (
            ("r", "vendor/LICENSE.md", "Ask us first."),
            (UNRECOGNISED, "license_file", None),
        ),
        (("r", "vendor/v.c", "x"), (UNRECOGNISED, "inherited", "vendor")),
        (("r", None, "x"), ("MIT", "inherited", "")),
        (("other", "lib/x.c", "x"), (None, None, None)),
        ((None, "LICENSE", APACHE), ("Apache-2.0", "license_file", None)),
        ((None, "x.c", "x"), ("Apache-2.0", "inherited", "")),
    ]
    licenses_df = scan_licenses(tables.files([(None, *file) for file, _ in cases]))
    actual = collect_row_counts(
        licenses_df, "repository", "path", "license", "origin", "inherited_from"
    )
    assert actual == Counter((*file[:2], *expected) for file, expected in cases)


def test_cosine_similarity_matches_brute_force_and_ties_break_alphabetically(tables):
    templates = [
        ("B", "license to use use"),
        ("A", "license to use use"),
        ("C", "license to sell"),
    ]
    notice = "a license to use"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates)
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(4 / (1 + n)) if n else 1 for term, n in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(notice).get(t, 0)
        for t, weight in compute_tfidf(templates[0][1]).items()
    )
    (row,) = scan_licenses(
        tables.files([(1, "r", "x", notice)]), templates, 0.5
    ).collect()
    assert (row.license, row.cosine) == ("A", pytest.approx(cosine, abs=1e-6))
