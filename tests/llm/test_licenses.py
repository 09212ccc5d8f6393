"""Tests for TF-IDF cosine matching of notices and inheritance from the nearest license file, using synthetic files."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import PurePosixPath

import pytest

from tartan.frames import dataframe_from_rows
from tartan.llm import license_templates as wording
from tartan.llm import queries
from tartan.llm.licenses import scan_licenses
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, replace_random_words, generate_text

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
MIT_LICENSE_TEXT = f"Copyright (c) 2020 Some Author\n\n{wording.MIT_GRANT}\n\nThe software is provided as is."
BSD_LICENSE_TEMPLATE = f"Copyright Someone\nAll rights reserved.\n\n{wording.BSD_TWO_CLAUSES}\n\n{{}}\n\n{wording.BSD_DISCLAIMER}"


def make_file_with_header(notice: str) -> str:
    return (
        textwrap.indent(textwrap.fill(notice, 60), "# ")
        + "\n#\n"
        + generate_text(0, 300)
    )


def test_file_notices_take_precedence_and_other_files_inherit_nearest_license(spark):
    lgpl_notice = wording.GNU_NOTICE.format("GNU Lesser General Public License", 2.1)
    cases = [
        ("r", "LICENSE", MIT_LICENSE_TEXT, "MIT", "license_file", "LICENSE"),
        ("r", "./a//b/deep.py", generate_text(1, 50), "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/COPYING.txt",
            BSD_LICENSE_TEMPLATE.format(wording.BSD_THIRD_CLAUSE),
            "BSD-3-Clause",
            "license_file",
            None,
        ),
        ("r", "lib/x/y.c", None, "BSD-3-Clause", "inherited", "lib/COPYING.txt"),
        ("r", "library/y.c", "", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/own.py",
            make_file_with_header(wording.APACHE_NOTICE),
            "Apache-2.0",
            "header",
            None,
        ),
        (
            "r",
            "lib/lesser.py",
            make_file_with_header(lgpl_notice),
            "LGPL-2.1",
            "header",
            None,
        ),
        (
            "r",
            "end.txt",
            generate_text(2, 30_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        (
            "r",
            "tag.c",
            "// SPDX-License-Identifier: GPL-2.0\nint x;",
            "GPL-2.0",
            "header",
            None,
        ),
        (
            "r",
            "closed.c",
            "All rights reserved.\n" + generate_text(3, 40),
            wording.ALL_RIGHTS_RESERVED,
            "header",
            None,
        ),
        (
            "r",
            "license.py",
            "def check_license(user): return user.has_permission()",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "vendor/LICENSE",
            "Ask our lawyers first.",
            "NOASSERTION",
            "license_file",
            None,
        ),
        ("r", "vendor/z.c", "int z;", "NOASSERTION", "inherited", "vendor/LICENSE"),
        (
            "s",
            "lib/LICENSE-BSD",
            BSD_LICENSE_TEMPLATE.format(""),
            "BSD-2-Clause",
            "license_file",
            None,
        ),
        ("s", "lib/LICENSE-EMPTY", None, "NOASSERTION", "license_file", None),
        ("s", "lib/x/y.c", "int y;", "BSD-2-Clause", "inherited", "lib/LICENSE-BSD"),
        ("s", "top.c", "int t;", None, "none", None),
        (None, "LICENSE", MIT_LICENSE_TEXT, "MIT", "license_file", None),
        (None, "orphan.c", "int o;", None, "none", None),
        ("r", None, "int p;", None, "none", None),
        *[
            (
                "r",
                "lib/repeated.c",
                "int r;",
                "BSD-3-Clause",
                "inherited",
                "lib/COPYING.txt",
            )
        ]
        * 300,
        *(
            ("r", f"many/{i}/m.c", "", "MIT", "inherited", "LICENSE")
            for i in range(300)
        ),
    ]
    result_df = scan_licenses(
        documents(spark, [(None, *case[:3]) for case in cases], FILES_SCHEMA)
    )
    expected = [
        (
            None,
            repo,
            path,
            license_id,
            origin,
            license_path or (path if license_id else None),
        )
        for repo, path, _, license_id, origin, license_path in cases
    ]
    assert_rows_equal(result_df.drop("similarity"), expected)


def test_similarity_equals_tf_idf_cosine(spark):
    template_rows = [("A", "license a"), ("B", "license b"), (None, "")]
    templates_df = dataframe_from_rows(
        spark, "license string, text string", template_rows
    )
    [result] = scan_licenses(
        documents(spark, [(1, "r", "f", "License A a")], FILES_SCHEMA), templates_df
    ).collect()
    rare_term_idf = 1 + math.log(2)
    notice_vector = [1, rare_term_idf * (1 + math.log(2)), rare_term_idf, 1]
    template_vector = [1, rare_term_idf, rare_term_idf, 0]
    cosine = (
        math.sumprod(notice_vector, template_vector)
        / math.hypot(*notice_vector)
        / math.hypot(*template_vector)
    )
    assert (result.license, result.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_related_unknown_and_negated_licenses_are_not_misclassified(spark):
    # The notices use realistic project wording; none is copied from a template.
    body = "\n\n".join(
        f"{clause}. This License applies to {generate_text(clause, 40)}."
        for clause in range(3, 30)
    )
    appendix = wording.GNU_NOTICE.format("GNU Library General Public License", 2)
    cc_notice = "This work is licensed under a Creative Commons Attribution-NoDerivatives {} International License."
    cases = {
        "LICENSE": (MIT_LICENSE_TEXT, "MIT"),
        "a.c": ("/* SPDX-License-Identifier: BUSL-1.1 */", "BUSL-1.1"),
        "b.xml": (
            "<!-- SPDX-License-Identifier: (MIT AND EPL-2.0)-->",
            "(MIT AND EPL-2.0)",
        ),
        "c.py": (
            make_file_with_header(
                "Licensed under the Elastic License 2.0; you may not use this file."
            ),
            "NOASSERTION",
        ),
        "d.md": (cc_notice.format("4.0"), "CC-BY-ND-4.0"),
        "e.md": (cc_notice.format("3.0"), "NOASSERTION"),
        "f.c": ("// This file is not licensed under the MIT License", "NOASSERTION"),
        "g.go": (
            "// All rights reserved.\n// Use of this code is governed by a house license.",
            "NOASSERTION",
        ),
        "h.js": (
            "/*! Widget | (c) Some Author | Released under the MIT license */",
            "MIT",
        ),
        "i.c": (
            "// Distributed under the GNU General Public License version 2 only.",
            "GPL-2.0",
        ),
        "j.c": (
            make_file_with_header(
                wording.GNU_NOTICE.format("GNU General Public License", 1)
            ),
            "NOASSERTION",
        ),
        "k/LICENSE": (
            f"MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n{body}\n\nApache License, Version 2.0",
            "NOASSERTION",
        ),
        "l/COPYING": (
            f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, 1991\n\n{body}\n\n{appendix}",
            "NOASSERTION",
        ),
        "m/LICENSE-2.0.txt": (
            f"Apache License\nVersion 2.0, January 2004\n\n{body}\n\nMIT License",
            "Apache-2.0",
        ),
        "src/license_check.py": ("def check(license): pass", "MIT"),
        "src/main.py": ("pass", "MIT"),
        "tie/LICENSE-A": ("MIT License", "MIT"),
        "tie/LICENSE-B": ("ISC License", "ISC"),
        "tie/heir.c": ("", "MIT"),
    }
    result_df = scan_licenses(
        documents(
            spark,
            [(1, "r", path, text) for path, (text, _) in cases.items()],
            FILES_SCHEMA,
        )
    )
    assert dict(result_df.select("path", "license").collect()) == {
        path: license_id for path, (_, license_id) in cases.items()
    }


def test_templates_without_license_keywords_match_brute_force_cosine(spark):
    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_unit_vector(text: str) -> dict:
        doc_frequencies = {
            term: sum(term in count_terms(template) for _, template in template_rows)
            for term in count_terms(text)
        }
        idf = {
            term: math.log(len(template_rows) / n) + 1 if n else 1
            for term, n in doc_frequencies.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_rows = [
        (f"House-{seed}", f"{generate_text(0, 20)} {generate_text(seed, 30)}")
        for seed in range(1, 9)
    ]
    texts = [
        f"{replace_random_words(template, seed, 1)} {generate_text(50 + seed, 6)}"
        for seed, (_, template) in enumerate(template_rows)
    ]
    files = [
        (doc_id, "r", "f", re.sub(r"\d", "", text)) for doc_id, text in enumerate(texts)
    ]
    expected = []
    for doc_id, *_, text in files:
        file_vector = compute_unit_vector(text)
        cosines = [
            (
                sum(
                    file_vector.get(t, 0) * w
                    for t, w in compute_unit_vector(template).items()
                ),
                license_id,
            )
            for license_id, template in template_rows
        ]
        expected.append((doc_id, round(max(cosines)[0], 6), max(cosines)[1]))
    result_df = scan_licenses(
        documents(spark, files, FILES_SCHEMA),
        dataframe_from_rows(spark, "license string, text string", template_rows),
    )
    assert_rows_equal(result_df.select("doc_id", "similarity", "license"), expected)


def test_empty_table_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], FILES_SCHEMA)).collect() == []


def test_query_inheritance_matches_parent_directory_traversal(spark, tmp_path):
    rng = random.Random(0)
    license_texts = {
        "MIT": MIT_LICENSE_TEXT,
        "BSD-2-Clause": BSD_LICENSE_TEMPLATE.format(""),
        "NOASSERTION": "Ask first.",
    }
    locations = [
        (rng.choice("rst"), PurePosixPath(*rng.choices("abc", k=rng.randrange(5))))
        for _ in range(300)
    ]
    declared_licenses = {
        location: rng.choice(list(license_texts)) for location in locations[:20]
    }
    rows, expected = [], []
    for (repo, directory), license_id in declared_licenses.items():
        rows.append((None, repo, str(directory / "LICENSE"), license_texts[license_id]))
        expected.append((None, license_id, str(directory / "LICENSE")))
    for doc_id, (repo, directory) in enumerate(locations):
        rows.append(
            (doc_id, repo, str(directory / f"{doc_id}.c"), generate_text(doc_id, 20))
        )
        ancestor_licenses = [
            (declared_licenses[repo, ancestor], str(ancestor / "LICENSE"))
            for ancestor in (directory, *directory.parents)
            if (repo, ancestor) in declared_licenses
        ]
        expected.append((doc_id, *next(iter(ancestor_licenses), (None, None))))
    dataframe_from_rows(spark, FILES_SCHEMA, rows).write.parquet(
        f"{tmp_path}/files.parquet"
    )
    assert_rows_equal(
        queries.file_licenses(spark, str(tmp_path)).select(
            "doc_id", "license", "stated_in"
        ),
        expected,
    )
