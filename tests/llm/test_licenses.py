"""The copyright holders and projects in these notices are fictional test data."""

import random
import textwrap
from importlib import metadata
from pathlib import Path

import pyspark
import pytest

from quotemill.llm import queries
from quotemill.llm.license_catalogue import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    LicenseCatalogue,
    LicenseRule,
    build_standard_catalogue,
)
from quotemill.llm.licenses import MAX_GAP, scan_licenses
from tests.compare import assert_same_rows, physical_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)

LICENSE_CLAUSES = {
    name: variants[0] for name, variants in build_standard_catalogue().sentences.items()
}
GRANT, SOURCE, BINARY = (
    LICENSE_CLAUSES[f"bsd-{name}"] for name in ("grant", "source", "binary")
)
ENDORSEMENT_CLAUSE = LICENSE_CLAUSES["bsd-endorsement"].replace(
    "the copyright holder", "Example Works"
)


def format_as_comment(*paragraphs: str, mark: str = " * ") -> str:
    wrapper = textwrap.TextWrapper(60, initial_indent=mark, subsequent_indent=mark)
    return f"\n{mark}\n".join(map(wrapper.fill, paragraphs))


def collect_licenses(spark, texts: list[str], **options) -> list[tuple]:
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    return collect_rows(scanned_df.orderBy("doc_id").select("licenses", "category"))


def test_ordered_clauses_match_most_specific_license(spark):
    copyright_notice = "Copyright (c) 2020 Example Works. All rights reserved."
    two_clauses = [copyright_notice, f"{GRANT}:", f"1. {SOURCE}.", f"2. {BINARY}."]
    cases = {
        format_as_comment(*two_clauses): (["BSD-2-Clause"], "permissive"),
        format_as_comment(*two_clauses, f"3. {ENDORSEMENT_CLAUSE}.", mark="# "): (
            ["BSD-3-Clause"],
            "permissive",
        ),
        " ".join(two_clauses): (["BSD-2-Clause"], "permissive"),
        format_as_comment(
            f"{LICENSE_CLAUSES['mit-grant']}:",
            f"{LICENSE_CLAUSES['mit-condition']}.",
            mark="// ",
        ): (["MIT"], "permissive"),
        format_as_comment(LICENSE_CLAUSES["header-GPL-2.0-or-later"] + "."): (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        format_as_comment(LICENSE_CLAUSES["mpl-header"] + ". More words."): (
            ["MPL-2.0"],
            "weak-copyleft",
        ),
        f"{GRANT}. {BINARY}. {SOURCE}.": ([], "unknown"),
        f"{GRANT}. {SOURCE}. {'Other words. ' * 6}{BINARY}.": ([], "unknown"),
        "// SPDX-License-Identifier: LGPL-2.1+\nint x;": (
            ["LGPL-2.1-or-later"],
            "weak-copyleft",
        ),
        "no full stop\nTHIS PROJECT IS RELEASED UNDER THE TERMS OF THE GPLv3!": (
            ["GPL-3.0-only"],
            "copyleft",
        ),
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT Licence.": (
            ["MIT", "CC-BY-NC-4.0"],
            "restricted",
        ),
        "Some words. All rights reserved.": ([ALL_RIGHTS_RESERVED], "proprietary"),
        "This is not licensed under the MIT License. We like the Apache License.": (
            [],
            "none",
        ),
    }
    assert dict(zip(cases, collect_licenses(spark, list(cases)), strict=True)) == cases


def test_detects_full_texts_and_headers_without_one_line_notice(spark):
    zlib = [
        f"{n}. {LICENSE_CLAUSES[f'zlib-{name}']}."
        for n, name in enumerate(("origin", "altered", "notice"), 1)
    ]
    gpl = (
        " * This program is free software; you can redistribute it and/or modify it under the terms of the\n"
        " * GNU General Public License version 2 as\n * published by the Free Software Foundation.\n"
    )
    epl = (
        "# This program and the accompanying materials are made available under the terms of the\n"
        "# Eclipse Public License v. 2.0 which is available at\n# http://www.eclipse.org/legal/epl-2.0.\n"
    )
    cases = {
        format_as_comment(f"{LICENSE_CLAUSES['zlib-grant']}:", *zlib): (
            ["Zlib"],
            "permissive",
        ),
        format_as_comment(f"{LICENSE_CLAUSES['boost-grant']}:", "More words."): (
            ["BSL-1.0"],
            "permissive",
        ),
        gpl: (["GPL-2.0-only"], "copyleft"),
        gpl.replace("Public License", "Public\n * License"): (
            ["GPL-2.0-only"],
            "copyleft",
        ),
        " GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\nMore.": (
            ["LGPL-3.0-only"],
            "weak-copyleft",
        ),
        epl: (["EPL-2.0"], "weak-copyleft"),
        f"Eclipse Public License - v 2.0\n\n{LICENSE_CLAUSES['epl-preamble'].upper()}.": (
            ["EPL-2.0"],
            "weak-copyleft",
        ),
        format_as_comment(LICENSE_CLAUSES["acceptance-CC-BY-NC-SA-4.0"] + "."): (
            ["CC-BY-NC-SA-4.0"],
            "restricted",
        ),
        format_as_comment(
            "Attribution-NoDerivs 3.0 Unported", LICENSE_CLAUSES["cc-preamble"]
        ): (["CC-BY-ND-3.0"], "restricted"),
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nMore.": (
            ["CC0-1.0"],
            "public-domain",
        ),
        "Licensed under a Creative Commons\nAttribution-NonCommercial-ShareAlike 4.0 License.": (
            ["CC-BY-NC-SA-4.0"],
            "restricted",
        ),
    }
    assert dict(zip(cases, collect_licenses(spark, list(cases)), strict=True)) == cases


def test_detects_every_license_in_spdx_expression(spark):
    cases = {
        "MIT OR Apache-2.0": (["MIT", "Apache-2.0"], "permissive"),
        "GPL-2.0 WITH Linux-syscall-note": (["GPL-2.0-only"], "copyleft"),
        "((GPL-2.0+ WITH Linux-syscall-note) or BSD-3-Clause)": (
            ["BSD-3-Clause", "GPL-2.0-or-later"],
            "copyleft",
        ),
        "ISC AND (MPL-2.0 OR Apache-2.0 WITH LLVM-exception)": (
            ["ISC", "Apache-2.0", "MPL-2.0"],
            "weak-copyleft",
        ),
        "LicenseRef-Example AND LGPL-2.1-or-later": (
            ["LGPL-2.1-or-later"],
            "weak-copyleft",
        ),
        "GPL-3.0 or later": (["GPL-3.0-or-later"], "copyleft"),
        "MIT\nEITHER Zlib OR ISC": (["MIT"], "permissive"),
    }
    texts = [
        f" Zlib OR Zlib\n/* SPDX-License-Identifier: {expression} */\nint x;"
        for expression in cases
    ]
    assert dict(zip(cases, collect_licenses(spark, texts), strict=True)) == cases


def test_allows_trailing_text_and_classifies_unrecognised_terms_as_unknown(spark):
    cases = {
        "Licensed under the MIT License (see LICENSE).": (["MIT"], "permissive"),
        f"Released under the MIT License\n{make_prose(1, 30).capitalize()}, and so on.": (
            ["MIT"],
            "permissive",
        ),
        "Licensed under the GNU GPL, version 2, or later - see COPYING": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        "SPDX-License-Identifier: MIT AND SSPL-1.0": (["MIT"], "unknown"),
        "Licensed under the MIT License with the Commons Clause.": ([], "unknown"),
        "Published under the Example Works Source Licence.": ([], "unknown"),
        "All rights reserved. Permission is hereby granted to do as you please.": (
            [],
            "unknown",
        ),
        f"All rights reserved. {'Other words. ' * 20}Released under the MIT License.": (
            ["MIT"],
            "permissive",
        ),
        "Released under great pressure, the film was a success.": ([], "none"),
    }
    assert dict(zip(cases, collect_licenses(spark, list(cases)), strict=True)) == cases


def test_detects_licenses_of_installed_packages(spark):
    def read_license_file(package: str) -> str:
        license_paths = (
            path
            for path in metadata.files(package)
            if path.stem == "LICENSE" and "dist-info" in path.parts[0]
        )
        return min(license_paths, key=lambda path: len(path.parts)).read_text()

    texts = [
        Path(pyspark.__file__).read_text()[:800],
        *map(read_license_file, ("pyarrow", "numpy", "pandas", "pytest")),
    ]
    actual = collect_licenses(spark, texts)
    assert (actual[0], actual[-1]) == (
        (["Apache-2.0"], "permissive"),
        (["MIT"], "permissive"),
    )
    for (licenses, category), expected_license in zip(
        actual[1:], ("Apache-2.0", "BSD-3-Clause", "BSD-3-Clause")
    ):
        assert expected_license in licenses and category != "proprietary"


def test_detects_system_common_licenses(spark):
    spdx_ids = {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")
    } | {"Artistic": "Artistic-1.0-Perl"}
    spdx_ids |= {
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")}
    if not (
        paths := [
            path
            for name in spdx_ids
            if (path := Path("/usr/share/common-licenses", name)).exists()
        ]
    ):
        pytest.skip("this system has no folder of common licences")
    texts = [path.read_text().partition("APPENDIX")[0] for path in paths]
    for path, (licenses, category) in zip(
        paths, collect_licenses(spark, texts), strict=True
    ):
        assert (
            spdx_ids[path.name] in licenses
            and category == build_standard_catalogue().categories[spdx_ids[path.name]]
        ), path


def test_rule_evaluation_matches_reference_implementation(spark):
    catalogue = build_standard_catalogue()
    rng = random.Random(2)

    def reference_scan(sentence_ids: list[str | None]) -> tuple[list[str], str]:
        matches = [[pos, name] for pos, name in enumerate(sentence_ids) if name]
        licenses = []
        for rule in catalogue.rules:
            for start in range(len(matches)):
                end = start
                for step in rule.sentences.split():
                    within_max_gap = end < len(matches) and (
                        end == start
                        or matches[end][0] - matches[end - 1][0] <= MAX_GAP + 1
                    )
                    if within_max_gap and matches[end][1] == step.removesuffix("?"):
                        end += 1
                    elif not step.endswith("?"):
                        break
                else:
                    if not rule.alone or {*sentence_ids} <= {None, rule.sentences}:
                        licenses.append(rule.license)
                        matches[start:end] = [
                            [pos, "used"] for pos, _ in matches[start:end]
                        ]
        category_ranks = [
            CATEGORIES.index(catalogue.categories[name]) for name in licenses
        ]
        return [*dict.fromkeys(licenses)], (
            CATEGORIES[max(category_ranks)]
            if licenses
            else "unknown" if matches else "none"
        )

    def generate_sentence_ids() -> list[str | None]:
        steps = " ".join(
            rule.sentences
            for rule in rng.choices(catalogue.rules[:18], k=rng.randrange(4))
        )
        sampled_ids = [
            name for name in steps.replace("?", "").split() if rng.random() < 0.85
        ]
        return [
            sentence_id
            for name in sampled_ids
            for sentence_id in [None] * rng.choice([0, 0, 1, MAX_GAP, MAX_GAP + 1])
            + [name]
        ]

    documents = [generate_sentence_ids() for _ in range(300)]
    texts = [
        " ".join(
            f"{LICENSE_CLAUSES.get(name, 'Other words')}." for name in sentence_ids
        )
        for sentence_ids in documents
    ]
    assert collect_licenses(spark, texts) == [*map(reference_scan, documents)]


def test_every_catalogue_variant_maps_to_its_sentence_id(spark):
    cases = [
        (name, variant)
        for name, variants in build_standard_catalogue().sentences.items()
        for variant in variants
    ]
    scanned_df = scan_licenses(
        make_documents_df(
            spark, enumerate(f"Before. {variant}. After." for _, variant in cases)
        )
    )
    assert collect_rows(scanned_df.orderBy("doc_id").select("sentence_ids")) == [
        ([name],) for name, _ in cases
    ]


def test_supports_custom_catalogue(spark):
    sentences = {"share": ["You may share this"], "credit": ["Give us credit"]}
    catalogue = LicenseCatalogue(
        sentences, [LicenseRule("House", "share credit?")], {"House": "permissive"}
    )
    actual = collect_licenses(
        spark,
        ["You may share this. Give us credit.", "Give us credit."],
        catalogue=catalogue,
    )
    assert actual == [(["House"], "permissive"), ([], "unknown")]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (20, notice),
        (20, notice),
        (21, f"{make_prose(1, 100_000)}\n{notice}"),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).select("doc_id", "licenses")
    expected = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))] + [
        (doc_id, ["MIT"]) for doc_id in (None, 20, 21)
    ]
    assert_same_rows(scanned_df, expected)
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_scans_sample_corpus_without_python_udfs(corpus, sample_texts):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    scanned_df = queries.document_licenses(corpus.spark, corpus.folder)
    expected = {
        doc_id: {notices[line] for line in text.split("\n") if line in notices}
        for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: set(row.licenses) for row in scanned_df.collect()} == expected
    assert any(expected.values()) and not any(
        node in physical_plan(scanned_df) for node in ("Python", "Arrow")
    )
