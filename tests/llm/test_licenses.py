"""Tests for detecting, classifying and locating license notices embedded in synthetic text."""

from __future__ import annotations

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from ledgerlake.llm.jobs import detect_licenses, read_table
from ledgerlake.llm.license_notices import LicenseNotice, build_standard_notices
from ledgerlake.llm.licenses import (
    CUE_PATTERN,
    LicenseScanner,
    TokenizedText,
    scan_licenses,
)
from tests.compare import rows
from tests.llm.corpus import collect_by_id, generate_prose, make_texts_df

NOTICES = build_standard_notices()
MIT_GRANT = next(
    notice.wording for notice in NOTICES if notice.wording.startswith("Permission is")
)
BSD_GRANT = next(notice.wording for notice in NOTICES if "Neither" in notice.wording)


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(NOTICES, CUE_PATTERN, 0.25, 0.8)


def stated(notice):
    return f"Licensed under {notice.wording}" if notice.is_name else notice.wording


def embed_notice(notice, seed):
    comment = textwrap.indent(textwrap.fill(notice, 60, break_on_hyphens=False), " * ")
    return f"😀 {generate_prose(seed)}\n{comment}\n{generate_prose(-seed)}"


def test_distinguishes_each_notice_from_similar_notices(scanner):
    for seed, notice in enumerate(NOTICES):
        text = embed_notice(stated(notice).upper(), seed)
        (finding,) = scanner.scan(text)
        assert (finding.license, finding.terms, finding.similarity) == (
            notice.license,
            notice.terms,
            1,
        )
        assert (
            text[finding.start : finding.end].split()[0]
            == notice.wording.upper().split()[0]
        )


def test_compression_prefilter_prunes_unrelated_notices_without_false_negatives(
    scanner,
):
    exhaustive_scanner = LicenseScanner(NOTICES, CUE_PATTERN, float("-inf"), 0.8)
    for seed, notice in enumerate(NOTICES):
        words = stated(notice).split()
        words[len(words) // 2 :: 12] = ["changed"] * len(words[len(words) // 2 :: 12])
        text = embed_notice(f"{' '.join(words)} {stated(NOTICES[-seed])}", seed)
        assert scanner.scan(text) == exhaustive_scanner.scan(text)
    ranking = scanner.ranking("released under the mit license".split())
    assert NOTICES[ranking[0][1]].license == "MIT"
    assert [
        notice_index
        for _, notice_index in scanner.ranking("all rights reserved".split())
    ] == [0]


def test_reports_missing_and_added_words(scanner):
    (finding,) = scanner.scan(
        MIT_GRANT.replace("free of charge", "for a fee").replace("sell", "lend")
    )
    assert finding.missing_words == ["free", "of", "charge", "sell"]
    assert finding.added_words == ["for", "a", "fee", "lend"]


@pytest.mark.parametrize(
    "text",
    [
        "A driving license is needed, and all seats are reserved.",
        "Licensed under the Apache License, Version 1.1.",
        "This is not licensed under the MIT License.",
        "It is no longer licensed under the MIT License.",
        "It isn't licensed under the MIT License.",
        "The MIT License is short.",
        "Licensed under the Acme License.",
    ],
)
def test_ignores_mentions_unknown_versions_and_negations(scanner, text):
    assert scanner.scan(text) == []


@pytest.mark.parametrize(
    "text",
    [
        MIT_GRANT.replace("without restriction", "for non-commercial purposes only"),
        MIT_GRANT.replace("granted", "denied"),
        f"No {MIT_GRANT}",
        f"{MIT_GRANT}, except for military use.",
        "Licensed under the MIT License for teaching purposes.",
        "LICENSED UNDER THE MIT LICENSE\nWITH THE COMMONS CLAUSE.",
        "Earlier releases were licensed under the MIT License.",
        "SPDX-License-Identifier: MIT AND LicenseRef-Acme",
    ],
)
def test_modified_or_qualified_notice_has_unknown_terms(scanner, text):
    assert [(f.license, f.terms, f.modified) for f in scanner.scan(text)] == [
        ("MIT", "unknown", 1)
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "# SPDX-License-Identifier: (MIT AND GPL-3.0-or-later)\nimport os",
            "MIT GPL-3.0",
        ),
        (
            "Licensed under either the Apache License 2.0 or the MIT license.",
            "Apache-2.0 MIT",
        ),
        (
            "licensed under a Creative Commons Attribution-NoDerivs 4.0 License",
            "CC-BY-ND-4.0",
        ),
        (
            "Available under the Creative Commons Attribution-ShareAlike 4.0 License",
            "CC-BY-SA-4.0",
        ),
        ("Licensed under the terms of the MIT License; see COPYING.", "MIT"),
        (
            "Licensed under the GNU GPL v3. Released under the LGPLv2.1.",
            "GPL-3.0 LGPL-2.1",
        ),
        ("Licensed under CC BY-NC 3.0", "CC-BY-NC-3.0"),
        (
            BSD_GRANT.replace("the copyright holder", "Us").replace("Nei", "3. Nei"),
            "BSD-3-Clause",
        ),
    ],
)
def test_alternate_prefixes_lists_and_placeholders_are_not_modifications(
    scanner, text, expected
):
    assert [
        finding.license for finding in scanner.scan(text) if not finding.modified
    ] == expected.split()


def test_findings_match_brute_force_search_including_ties():
    notices = [
        *NOTICES,
        LicenseNotice("Twin", "restricted", "MIT License", is_name=True),
    ]
    scanner = LicenseScanner(notices, CUE_PATTERN, 0.25, 0.8)
    rng = random.Random(0)
    tokenized_notices = [TokenizedText(notice.wording).spelled for notice in notices]
    for seed in range(40):
        parts = [
            *map(stated, rng.sample(notices, 4) + notices[-1:]),
            rng.choice(notices).wording,
        ]
        text = ". ".join(rng.sample([*parts, generate_prose(seed, 20)], 7))
        tokens = TokenizedText(text)
        matches = []
        matched_positions = set()
        expected = []
        for notice_index, notice_tokens in enumerate(tokenized_notices):
            for start in range(len(tokens.spelled)):
                if tokens.spelled[start : start + len(notice_tokens)] == notice_tokens:
                    matches.append((-len(notice_tokens), notice_index, start))
        for neg_length, notice_index, start in sorted(matches):
            if matched_positions.isdisjoint(range(start, start - neg_length)):
                matched_positions.update(range(start, start - neg_length))
                if (
                    not notices[notice_index].is_name
                    or tokens.between(start - 1, start) == "under "
                ):
                    expected.append(
                        (tokens.starts[start], notices[notice_index].license)
                    )
        assert [
            (finding.start, finding.license) for finding in scanner.scan(text)
        ] == sorted(expected)


def test_finds_all_notices_in_very_long_text(scanner):
    text = (
        generate_prose(1, 50_000)
        + " Released under the MIT License. All rights reserved." * 3000
    )
    findings = scanner.scan(text)
    assert [finding.license for finding in findings] == [
        "MIT",
        "All-Rights-Reserved",
    ] * 3000


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    two_license_text = "Licenced under CC BY-NC 4.0.\nReleased under the MIT License."
    docs_df = make_texts_df(
        spark, [None, "", two_license_text, two_license_text]
    ).withColumn("findings", lit(1))
    assert rows(scan_licenses(docs_df), "doc_id", "licenses", "terms") == [
        (0, [], None),
        (1, [], None),
        (2, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (3, ["CC-BY-NC-4.0", "MIT"], "restricted"),
    ]
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_custom_notices_must_match_cue_pattern(spark):
    docs_df = make_texts_df(spark, ["For internal use only, please."])
    notices = [LicenseNotice("Internal", "proprietary", "For internal use only")]
    assert rows(scan_licenses(docs_df, notices, cues="internal"), "licenses") == [
        (["Internal"],)
    ]
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(docs_df, notices)


def test_sample_document_licenses_match_substring_search(spark, sample_source):
    license_phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    results = collect_by_id(detect_licenses(spark, sample_source("sf0.1")))
    for doc in read_table(spark, sample_source("sf0.1"), "documents").collect():
        assert results[doc.doc_id].licenses == [
            name for name in license_phrases if license_phrases[name] in doc.text
        ]
