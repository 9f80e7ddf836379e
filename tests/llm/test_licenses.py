"""Tests for patience alignment and license notice detection."""

import re
from itertools import combinations, pairwise, permutations
from random import Random

from smeltery.llm.license_templates import TEMPLATES
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.patience import align, longest_increasing
from smeltery.llm.queries import license_notices, read_table
from tests.llm.corpus import documents, generate_text
from tests.support import bag


def scan_notices(spark, texts) -> list[list]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    return [row.notices for row in sorted(scanned_df.collect())]


def get_license_text(license_id: str) -> str:
    return max(
        (template.text for template in TEMPLATES if template.license == license_id),
        key=len,
    )


def test_longest_increasing_subsequence_matches_brute_force():
    for order in permutations(range(6)):
        increasing = [
            c for n in range(7) for c in combinations(order, n) if list(c) == sorted(c)
        ]
        actual = tuple(value for _, value in longest_increasing(list(enumerate(order))))
        assert actual in increasing and len(actual) == len(increasing[-1])


def test_alignment_pairs_equal_words_in_order():
    rng = Random(1)
    for _ in range(500):
        text, template = (
            rng.choices("abcdefg", k=rng.randint(0, 15)) for _ in range(2)
        )
        pairs = align(text, template)
        assert all(text[a] == template[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
        assert align(text, text) == [(n, n) for n in range(len(text))]


def test_aligns_repeated_word_when_unique_between_anchors():
    assert align("xtxAytyB", "tAtB") == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license(spark):
    results = scan_notices(
        spark,
        [
            f"{generate_text(1, 200)}\n{template.text}\n{generate_text(2, 200)}"
            for template in TEMPLATES
        ],
    )
    assert [[(n.license, n.coverage) for n in notices] for notices in results] == [
        [(template.license, 1.0)] for template in TEMPLATES
    ]


def test_edited_repeated_and_absent_notices(spark):
    mit = "Released under the MIT License"
    # The notices are intentionally modified.
    [grant] = (template.text for template in TEMPLATES if "sublicense" in template.text)
    edited = grant.replace("Software", "Work")
    texts = [
        edited.replace("free of charge", "gladly and free of any charge"),
        f"É {mit}. {mit}. All rights reserved.",
        "LICENCED UNDER THE TERMS OF THE GNU GENERAL PUBLIC LICENCE, v3.0",
        f"{generate_text(3, 200_000)} {mit}",
        "Released under the BSD License, mit Apache 2 helicopters. All seats reserved.",
        " ".join(reversed(mit.split())),
    ]
    results = scan_notices(spark, texts)
    assert [[notice.license for notice in notices] for notices in results] == [
        ["MIT"],
        ["MIT", "MIT", "LicenseRef-All-Rights-Reserved"],
        ["GPL-3.0"],
        ["MIT"],
        [],
        [],
    ]
    assert 0.9 < results[0][0].coverage < 1
    assert texts[1][results[1][1].start : results[1][1].end] == mit


def test_notice_match_extends_across_inserted_words(spark):
    # The notices are synthetic test data.
    open_access = "distributed under the terms of the Creative Commons Attribution 4.0 International License"
    texts = [
        open_access,
        "Licensed under the terms of the CC BY-NC 4.0",
        "Licensed under the terms and conditions of the MIT License",
        f"{open_access}. {open_access}.",
        f" {'and so on ' * 12}".join("Released under the ISC License".split()),
    ]
    assert [
        [(n.license, n.coverage) for n in notices]
        for notices in scan_notices(spark, texts)
    ] == [
        [("CC-BY-4.0", 1.0)],
        [("CC-BY-NC-4.0", 1.0)],
        [("MIT", 1.0)],
        [("CC-BY-4.0", 1.0)] * 2,
        [("ISC", 1.0)],
    ]


def test_scattered_words_do_not_override_real_notices(spark):
    # The notices are synthetic test data.
    texts = [
        "Licensed under CC BY 4.0. That is not the same as CC BY-NC 4.0.",
        "Released under the MIT License. We weighed the Apache License, Version 2.0.",
        "Licensed material. All rights reserved. The code is under the MIT License.",
        f"All {generate_text(4, 500)} rights {generate_text(5, 500)} reserved",
    ]
    assert [
        [notice.license for notice in notices] for notices in scan_notices(spark, texts)
    ] == [
        ["CC-BY-4.0"],
        ["MIT"],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        [],
    ]


def test_full_license_match_tolerates_any_single_word_change(spark):
    # The notices are intentionally modified.
    mit = get_license_text("MIT")
    cases = [
        ("MIT", mit.replace("sublicense", word))
        for word in ("sub license", "sub-license")
    ]
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        words = get_license_text(license_id).split()
        for n in range(len(words)):
            cases.append((license_id, " ".join([*words[:n], "x", *words[n + 1 :]])))
    results = scan_notices(spark, [text for _, text in cases])
    assert [[n.license for n in notices] for notices in results] == [
        [name] for name, _ in cases
    ]


def test_full_license_is_detected_down_to_minimum_coverage(spark):
    # The notices are intentionally modified by replacing more and more of their rarest words.
    words = re.findall(r"\w+", get_license_text("MIT").lower())
    rare_words = [word for word in words if words.count(word) == 1]
    max_missing = len(words) // 5
    texts = [
        " ".join("x" if w in rare_words[:n] else w for w in words)
        for n in (max_missing, max_missing + 1)
    ]
    assert [
        [(n.license, n.coverage) for n in notices]
        for notices in scan_notices(spark, texts)
    ] == [
        [("MIT", (len(words) - max_missing) / len(words))],
        [],
    ]


def test_edge_case_documents(spark):
    scanned = scan_licenses(
        documents(spark, [(1, None), (1, None), (None, "")])
    ).collect()
    assert bag((row.doc_id, *row.notices) for row in scanned) == bag(
        [(1,), (1,), (None,)]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_sample_data_notices_match_literal_search(spark, sample_data):
    phrases = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    data_dir = str(sample_data / "sf0.01")
    assert dict(
        license_notices(spark, data_dir).select("doc_id", "licenses").collect()
    ) == {
        row.doc_id: ",".join(
            name for name, phrase in phrases.items() if phrase in row.text
        )
        for row in read_table(spark, data_dir, "documents").collect()
    }
