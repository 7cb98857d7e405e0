"""Tests that bigram matching detects licenses regardless of their position or formatting."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from mintmart.llm import queries
from mintmart.llm.license_templates import LicenseTemplate, default_templates
from mintmart.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    row_multiset,
    documents,
    get_executed_plan,
    generate_text,
)


def full_license_text(name):
    return max(
        (text for template_name, text in default_templates() if template_name == name),
        key=len,
    )


def brute_force_licenses(words, templates, min_dice):
    """Match licenses against a full line and every sliding window, assuming no template opening occurs."""
    bigrams = list(pairwise(words))
    line_matches = []
    window_matches = []
    for name, template_text in templates:
        template_bigrams = list(pairwise(re.findall(r"\w+", template_text.lower())))
        length = min(len(template_bigrams), len(bigrams))
        windows = [
            (window_matches, start, start + length)
            for start in range(len(bigrams) - length + 1)
        ]
        for matches, start, end in [(line_matches, 0, len(bigrams)), *windows]:
            span_bigrams = set(bigrams[start:end])
            n_shared = len(span_bigrams.intersection(template_bigrams))
            if (
                dice := 2 * n_shared / (len(span_bigrams) + len(set(template_bigrams)))
            ) >= min_dice:
                matches.append((-dice, -n_shared, name, start, end))

    def suppresses(other, candidate):
        overlap = min(other[4], candidate[4]) - max(other[3], candidate[3])
        return other[:4] < candidate[:4] and 2 * overlap > candidate[4] - candidate[3]

    unsuppressed = [
        candidate
        for candidate in window_matches
        if not any(suppresses(other, candidate) for other in window_matches)
    ]
    best_by_license = {}
    for dice, n_shared, name, *_ in sorted(
        sorted(line_matches)[:1] + unsuppressed, key=lambda m: (m[1], m)
    ):
        best_by_license.setdefault(name, (name, -dice, -n_shared))
    return list(best_by_license.values())


def test_every_template_matches_its_own_license(spark):
    templates = default_templates()
    scan_df = scan_licenses(documents(spark, enumerate(text for _, text in templates)))
    actual = {row.doc_id: (row.license, row.dice) for row in scan_df.collect()}
    assert actual == {doc_id: (name, 1.0) for doc_id, (name, _) in enumerate(templates)}


def test_detection_tolerates_formatting_surrounding_text_and_small_edits(spark):
    # The copyright holder and the edits are fictional.
    comment = textwrap.fill(
        full_license_text("BSD-3-Clause"), 50, subsequent_indent=" * "
    )
    edited_text = (
        full_license_text("MIT")
        .replace("Permission is", "Leave is")
        .replace("AUTHORS", "WRITERS")
    )
    cases = [
        (
            f"/* Copyright (c) 2021 Example Ltd\n * {comment} */\n{generate_text(900, 1)}",
            ["BSD-3-Clause"],
        ),
        (edited_text, ["MIT"]),
        (f"{generate_text(120_000, 2)}\nRELEASED under the MIT licence!", ["MIT"]),
        ("© 2020 Example Ltd. All rights reserved.", ["All-Rights-Reserved"]),
        (
            f"Art is licensed under CC BY-NC 4.0 here\n{full_license_text('ISC')}",
            ["ISC", "CC-BY-NC-4.0"],
        ),
        ("This work is licensed under the terms that we agree on next week.", []),
        (generate_text(500, 3), []),
    ]
    results = scan_licenses(
        documents(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert {
        row.doc_id: [match.license for match in row.licenses] for row in results
    } == {doc_id: names for doc_id, (_, names) in enumerate(cases)}


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_size_filtering_has_no_false_negatives(spark, min_dice):
    rng = random.Random(5)

    def generate_words(count):
        return [f"w{rng.randrange(40)}" for _ in range(count)]

    bodies = {f"L{i:02}": generate_words(3 + i) for i in range(25)}
    texts = [
        body[rng.randrange(len(body) // 2) :] + generate_words(rng.randrange(len(body)))
        for body in bodies.values()
        for _ in range(12)
    ]
    # No text contains a template's first word, so each is scored as one passage plus its windows.
    templates = [
        LicenseTemplate(name, " ".join(["opening", *body]))
        for name, body in bodies.items()
    ]

    def find_best_match(text):
        matches = brute_force_licenses(text, templates, min_dice)
        return matches[0][:2] if matches else (None, None)

    scan_df = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), templates, min_dice
    )
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert any(dice == min_dice for _, _, dice in expected)
    assert row_multiset(scan_df.select("doc_id", "license", "dice")) == row_multiset(
        expected
    )


def test_detects_embedded_license_without_opening_words(spark):
    # The project name is fictional.
    headers = [
        template
        for template in default_templates()
        if re.match("This .* is free", template.text)
    ]
    header = dict(headers)["GPL-3.0"].replace("This program", "Foobar")
    text = f"{generate_text(50, 1)}\n\n{header}\n{generate_text(300, 2)}"
    expected = brute_force_licenses(re.findall(r"\w+", text.lower()), headers, 0.8)
    assert [name for name, _, _ in expected] == ["GPL-3.0"]
    assert scan_licenses(documents(spark, [(1, text)])).first().licenses == expected


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_anchored_window_search_matches_brute_force(spark, min_dice):
    rng = random.Random(7)

    def generate_words(count):
        return [f"w{rng.randrange(12)}" for _ in range(count)]

    def add_noise(body):
        fragments = [
            [word] if rng.random() < 0.93 else generate_words(rng.randrange(3))
            for word in body
        ]
        return sum(fragments, generate_words(rng.randrange(90)))

    bodies = [generate_words(3 + 4 * i) for i in range(8)]
    templates = [
        LicenseTemplate(f"L{n}", " ".join(["opening", *body]))
        for n, body in enumerate(bodies)
    ]
    texts = [
        sum(map(add_noise, rng.choices(bodies, k=1 + n % 6)), []) for n in range(40)
    ]
    rows = [*enumerate(texts), (5, texts[5])]
    docs = documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows])
    expected = [
        (doc_id, brute_force_licenses(text, templates, min_dice))
        for doc_id, text in rows
    ]
    assert sum(len(matches) for _, matches in expected) > 40
    scan_df = scan_licenses(docs, templates, min_dice)
    assert row_multiset(scan_df.select("doc_id", "licenses")) == row_multiset(expected)


def test_detects_notice_on_copyright_line(spark):
    # The copyright holders are fictional.
    cases = [
        ("Copyright (c) 2021 Example Ltd. Licensed under the MIT License.", ["MIT"]),
        ("© 2020 Example. This work is licensed under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        (
            "© 2020 Example. Released under the ISC License. All rights reserved.",
            ["ISC", "All-Rights-Reserved"],
        ),
        ("Copyright (c) 2021 Example Ltd.", []),
    ]
    results = scan_licenses(
        documents(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert {row.doc_id: [match[:2] for match in row.licenses] for row in results} == {
        doc_id: [(name, 1.0) for name in names]
        for doc_id, (_, names) in enumerate(cases)
    }


def test_detects_full_license_texts_without_headers(spark):
    terms, end_marker, _ = full_license_text("Apache-2.0").partition(
        "END OF TERMS AND CONDITIONS"
    )
    assert (
        end_marker
        and min(len(full_license_text("LGPL-3.0")), len(full_license_text("CC0-1.0")))
        > 5000
    )
    texts = [
        terms,
        f"{generate_text(2000, 1)}\n{full_license_text('LGPL-3.0')}",
        full_license_text("CC0-1.0"),
    ]
    scan_df = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "license"
    )
    assert row_multiset(scan_df) == row_multiset(
        enumerate(["Apache-2.0", "LGPL-3.0", "CC0-1.0"])
    )


def test_handles_edge_case_rows_and_breaks_ties_by_name(spark):
    templates = [
        LicenseTemplate(name, "this row is there twice") for name in ("B", "A")
    ]
    scan_df = scan_licenses(documents(spark, EDGE_CASE_DOCUMENTS), templates)
    assert row_multiset(scan_df.select("doc_id", "license")) == row_multiset(
        (doc_id, "A" if "twice" in (text or "") else None)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert scan_licenses(documents(spark, []), templates).collect() == []


def test_scans_sample_without_python_udfs_or_cross_joins(spark, sample, sample_rows):
    license_by_marker = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    scan_df = queries.license_scan(spark, sample)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(scan_df)
    )
    assert {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in scan_df.collect()
    } == {
        doc_id: {name for marker, name in license_by_marker.items() if marker in text}
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
