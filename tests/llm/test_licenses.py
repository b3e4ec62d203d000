"""Tests for the license scan on synthetic documents, and for its pruning against brute-force template matching."""

import random
import textwrap
from itertools import pairwise

import pytest

from quayside.llm import license_templates as wording
from quayside.llm.license_templates import Template, build_standard_templates
from quayside.llm.licenses import scan_licenses
from tests.llm.corpus import documents, build_edge_case_rows, generate_text
from tests.support import assert_same_rows


def test_each_template_matches_only_its_own_license(spark):
    templates = build_standard_templates()
    scanned_df = scan_licenses(
        documents(spark, enumerate(text for _, text in templates))
    )
    assert_same_rows(
        scanned_df,
        [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in enumerate(templates)],
    )


def test_detects_embedded_licenses_regardless_of_formatting(spark):
    filler = generate_text(random.Random(13), 20_000)
    header = textwrap.indent(
        f"Copyright (c) 2020 Nobody\n\n{wording.APACHE_HEADER}", " * ", lambda _: True
    )
    cases = {
        f"{filler}\nLICENSED UNDER THE MIT LICENCE\n{filler}": ["MIT"],
        f"{filler}. Licensed under CC BY-NC 4.0. {filler}": ["CC-BY-NC-4.0"],
        f"/*\n{header}\n */\n{filler}": ["Apache-2.0"],
        f"{filler}\n\n{wording.MIT.replace('AUTHORS OR COPYRIGHT HOLDERS', 'X CONSORTIUM')}": [
            "MIT"
        ],
        "Copyright 2001 Me, all rights reserved\nSPDX-License-Identifier: ISC": [
            "ISC",
            wording.ALL_RIGHTS_RESERVED,
        ],
        "The pub is licensed, and all tables are reserved under the rights of the MIT alumni.": [],
    }
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    assert_same_rows(scanned_df.select("doc_id", "licenses"), enumerate(cases.values()))


def test_detects_full_licenses_in_text_without_blank_lines(spark):
    filler, cases = " ".join(generate_text(random.Random(15), 600).split()), []
    for name, text in build_standard_templates():
        if "\n" in text:
            single_line = " ".join(text.split())
            cases += [
                (f"{filler}\n{lines}\n{filler}", name)
                for lines in (single_line, text.replace("\n\n", "\n"))
            ]
            cases.append((f"{filler}. {single_line} {filler}", name))
    scanned_df = scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(
        scanned_df,
        [(doc_id, name, 1.0, [name]) for doc_id, (_, name) in enumerate(cases)],
    )


@pytest.mark.parametrize("min_dice", [0.4, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(14)
    words = ["a", "bb", "cc", "ddd", "eeee", "fffff", "gggggg"]
    templates = [
        Template(f"t{n:02}", " ".join(rng.choices(words, k=rng.randrange(2, 14))))
        for n in range(25)
    ]
    texts = [
        " ".join(
            word
            for word in text.split() + rng.choices(words, k=rng.randrange(4))
            if rng.random() < 0.9
        )
        for _, text in templates * 20
    ]

    def find_best_match(text):
        bigrams = set(pairwise(text.split()))
        candidates = [
            (set(pairwise(template_text.split())), name)
            for name, template_text in templates
        ]
        neg_dice, _, name = min(
            (-2 * len(bigrams & other) / (len(bigrams) + len(other)), -len(other), n)
            for other, n in candidates
        )
        return (name, -neg_dice) if -neg_dice >= min_dice else (None, None)

    scanned_df = scan_licenses(documents(spark, enumerate(texts)), templates, min_dice)
    assert_same_rows(
        scanned_df.drop("licenses"),
        [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize("templates", [None, []])
def test_edge_case_rows_have_no_license(spark, templates):
    scanned_df = scan_licenses(documents(spark, build_edge_case_rows()), templates)
    assert_same_rows(
        scanned_df, [(doc_id, None, None, []) for doc_id, _ in build_edge_case_rows()]
    )
    assert scan_licenses(documents(spark, []), templates).collect() == []
