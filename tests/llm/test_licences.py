"""Test licence detection on known licence texts and against a brute-force search of all passages."""

import random
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteloom.llm.licences.scan import TemplateMatcher, find_licences, scan_licences
from quoteloom.llm.licences.templates import built_in_templates
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.words import plain_words, word_spans
from tests.llm.corpus import column, make_documents, prose

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
VARIANTS = {
    "covered by THE MIT\n * LICENCE": "MIT",
    "under the GNU General Public License (version 2)": "GPL-2.0",
    "under the GNU Lesser General Public License v2.1": "LGPL-2.1",
    "under the GNU General Public License": "GPL",
    "a Creative Commons Attribution–ShareAlike 3.0 licence": "CC-BY-SA-3.0",
    "// SPDX-License-Identifier: MIT": "MIT",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
    "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Released under GPLv3.": "GPL-3.0",
    "Terms: MIT License": "MIT",
    "Terms: Mozilla Public License 2.0": "MPL-2.0",
}


def get_licence_text(licence: str) -> str:
    return max(
        (text for name, text in built_in_templates() if name == licence), key=len
    )


@given(st.text() | st.text("aİß _-—語。\xa0\x1c\n"))
def test_every_word_has_a_span(text):
    text = text.encode(errors="replace").decode()
    assert len(word_spans(text)) == len(plain_words(text))


def test_detects_notices_embedded_in_text(spark):
    cases = NOTICES | VARIANTS
    texts = [
        f"{prose(200, seed)} {notice} {prose(50, -seed)}"
        for seed, notice in enumerate(cases)
    ]
    actual = column(
        find_licences(
            make_documents(
                spark, [*texts, prose(5000, 99), "She studied under the MIT dean."]
            )
        ),
        "licence_matches",
    )
    assert [[match.licence for match in matches] for matches in actual] == [
        [name] for name in cases.values()
    ] + [[], []]


@pytest.mark.parametrize(
    "licence",
    ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "AGPL-3.0"],
)
def test_edited_full_licence_in_comment_matches_once(licence):
    licence_text = (
        get_licence_text(licence)
        .replace("COPYRIGHT HOLDER", "EXAMPLE COMPANY")
        .replace("\n", "\n# ")
        .strip("\n# .")
    )
    prefix = f"é🙂 {prose(100, 1)}\n# "
    [(name, start, end, dice)] = TemplateMatcher(built_in_templates(), 0.85)(
        f"{prefix}{licence_text}.\nimport os"
    )
    assert (name, start, end) == (licence, len(prefix), len(prefix) + len(licence_text))
    assert dice > 0.9


@pytest.mark.parametrize("seed", range(40))
def test_pruning_causes_no_false_negatives(seed):
    rng = random.Random(seed)
    template = rng.choices("abcdefghijkl", k=16)
    edited_template = [word if rng.random() < 0.9 else "x" for word in template]
    words = [
        *rng.choices("abcdefghijkl", k=15),
        *edited_template,
        *rng.choices("abcdefghijkl", k=15),
    ]
    template_bigrams = set(pairwise(template))
    bigram_sets = (
        set(pairwise(words[start:end]))
        for start in range(len(words))
        for end in range(start, len(words) + 1)
    )
    max_dice = max(
        2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
        for bigrams in bigram_sets
    )
    matches = TemplateMatcher([("own", " ".join(template))], 0.8)(" ".join(words))
    assert bool(matches) == (max_dice >= 0.8)
    assert all(0.8 <= dice <= max_dice for *_, dice in matches)


def test_breaks_ties_by_name_and_ignores_empty_templates():
    matcher = TemplateMatcher(
        [("b", "free for all"), ("a", "free for all"), ("c", ""), ("d", None)], 0.85
    )
    assert matcher("Free for all! Really: free for all") == [
        ("a", 0, 12, 1.0),
        ("a", 22, 34, 1.0),
    ]


def test_detects_notices_in_sample_corpus(spark, sample_dir):
    texts = column(read_corpus_table(spark, sample_dir, "documents"), "text")
    rows = sorted(scan_licences(spark, sample_dir).collect())
    for text, row in zip(texts, rows, strict=True):
        assert {name for notice, name in NOTICES.items() if notice in text} <= set(
            row.licences.split(",")
        )
        assert (row.licence is None) == (row.n_matches == 0)
        assert row.licence is None or any(
            text[row.start : row.end].split()[-1] in notice for notice in NOTICES
        )
    assert sum(row.n_matches for row in rows) > 20
