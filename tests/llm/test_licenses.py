import random
import re
import textwrap
from itertools import pairwise

import pytest

from deskspark.llm.license_templates import TEMPLATES
from deskspark.llm.licenses import scan_licenses
from tests.llm.corpus import documents, make_text
from tests.support import collect_records

FULL_TEXTS = {name: " ".join(text.split()) for name, text in TEMPLATES}


def test_detects_notices_and_full_texts_at_any_position(spark):
    mit_comment = textwrap.indent(textwrap.fill(FULL_TEXTS["MIT"], 60), " * ")
    cases = [
        (
            f"{make_text(1, 80)}\nReleased under the MIT Licence.\n{make_text(2, 80)}",
            ["MIT"],
        ),
        (
            f"{make_text(3, 80)}. LICENSED UNDER CC BY-NC 4.0. {make_text(4, 80)}",
            ["CC-BY-NC-4.0"],
        ),
        ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
        (
            f"{make_text(5, 300)}\n * Copyright (c) 2020 Some One\n{mit_comment}\n{make_text(6, 300)}",
            ["MIT"],
        ),
        (
            f"Copyright 2019 A Firm. All rights reserved.\n\n{FULL_TEXTS['BSD-3-Clause']}",
            ["All-Rights-Reserved", "BSD-3-Clause"],
        ),
        (FULL_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"]),
        (
            f"{make_text(7, 100_000)}\nThis work is licensed under the GNU General Public License, version 2.",
            ["GPL-2.0"],
        ),
        (
            f"{make_text(8, 50)}\nShe was released under the terms of her bail, without a license.",
            [],
        ),
        (None, []),
        ("", []),
    ]
    rows = collect_records(
        scan_licenses(documents(spark, [text for text, _ in cases])), "doc_id"
    )
    assert [row["licenses"] for row in rows] == [expected for _, expected in cases]
    assert [(row["license"], row["dice"]) for row in rows[4:6] + rows[-1:]] == [
        ("BSD-3-Clause", 1.0),
        ("BSD-2-Clause", 1.0),
        (None, None),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_template_search_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    templates = [(f"license {n}", make_text(n, 4 + 5 * n)) for n in range(10)]
    texts = [
        " ".join(
            word
            for word in rng.choice(templates)[1].split()
            if rng.random() > drop_rate
        )
        + " "
        + make_text(n, n % 12)
        for n, drop_rate in enumerate([0, 0.05, 0.1, 0.3] * 40, 100)
    ]

    def find_best_match(text: str) -> tuple:
        doc_bigrams, *template_bigrams = (
            set(pairwise(re.findall(r"\w+", t)))
            for t in (text, *dict(templates).values())
        )
        dice, _, name = max(
            (
                2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)),
                len(bigrams),
                n,
            )
            for bigrams, (n, _) in zip(template_bigrams, templates)
        )
        return (name, dice) if dice >= threshold else (None, None)

    rows = collect_records(
        scan_licenses(documents(spark, texts), templates, threshold), "doc_id"
    )
    assert [(row["license"], row["dice"]) for row in rows] == list(
        map(find_best_match, texts)
    )


def test_handles_ties_duplicate_rows_and_empty_inputs(spark):
    tied_templates = [("b", "free for all"), ("a", "free for all")]
    rows = collect_records(
        scan_licenses(
            documents(spark, ["Free for all"] * 3, [1, 1, None]), tied_templates
        ),
        "doc_id",
    )
    assert [(row["license"], row["dice"]) for row in rows] == [
        ("a", 1.0),
        ("a", 1.0),
        (None, None),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
    assert (
        collect_records(scan_licenses(documents(spark, ["All rights reserved"]), []))[
            0
        ]["licenses"]
        == []
    )
