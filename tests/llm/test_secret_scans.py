"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskspark.llm.queries import secret_findings
from deskspark.llm.secret_scans import RULES, find_secrets, redact_secrets
from deskspark.llm.trigrams import (
    MATCH_ALL,
    compute_candidate_bitmaps,
    build_trigram_index,
    build_trigram_query,
)
from deskspark.operators.staging import materialize
from tests.llm.corpus import documents, make_text
from tests.support import column, collect_records

ACCESS, HEX = "AKIA" + "Q7" * 8, "0a1b2c" * 4
PATTERNS = [rule.pattern for rule in RULES[:6]] + [
    r"ab(cd|e)?fg+h{2,5}[ix]jk",
    r"(abc)*de[^x]fgh|wxyz",
    r"(?:ab.c){2}dé",
]


def full_scan(text: str | None) -> list[dict]:
    spans = [
        (match.start(rule.group), rule_index, match.end(rule.group))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": RULES[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in sorted(spans)
    ]


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=25)
@given(data=st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    assert build_trigram_query(pattern).holds(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    )


def test_extracts_required_trigrams():
    assert build_trigram_query(r"AKIA[A-Z0-9]+").trigrams == {"aki", "kia"}
    assert [
        build_trigram_query(r"(?i)api_?key|token").holds(text)
        for text in ("API_KEY", "api key", "toke")
    ] == [True, False, False]
    assert {
        build_trigram_query(pattern)
        for pattern in (r"[0-9a-f]{24,}", "abc|d", r"\p{L}abc", "[a[b]]cde")
    } == {MATCH_ALL}


def test_index_lookup_returns_only_candidate_documents(spark):
    docs_df = documents(
        spark, ["a token", "tok oke ken", "toke", ACCESS, "TOKEN"], [0, 1, 2, 3, 64]
    )
    bitmaps_df = compute_candidate_bitmaps(
        build_trigram_index(docs_df),
        [build_trigram_query("token"), build_trigram_query("AKIA")],
    )
    assert sorted(bitmaps_df.collect()) == [(0, [0b11, 0b1000]), (1, [1, 0])]


@pytest.mark.parametrize("stored_index", [False, True])
def test_spans_match_full_scan(spark, stored_index):
    rng = random.Random(0)
    fragments = [
        "Password",
        "token",
        "API_KEY",
        "apikey",
        "secret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "abc",
        "🙂é",
        "\n",
        "İ",
        "=x1y2z3",
    ]
    fragments += [
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:-1],
        " ghp_" + "x" * 36,
        "ftp://me:hunter2@host",
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(600)]
    texts += [
        None,
        "secret: token : abcdefgh",
        f"{make_text(1, 60_000)} {ACCESS}",
        "token=abcdef " * 5_000,
        HEX,
        HEX,
        ACCESS,
    ]
    docs_df = documents(
        spark, texts, [*range(-70, len(texts) - 72), len(texts) - 73, None]
    )
    findings_df = find_secrets(
        docs_df,
        index=materialize(build_trigram_index(docs_df)) if stored_index else None,
    )
    assert column(findings_df, "spans", "doc_id") == list(map(full_scan, texts))


def test_overlapping_secrets_are_redacted_with_one_mask(spark):
    docs_df = documents(
        spark, [f'é token = "x{HEX}-y" and {ACCESS}', "clean", None, ""]
    )
    redacted_df = redact_secrets(docs_df, mask="*")
    assert redacted_df.columns == docs_df.columns
    assert column(redacted_df, "text", "doc_id") == [
        'é token = "*" and *',
        "clean",
        None,
        "",
    ]
    assert redact_secrets(documents(spark, [])).count() == 0


def test_job_counts_and_hashes_findings_for_base_kinds(spark, tmp_path):
    documents(spark, [f"token={HEX} xoxb-0123456789", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:0:30,hex:6:30"
    assert [
        tuple(row.values())
        for row in collect_records(secret_findings(spark, str(tmp_path)), "doc_id")
    ] == [
        (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},slack_token:31:46",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_whole_match_includes_keyword_but_min_length_applies_to_value(spark):
    docs_df = documents(spark, ["🙂 Password = 'abcdef'", "password = abcde"])
    spans = column(find_secrets(docs_df, whole_matches=True), "spans", "doc_id")
    assert spans == [[{"kind": "assign", "start": 2, "end": 20}], []]
