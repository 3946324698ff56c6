"""Detect and redact credentials using only built-in DataFrame functions.

Each rule's regex is evaluated only on the candidate documents selected by the trigram index. A rule with no
required trigrams falls back to a full scan.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.llm.texts import evaluate_once, bind_once
from deskspark.llm.trigrams import (
    MATCH_ALL,
    compute_candidate_bitmaps,
    get_bitmap_position,
    build_trigram_index,
    build_trigram_query,
)
from deskspark.operators.staging import broadcast_if_small, spread

# Maximum number of candidate bitmaps to broadcast. Above this, fall back to a shuffle join.
_MAX_BROADCAST_BITMAPS = 2_000_000
_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<start: int, rule: int, end: int, kind: string>>)"
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches are leftmost and non-overlapping, and must not be empty.

    ``group`` is the capture group containing the secret and must end at the end of the match. Secrets shorter than
    ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", 1, 3),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. It covers the secret
    or, with ``whole_matches``, the full regex match, including any prefix such as ``token=``. Spans are sorted by
    start, then by rule; spans from different rules may overlap.

    ``index`` is a precomputed :func:`build_trigram_index` result for the same documents. If omitted, only the rules'
    trigrams are indexed. Null or empty text yields no spans. Duplicate rows and null IDs are scanned normally, and
    other columns are ignored.
    """
    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    scanned = _scan_documents(
        docs.select("doc_id", "text"), rules, index, whole_matches
    )
    return scanned.select("row.doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[SECRET]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans. Null text stays null."""
    scanned = _scan_documents(docs, rules, index)
    text, spans = F.col("row.text"), F.col("spans")

    def mask_spans(running_max_ends: Column) -> Column:
        gap_starts = F.concat(F.array(F.lit(0)), running_max_ends)
        gap_ends = F.concat(spans["start"], F.array(F.length(text)))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(
                end >= start, text.substr(start + 1, end - start)
            ),
        )
        return F.array_join(gaps, mask)

    redacted = F.when(
        F.size(spans) > 0, mask_spans(_prefix_scan(spans["end"], F.greatest))
    ).otherwise(text)
    return scanned.select(
        *(
            redacted.alias(c) if c == "text" else F.col("row")[c].alias(c)
            for c in docs.columns
        )
    )


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each document as a ``row`` struct along with its sorted secret ``spans``."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_trigram_index(
            docs, set().union(*(query.trigrams for query in queries))
        )
    candidates = broadcast_if_small(
        compute_candidate_bitmaps(index, queries),
        _MAX_BROADCAST_BITMAPS // (len(rules) + 1),
    )
    joined = spread(
        docs.select(F.struct("*").alias("row"), *get_bitmap_position())
    ).join(candidates, "block", "left")

    text, rule_spans = F.col("row.text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            F.lit(True)
            if query == MATCH_ALL
            else F.col("candidates")[rule_index].bitwiseAND(F.col("bit")) != 0
        )
        has_match = F.when(is_candidate, text.rlike(rule.pattern))
        rule_spans.append(
            F.when(
                has_match, _find_rule_spans(text, rule, rule_index, whole_matches)
            ).otherwise(F.expr(_EMPTY_SPANS_SQL))
        )
    return joined.select(
        "row",
        evaluate_once(
            F.sort_array(F.concat(F.expr(_EMPTY_SPANS_SQL), *rule_spans))
        ).alias("spans"),
    )


def _find_rule_spans(
    text: Column, rule: SecretRule, rule_index: int, whole_matches: bool
) -> Column:
    """Return the spans matched by one rule. Offsets are cumulative sums of the gap and match lengths."""
    matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    offset_deltas = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def build_span(end: Column, span_text: Column) -> Column:
        start = (end - F.length(span_text)).alias("start")
        return F.struct(
            start,
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    spans = F.zip_with(
        _prefix_scan(offset_deltas, lambda a, b: a + b),
        matches if whole_matches else secrets,
        build_span,
    )
    nullable_spans = F.zip_with(
        spans,
        secrets,
        lambda span, secret: F.when(F.length(secret) >= rule.min_length, span),
    )
    return F.filter(nullable_spans, lambda span: span.isNotNull())


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return bind_once(values, scan)
