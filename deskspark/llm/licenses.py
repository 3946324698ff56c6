"""License detection using the Dice coefficient over word bigrams, built on DataFrame functions only.

A license may span a whole document or a single sentence, so texts are matched per passage. A passage with ``a``
distinct bigrams can reach coefficient ``t`` against a template with ``b`` only if ``a`` lies between
``b * t / (2 - t)`` and ``b * (2 - t) / t``. This length filter prunes most templates before overlaps are counted.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_array, literal_list
from deskspark.llm.license_templates import TEMPLATES
from deskspark.llm.texts import evaluate_once, shingles, prepare_texts, bind_once

# Limits the total template size, because template bigrams are collected to the driver and broadcast.
MAX_TEMPLATE_CHARS = 2_000_000

_COPYRIGHT_PATTERN = (
    r"(?:\bcopyright[ \t]*(?:\(c\)|©)?|\(c\)|©)[ \t]*\d{4}[^.\n]{0,80}(?=[.\n]|$)"
)
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with its ``dice`` coefficient, and all ``licenses`` found, sorted.

    ``templates`` holds (license name, text) pairs. Each passage is matched to its best template at or above the
    threshold; ties go to the longer template, then to the name that sorts first. Unmatched texts (including null or
    empty ones) and rows with a null id get a null license and an empty list. Rows with the same id share their
    results, and other columns are ignored.
    """
    if (
        not 0 < threshold <= 1
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"The threshold must be in (0, 1], and the templates within {MAX_TEMPLATE_CHARS} characters"
        )
    min_ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
    templates_df = _build_template_bigrams(docs.sparkSession, templates)
    postings = templates_df.selectExpr(
        "template", "license", "size(bigrams) AS wanted", "explode(bigrams) AS known"
    )

    passages = _extract_passage_bigrams(
        prepare_texts(docs), [row.bigrams for row in templates_df.collect()], min_ratio
    )
    bigrams = passages.select(
        "doc_id",
        "passage",
        F.size("bigrams").alias("size"),
        F.explode("bigrams").alias("bigram"),
    )
    within_bounds = F.col("size").between(
        F.col("wanted") * min_ratio, F.col("wanted") / min_ratio
    )
    shared_bigrams = bigrams.join(
        F.broadcast(postings), (F.col("bigram") == F.col("known")) & within_bounds
    )
    overlaps = shared_bigrams.groupBy(
        "doc_id", "passage", "size", "template", "license", "wanted"
    )
    overlaps = overlaps.agg(F.count_distinct("bigram").alias("count"))
    matches = overlaps.withColumn(
        "dice", 2 * F.col("count") / (F.col("size") + F.col("wanted"))
    )

    sort_key = F.struct(
        (-F.col("dice")).alias("miss"),
        (-F.col("wanted")).alias("brevity"),
        "license",
        "dice",
    )
    best_matches = (
        matches.filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(F.min(sort_key).alias("best"))
    )
    doc_matches = best_matches.groupBy("doc_id").agg(
        F.min("best").alias("best"), F.collect_set("best.license").alias("licenses")
    )
    licenses = F.coalesce(F.sort_array("licenses"), F.array()).alias("licenses")
    return (
        docs.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select("doc_id", "best.license", "best.dice", licenses)
    )


def _normalise_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _normalise_text(text: Column) -> Column:
    """Lowercase, normalise the spelling of "license", and strip copyright statements, whose years and names vary."""
    return F.regexp_replace(_normalise_spelling(text), _COPYRIGHT_PATTERN, " ")


def _extract_bigrams(text: Column) -> Column:
    return bind_once(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda words: shingles(words, 2),
    )


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    names, texts = (
        literal_array([pair[i] for pair in templates], "string") for i in range(2)
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(texts).alias("template", "text")
    )
    bigrams = F.array_distinct(_extract_bigrams(_normalise_text(F.col("text"))))
    return templates_df.select(
        "template", names[F.col("template")].alias("license"), bigrams.alias("bigrams")
    )


def _extract_passage_bigrams(
    texts: DataFrame, template_bigrams: list[list[str]], min_ratio: float
) -> DataFrame:
    """Extract the distinct ``bigrams`` of each full text, paragraph, line, sentence and run of license-like lines.

    A match shares at least ``min_ratio`` of its template's bigrams, so it must intersect any subset that omits fewer
    than that. The bigrams with the longest words form this subset, the template's signature. Texts are first
    filtered on those words, then texts and passages without a signature bigram are dropped.
    """
    signatures = [
        sorted(template, key=lambda bigram: len(_longest_word(bigram)))
        for template in template_bigrams
    ]
    signatures = [
        template[math.ceil(len(template) * min_ratio) - 1 :] for template in signatures
    ]
    keywords = literal_array(
        sorted(
            {_longest_word(bigram) for signature in signatures for bigram in signature}
        ),
        "string",
    )
    has_signature = f"exists(bigrams, {_build_bigram_filter_sql(signatures)})"
    has_keyword = F.arrays_overlap(
        F.split(_normalise_spelling(F.col("text")), r"[^\p{L}\p{N}]"), keywords
    )
    keyword_matches = texts.withColumn("has_word", evaluate_once(has_keyword)).filter(
        "has_word"
    )
    normalised = keyword_matches.select(
        "doc_id", evaluate_once(_normalise_text(F.col("text"))).alias("text")
    )
    candidates = normalised.withColumn(
        "bigrams", _extract_bigrams(F.col("text"))
    ).filter(has_signature)

    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line.alias("text"), _extract_bigrams(line).alias("bigrams")
        ),
    )
    is_license_line = f"2 * size(filter(line.bigrams, {_build_bigram_filter_sql(template_bigrams)})) >= size(line.bigrams) - 1"
    masked_text = F.array_join(
        F.expr(f"transform(lines, line -> if({is_license_line}, line.text, char(0)))"),
        "\n",
    )
    splits = (
        F.split("text", separator)
        for separator in (r"\n[^\p{L}\p{N}\n]*\n", "\n", r"\n|[.!?;]\s")
    )
    passages = F.array_distinct(
        F.concat(F.array("text"), *splits, F.split(masked_text, r"\x00"))
    )
    exploded = candidates.withColumn("lines", lines).select(
        "doc_id", F.explode(passages).alias("text")
    )
    bigrams = evaluate_once(F.array_distinct(_extract_bigrams(F.col("text")))).alias(
        "bigrams"
    )
    return (
        exploded.withColumn("passage", F.xxhash64("text"))
        .select("doc_id", "passage", bigrams)
        .filter(has_signature)
    )


def _longest_word(bigram: str) -> str:
    return max(bigram.split(), key=len)


def _build_bigram_filter_sql(bigram_lists: Iterable[list[str]]) -> str:
    return f"bigram -> bigram IN ({literal_list(sorted({''}.union(*bigram_lists)))})"
