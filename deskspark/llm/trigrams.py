"""A trigram inverted index, and the Boolean trigram query that a text must satisfy to match a regular expression.

Postings are bitmaps over blocks of 64 consecutive document ids. Queries combine them with bitwise AND and OR.
"""

import operator
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.functions.literals import literal_list
from deskspark.llm.texts import prepare_texts

_MAX_EXACT_STRINGS = 16
# Regex syntax that Java (which runs the patterns) interprets differently from Python (which analyses them).
_JAVA_ONLY_SYNTAX = re.compile(r"\[\^?\]?[^\]]*(\[|&&|--|\|\||~~)|\\[v0]")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: an AND of ``parts`` if ``needs_all``, otherwise an OR."""

    needs_all: bool
    parts: frozenset

    @property
    def trigrams(self) -> set[str]:
        return {
            gram
            for part in self.parts
            for gram in (part.trigrams if isinstance(part, TrigramQuery) else [part])
        }

    def over(self, postings: Column) -> Column:
        """Return the bitmap of documents that satisfy the query, given a map from trigram to bitmap."""
        bitmaps = (
            (
                p.over(postings)
                if isinstance(p, TrigramQuery)
                else F.coalesce(postings[p], F.lit(0))
            )
            for p in self.parts
        )
        combine = (
            (lambda a, b: a.bitwiseAND(b))
            if self.needs_all
            else (lambda a, b: a.bitwiseOR(b))
        )
        return reduce(combine, bitmaps, F.lit(-self.needs_all).cast("bigint"))

    def holds(self, text: str) -> bool:
        results = (
            part.holds(text) if isinstance(part, TrigramQuery) else part in text.lower()
            for part in self.parts
        )
        return all(results) if self.needs_all else any(results)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text matching ``pattern``, or :data:`MATCH_ALL` if no trigram is required."""
    try:
        return (
            MATCH_ALL
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _to_query(_analyse_sequence(syntax.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def build_trigram_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Index the byte trigrams of the lower-cased texts as postings of ``trigram``, ``block`` and ``bitmap``.

    The full index can be stored and reused for later rules. If ``trigrams`` is given, only those are indexed.
    """
    bytes_df = prepare_texts(docs).select(
        *get_bitmap_position(), F.lower("text").cast("binary").alias("data")
    )
    offsets_df = bytes_df.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("data") - 2, F.lit(1)))),
    )
    trigrams_df = offsets_df.select(
        F.expr("substring(data, at, 3)").alias("trigram"), "block", "bit"
    )
    filtered_df = (
        trigrams_df.filter("length(trigram) = 3")
        if trigrams is None
        else _filter_trigrams(trigrams_df, trigrams)
    )
    return filtered_df.groupBy("trigram", "block").agg(F.bit_or("bit").alias("bitmap"))


def compute_candidate_bitmaps(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return ``candidates``, one bitmap per query, for each ``block`` containing any of the queries' trigrams."""
    postings_df = _filter_trigrams(
        index, reduce(operator.or_, (query.trigrams for query in queries), set())
    )
    entries = F.collect_list(F.struct(F.col("trigram").cast("string"), "bitmap"))
    blocks_df = postings_df.groupBy("block").agg(
        F.map_from_entries(entries).alias("postings")
    )
    bitmaps = F.array(*(query.over(F.col("postings")) for query in queries))
    return blocks_df.select("block", bitmaps.cast("array<bigint>").alias("candidates"))


def get_bitmap_position() -> tuple[Column, Column]:
    """Return a document's ``block`` and its ``bit`` mask within that block. A null id is treated as id 0."""
    id_expr = "bigint(coalesce(doc_id, 0))"
    return F.expr(f"shiftright({id_expr}, 6)").alias("block"), F.expr(
        f"shiftleft(1L, int({id_expr} & 63))"
    ).alias("bit")


def _filter_trigrams(df: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    return df.filter(f"string(trigram) IN ({literal_list(sorted(trigrams)) or 'NULL'})")


def _analyse_sequence(nodes: Iterable) -> set[str] | TrigramQuery:
    """Return the exact set of lower-cased strings the sequence matches if small, else a query all matches satisfy."""
    exact_strings, queries = {""}, []
    for result in _analyse_nodes(nodes):
        if isinstance(result, TrigramQuery):
            exact_strings, queries = {""}, [*queries, _to_query(exact_strings), result]
        elif len(exact_strings) * len(result) <= _MAX_EXACT_STRINGS:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in result
            }
        else:
            exact_strings, queries = result, [*queries, _to_query(exact_strings)]
    return _all_of([*queries, _to_query(exact_strings)]) if queries else exact_strings


def _analyse_nodes(nodes: Iterable) -> Iterator[set[str] | TrigramQuery]:
    for opcode, operand in nodes:
        match opcode:
            case syntax.LITERAL if operand < 128:
                yield {chr(operand).lower()}
            case syntax.RANGE if operand[1] < min(operand[0] + _MAX_EXACT_STRINGS, 128):
                yield {chr(code).lower() for code in range(operand[0], operand[1] + 1)}
            case syntax.IN:
                yield _merge_alternatives(
                    [_analyse_sequence([member]) for member in operand]
                )
            case syntax.BRANCH:
                yield _merge_alternatives(
                    [_analyse_sequence(branch) for branch in operand[1]]
                )
            case syntax.SUBPATTERN:
                yield from _analyse_nodes(operand[-1])
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
                min_repeats, max_repeats, body = operand
                yield from list(_analyse_nodes(body)) * min(min_repeats, 3)
                if max_repeats > min(min_repeats, 3):
                    yield (
                        _merge_alternatives([{""}, _analyse_sequence(body)])
                        if max_repeats == 1
                        else MATCH_ALL
                    )
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                yield {""}
            case _:
                yield MATCH_ALL


def _merge_alternatives(
    options: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(option, set) for option in options)
        and len(merged := set().union(*options)) <= _MAX_EXACT_STRINGS
    ):
        return merged
    return _any_of(list(map(_to_query, options)))


def _to_query(found: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(found, TrigramQuery):
        return found
    minimal_strings = [
        text for text in found if not any(other in text for other in found - {text})
    ]
    return _any_of(
        [
            TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal_strings
        ]
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return (
        queries[0]
        if len(set(queries)) == 1
        else TrigramQuery(False, frozenset(queries))
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True,
        frozenset(
            part
            for query in queries
            for part in (query.parts if query.needs_all else [query])
        ),
    )
