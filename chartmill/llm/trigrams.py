"""Build a trigram index over texts and translate regular expressions into Boolean queries on it (Cox, 2012)."""

import operator
import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as nodes
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    substring,
)

from chartmill.llm.corpus import KEY, alias_columns, row_key

# Maximum strings to expand a subpattern into. Beyond this, the query is less selective but never misses a match.
MAX_STRINGS = 16
_POSITIONS_PER_STEP = 4096


@dataclass(frozen=True)
class Query:
    """An AND or OR over trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a Boolean column that is true where a text's trigram array satisfies the query."""
        clauses = [
            array_contains(trigrams, p) if isinstance(p, str) else p.holds_for(trigrams)
            for p in self.parts
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            clauses,
            lit(self.needs_all),
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


# Analysis result for a subpattern: either the small set of strings it can match, or a query that its matches satisfy.
_MatchInfo = set[str] | Query


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in known
    )


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    required, strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            required += [_as_query(strings), part]
            strings = {""}
        elif len(strings) * len(part) > MAX_STRINGS:
            required.append(_as_query(strings))
            strings = part
        else:
            strings = {left + right for left in strings for right in part}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _alternate(parts: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(part, set) for part in parts)
        and len(strings := set().union(*parts)) <= MAX_STRINGS
    ):
        return strings
    return _any_of(map(_as_query, parts))


def _analyze_pattern(pattern: Iterable[tuple]) -> _MatchInfo:
    return _concatenate(_analyze_node(*node) for node in pattern)


def _analyze_node(opcode: int, value) -> _MatchInfo:
    if opcode is nodes.LITERAL and 32 <= value < 127:
        return {chr(value).lower()}
    if opcode is nodes.IN:
        if any(
            item in ((nodes.LITERAL, ord("[")), (nodes.LITERAL, ord("&")))
            for item in value
        ):
            raise ValueError("Java may read this as nested character classes")
        return _alternate([_analyze_node(*item) for item in value])
    if opcode is nodes.BRANCH:
        return _alternate([_analyze_pattern(branch) for branch in value[1]])
    if opcode is nodes.SUBPATTERN:
        return _analyze_pattern(value[-1])
    if opcode in (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT):
        min_count = value[0]
        max_count = value[1]
        body = _analyze_pattern(value[2])
        if (min_count, max_count) == (0, 1):
            return _alternate([{""}, body])
        return _concatenate(
            [body] * min(min_count, 3)
            + ([] if min_count == max_count <= 3 else [MATCH_ALL])
        )
    return {""} if opcode in (nodes.AT, nodes.ASSERT, nodes.ASSERT_NOT) else MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for the pattern.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-only syntax.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_pattern(_parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build the inverted index: one row per document key and distinct byte ``trigram`` of its lowercased text.

    Store it sorted by trigram for later searches. When it is queried directly, a filter on ``trigram`` is pushed
    down below the shuffle, so only the posting lists that the search needs are built.
    """
    data = lower("text").cast("binary").alias("data")
    texts = docs.filter(octet_length("text") > 2).select(
        *alias_columns(row_key()), data
    )
    last_position = greatest(length("data") - 2, lit(1))
    # Explode in chunks so the position arrays stay bounded for long texts.
    chunks = texts.withColumn(
        "step", explode(sequence(lit(1), last_position, lit(_POSITIONS_PER_STEP)))
    )
    positions = sequence(
        "step", least(col("step") + _POSITIONS_PER_STEP - 1, last_position)
    )
    trigram = substring("data", col("position"), 3).cast("string")
    return (
        chunks.withColumn("position", explode(positions))
        .select(trigram.alias("trigram"), *KEY)
        .distinct()
    )


def find_candidates(postings: DataFrame, queries: list[Query]) -> DataFrame:
    """Return the key of each document that satisfies any query, with one ``satisfied`` flag per query.

    Posting list intersections and unions are evaluated per document, so a frequent trigram does not cause skew.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    matching_postings = postings.filter(col("trigram").isin(query_trigrams))
    doc_trigrams = matching_postings.groupBy(*KEY).agg(
        collect_set("trigram").alias("trigrams")
    )
    flags = array(*(query.holds_for(col("trigrams")) for query in queries)).cast(
        "array<boolean>"
    )
    return doc_trigrams.select(*KEY, flags.alias("satisfied")).filter(
        array_contains("satisfied", True)
    )
