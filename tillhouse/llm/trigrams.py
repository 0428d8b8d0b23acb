"""A trigram inverted index, and translation of regular expressions into Boolean index queries.

The query is a necessary condition: any text that matches the regex contains trigrams that satisfy
it (Cox, "Regular Expression Matching with a Trigram Index", 2012). Trigrams are three bytes of
lowercased text, so one index supports both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subexpression that matches more strings than this is no longer tracked as an exact set.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if `needs_all`, otherwise OR."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def holds(self, presence: Mapping[str, Column]) -> Column:
        """Build the query's predicate from a Boolean presence column for each trigram."""
        predicates = (
            presence[t] if isinstance(t, str) else t.holds(presence) for t in self.terms
        )
        op = operator.and_ if self.needs_all else operator.or_
        return reduce(op, predicates, F.lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, ())


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _any_of_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


# The exact set of strings a subexpression matches, or a query that all its matches satisfy.
MatchInfo = set[str] | TrigramQuery


def _as_query(known: MatchInfo) -> TrigramQuery:
    return _any_of_strings(known) if isinstance(known, set) else known


def _analyze_alternation(parts: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(part, set) for part in parts):
        if len(exact_strings := set().union(*parts)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, parts))


def _analyze_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    clauses, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            clauses += [_any_of_strings(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            clauses.append(_any_of_strings(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        _all_of([*clauses, _any_of_strings(exact_strings)])
        if clauses
        else exact_strings
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    return _analyze_concatenation(map(_analyze_node, nodes))


def _analyze_node(node: tuple) -> MatchInfo:
    match node:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return _analyze_alternation(
                [{chr(code).lower()} for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, flags, _, inner) if not flags & re.UNICODE:
            return _analyze_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            inner,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(inner)])
            required = [_analyze_sequence(inner)] * min(min_count, 3)
            return _analyze_concatenation(
                required
                if max_count == len(required)
                else [*required, MATCH_ALL, *required]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of `pattern` satisfies; MATCH_ALL if no trigram is required."""
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that `pattern` can match."""
    return syntax.parse(pattern, re.ASCII).getwidth()[0]


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an index with one (`trigram`, `doc_id`) row per distinct trigram in each full `text`.

    Persist the index to reuse it across scans. If it is left lazy, a filter on `trigram` is pushed
    down below the shuffle, so only the requested postings are built.
    """
    # Cast to binary, because accessing the nth character of a UTF-8 string is O(n).
    encoded = docs.select("doc_id", F.lower("text").cast("binary").alias("data"))
    positions = F.sequence(F.lit(1), F.greatest(F.octet_length("data") - 2, F.lit(1)))
    trigram = F.substring("data", F.col("place"), F.lit(3)).cast("string")
    exploded = encoded.select(
        "doc_id", "data", F.explode_outer(positions).alias("place")
    )
    return exploded.select(trigram.alias("trigram"), "doc_id").distinct()
