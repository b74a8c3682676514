"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries may
yield false positives, but never false negatives. Trigrams are lowercase ASCII, so one index serves
both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any

MAX_CHAR_CLASS_SIZE = 8
MAX_STRING_SET_SIZE = 16


@dataclass(frozen=True)
class Query:
    """An ``AND`` or ``OR`` of trigrams and subqueries. An empty ``AND`` is always true."""

    operator: str
    terms: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def sql(self, trigram_predicate: Callable[[str], str]) -> str:
        """Render the query as a SQL predicate, using ``trigram_predicate`` for each trigram."""
        terms = sorted(
            trigram_predicate(t) if isinstance(t, str) else t.sql(trigram_predicate)
            for t in self.terms
        )
        return "(" + f" {self.operator} ".join(terms) + ")" if terms else "true"


MATCH_ALL = Query("AND", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _to_summary(_analyze_sequence(syntax.parse(pattern))).query


def can_match_empty(pattern: str) -> bool:
    """Return whether the pattern can produce a zero-length match."""
    return syntax.parse(pattern).getwidth()[0] == 0


@dataclass(frozen=True)
class _MatchSummary:
    """Summary of a match set that is too large to enumerate.

    Every match has a prefix in ``starts`` and a suffix in ``ends``, and satisfies ``query``.
    """

    starts: frozenset[str] = frozenset([""])
    ends: frozenset[str] = frozenset([""])
    query: Query = MATCH_ALL


_Matches = frozenset[str] | _MatchSummary
_EMPTY = frozenset([""])


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _Matches:
    return reduce(_concatenate, (_analyze_node(*node) for node in nodes), _EMPTY)


def _analyze_node(opcode: Any, value: Any) -> _Matches:
    match opcode:
        case syntax.LITERAL:
            return frozenset(chr(value).lower()) if value < 0x80 else _MatchSummary()
        case syntax.RANGE if value[1] - value[0] < MAX_CHAR_CLASS_SIZE:
            return _analyze_node(
                syntax.IN, [(syntax.LITERAL, c) for c in range(value[0], value[1] + 1)]
            )
        case syntax.IN:
            members = reduce(_alternate, (_analyze_node(*member) for member in value))
            is_small_class = (
                isinstance(members, frozenset) and len(members) <= MAX_CHAR_CLASS_SIZE
            )
            return members if is_small_class else _MatchSummary()
        case syntax.BRANCH:
            return reduce(_alternate, map(_analyze_sequence, value[1]))
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repeat(value[0], value[1], _analyze_sequence(value[2]))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
    return _MatchSummary()


def _analyze_repeat(least: int, most: int, operand: _Matches) -> _Matches:
    if least == 0:
        return _alternate(operand, _EMPTY) if most == 1 else _MatchSummary()
    repeated = reduce(_concatenate, [operand] * min(least, 3))
    return repeated if least == most <= 3 else _to_summary(repeated)


def _concatenate(a: _Matches, b: _Matches) -> _Matches:
    a_is_exact = isinstance(a, frozenset)
    b_is_exact = isinstance(b, frozenset)
    if a_is_exact and b_is_exact and len(a) * len(b) <= MAX_STRING_SET_SIZE:
        return _cross_concat(a, b)
    left, right = _to_summary(a), _to_summary(b)
    return _build_summary(
        _cross_concat(a, right.starts) if a_is_exact else left.starts,
        _cross_concat(left.ends, b) if b_is_exact else right.ends,
        _combine_queries(
            "AND",
            [
                left.query,
                right.query,
                _build_any_of_query(_cross_concat(left.ends, right.starts)),
            ],
        ),
    )


def _alternate(a: _Matches, b: _Matches) -> _Matches:
    if (
        isinstance(a, frozenset)
        and isinstance(b, frozenset)
        and len(a | b) <= MAX_STRING_SET_SIZE
    ):
        return a | b
    a, b = _to_summary(a), _to_summary(b)
    return _build_summary(
        a.starts | b.starts, a.ends | b.ends, _combine_queries("OR", [a.query, b.query])
    )


def _to_summary(matches: _Matches) -> _MatchSummary:
    if isinstance(matches, _MatchSummary):
        return matches
    return _build_summary(matches, matches, _build_any_of_query(matches))


def _build_summary(
    prefixes: Iterable[str], suffixes: Iterable[str], query: Query
) -> _MatchSummary:
    affix_sets = frozenset(prefix[:2] for prefix in prefixes), frozenset(
        suffix[-2:] for suffix in suffixes
    )
    return _MatchSummary(
        *(
            affixes if len(affixes) <= MAX_STRING_SET_SIZE else _EMPTY
            for affixes in affix_sets
        ),
        query,
    )


def _cross_concat(prefixes: Iterable[str], suffixes: Iterable[str]) -> frozenset[str]:
    return frozenset(prefix + suffix for prefix in prefixes for suffix in suffixes)


def _build_any_of_query(strings: Iterable[str]) -> Query:
    """Build an ``OR`` over the strings' trigram sets, dropping redundant supersets."""
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    minimal_sets = (
        trigrams
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )
    return _combine_queries("OR", [Query("AND", trigrams) for trigrams in minimal_sets])


def _combine_queries(operator: str, queries: list[Query]) -> Query:
    if operator == "OR" and MATCH_ALL in queries:
        return MATCH_ALL
    terms = (
        query.terms if query.operator == operator else [query] for query in queries
    )
    return (
        queries[0] if len(queries) == 1 else Query(operator, frozenset().union(*terms))
    )
