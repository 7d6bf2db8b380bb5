"""Boolean trigram queries: what a text must contain for a regular expression to match."""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: most strings or clauses that are told apart before a query is made coarser
MOST = 64

#: alternatives, each a set of trigrams that must all be present; None asks for nothing
Query = list[frozenset[str]] | None


def _simplified(clauses: set[frozenset[str]]) -> Query:
    if not all(clauses):
        return None
    least = [c for c in clauses if not any(other < c for other in clauses)]
    return sorted(least, key=sorted)


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return a if b is None else b
    if len(a) * len(b) > MOST:
        return min(a, b, key=len)
    return _simplified({x | y for x in a for y in b})


def _of_strings(strings: set[str]) -> Query:
    return _simplified({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})


def _characters(items: list) -> set[str] | None:
    found: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(chr(value).lower())
        elif kind is op.RANGE and value[1] - value[0] < 8:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= 8 else None


def _part(kind, value) -> tuple[set[str] | None, Query]:
    """The strings a part of the expression matches, if they are few, or else its query."""
    if kind is op.LITERAL:
        return {chr(value).lower()}, None
    if kind is op.IN:
        return _characters(value), None
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, None
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*[strings for strings, _ in parts]), None
        queries = [_of_strings(strings) if strings is not None else query for strings, query in parts]
        if any(query is None for query in queries):
            return None, None
        return None, _simplified({clause for query in queries for clause in query})
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        low, high, inner = value
        strings, query = _sequence(inner)
        if strings is not None and high == 1:
            return strings | ({""} if low == 0 else set()), None
        if low == 0:
            return None, None
        return None, _of_strings(strings) if strings is not None else query
    return None, None


def _sequence(parts) -> tuple[set[str] | None, Query]:
    run, query, exact = {""}, None, True
    for kind, value in parts:
        strings, inner = _part(kind, value)
        if strings is not None and len(run) * len(strings) <= MOST:
            run = {a + b for a in run for b in strings}
            continue
        query, exact = _both(query, _both(_of_strings(run), inner)), False
        run = strings or {""}
    return (run, None) if exact else (None, _both(query, _of_strings(run)))


def trigram_query(pattern: str) -> Query:
    """Alternatives of lower-case trigrams, one of which is in every lower-cased text that matches.

    None means that the expression has no mandatory trigram.
    """
    strings, query = _sequence(_parser.parse(pattern))
    return _of_strings(strings) if strings is not None else query
