"""Convert regular expressions into boolean trigram queries for prefiltering (based on Cox, 2012).

Trigrams consist of lowercase printable ASCII characters. A query may produce false positives, but never
false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

# Larger sets of alternatives are not selective enough to justify reading their posting lists.
_MAX_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 8

# Characters in descending order of frequency in English text. Unlisted characters rank as the rarest.
_CHARS_BY_FREQUENCY = " etaoinshrdlcumwfgypbvkjxqz"

# Nested classes, class intersections, octal escapes and some flags mean different things in Java and Python.
_DIALECT_DEPENDENT = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\0|\(\?[a-zA-Z]*[uUx]")


@dataclass(frozen=True)
class AllOf:
    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def _combine_queries(
    query_type: type[AllOf] | type[AnyOf], queries: Iterable[Query]
) -> Query:
    terms = frozenset().union(
        *(
            query.terms if isinstance(query, query_type) else {query}
            for query in queries
        )
    )
    return next(iter(terms)) if len(terms) == 1 else query_type(terms)


def _all_of(*queries: Query) -> Query:
    return _combine_queries(AllOf, queries)


def _any_of(*queries: Query) -> Query:
    return MATCH_ALL if MATCH_ALL in queries else _combine_queries(AnyOf, queries)


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _estimate_cost(query: Query) -> tuple:
    """Return a sort key that orders queries by number of posting lists, then by estimated list length."""
    trigrams = sorted(trigrams_in(query))
    rarity = sum(
        (_CHARS_BY_FREQUENCY + character).index(character)
        for character in "".join(trigrams)
    )
    return len(trigrams), -rarity, trigrams


def keep_rarest_terms(query: Query, count: int = 2) -> Query:
    """Prune each conjunction to its ``count`` cheapest terms, trading more false positives for fewer postings."""
    if isinstance(query, str):
        return query
    terms = sorted(
        (keep_rarest_terms(term, count) for term in query.terms), key=_estimate_cost
    )
    return _all_of(*terms[:count]) if isinstance(query, AllOf) else _any_of(*terms)


def _contains_any(strings: Iterable[str]) -> Query:
    return _any_of(
        *(_all_of(*(text[i : i + 3] for i in range(len(text) - 2))) for text in strings)
    )


def _limit_string_set(strings: Iterable[str]) -> frozenset[str]:
    """Return the distinct strings, or just the empty string (no constraint) if there are too many."""
    distinct = frozenset(strings)
    return distinct if len(distinct) <= _MAX_STRINGS else frozenset([""])


@dataclass(frozen=True)
class _Matches:
    """Constraints on the strings matched by a subexpression.

    Every match satisfies ``query``, has a prefix in ``heads`` and has a suffix in ``tails``. When the set of
    possible matches is small enough, ``exact`` enumerates it.
    """

    query: Query = MATCH_ALL
    heads: frozenset[str] = frozenset([""])
    tails: frozenset[str] = frozenset([""])
    exact: frozenset[str] = frozenset()

    @classmethod
    def exactly(cls, strings: Iterable[str]) -> "_Matches":
        exact = frozenset(strings)
        return cls(
            _contains_any(exact),
            _limit_string_set(s[:2] for s in exact),
            _limit_string_set(s[-2:] for s in exact),
            exact,
        )

    def followed_by(self, other: "_Matches") -> "_Matches":
        if 0 < len(self.exact) * len(other.exact) <= _MAX_STRINGS:
            return _Matches.exactly(a + b for a in self.exact for b in other.exact)
        boundary_query = _contains_any(
            _limit_string_set(a + b for a in self.tails for b in other.heads)
        )
        prefixes = (
            _limit_string_set((a + b)[:2] for a in self.exact for b in other.heads)
            or self.heads
        )
        suffixes = (
            _limit_string_set((a + b)[-2:] for a in self.tails for b in other.exact)
            or other.tails
        )
        return _Matches(
            _all_of(self.query, other.query, boundary_query), prefixes, suffixes
        )

    def otherwise(self, other: "_Matches") -> "_Matches":
        if self.exact and other.exact and len(self.exact | other.exact) <= _MAX_STRINGS:
            return _Matches.exactly(self.exact | other.exact)
        query = _any_of(self.query, other.query)
        return _Matches(
            query,
            _limit_string_set(self.heads | other.heads),
            _limit_string_set(self.tails | other.tails),
        )


_ANYTHING = _Matches()
_NOTHING = _Matches.exactly([""])


def _analyze_character_class(members: list[tuple]) -> _Matches:
    characters = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _ANYTHING
        low, high = value if opcode is syntax.RANGE else (value, value)
        if low < ord(" ") or high > ord("~"):
            return _ANYTHING
        characters.update(chr(code).lower() for code in range(low, high + 1))
    return (
        _Matches.exactly(characters)
        if len(characters) <= _MAX_CHAR_CLASS_SIZE
        else _ANYTHING
    )


def _analyze_repetition(min_count: int, max_count: int, operand: _Matches) -> _Matches:
    if not min_count:
        return operand.otherwise(_NOTHING) if max_count == 1 else _ANYTHING
    # Repetitions beyond the third add no new trigrams.
    repeated = reduce(_Matches.followed_by, [operand] * min(min_count, 3))
    return (
        repeated
        if min_count == max_count <= 3
        else _Matches(repeated.query, repeated.heads, repeated.tails)
    )


def _analyze_element(opcode: int, value) -> _Matches:
    match opcode:
        case syntax.LITERAL:
            return _analyze_character_class([(opcode, value)])
        case syntax.IN:
            return _analyze_character_class(value)
        case syntax.BRANCH:
            return reduce(_Matches.otherwise, map(_analyze_sequence, value[1]))
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyze_repetition(value[0], value[1], _analyze_sequence(value[2]))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _NOTHING
    return _ANYTHING


def _analyze_sequence(elements: Iterable[tuple]) -> _Matches:
    return reduce(
        _Matches.followed_by,
        (_analyze_element(*element) for element in elements),
        _NOTHING,
    )


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regex, or return ``MATCH_ALL`` if it requires no trigrams.

    The pattern is parsed with Python's regex parser, so Java-only syntax also falls back to ``MATCH_ALL``.
    """
    if _DIALECT_DEPENDENT.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern)).query
    except re.error:
        return MATCH_ALL
