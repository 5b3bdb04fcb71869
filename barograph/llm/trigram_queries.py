"""Compile a regular expression into a Boolean query of the trigrams that any match must contain.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three
UTF-8 bytes with A-Z lowercased, so one index serves case-sensitive and case-insensitive patterns.
"""

import re
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR of `terms`, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        trigram_sets = [
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        ]
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text that matches `pattern` under `re.ASCII`.

    Returns `MATCH_ALL` if no required trigrams can be derived.
    """
    return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, frozenset(queries))
    )


def _as_query(match_info: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(match_info, TrigramQuery):
        return match_info
    trigram_sets = [
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in match_info
    ]
    return _any_of([TrigramQuery(True, trigrams) for trigrams in trigram_sets])


def _analyze_sequence(nodes: list) -> set[bytes] | TrigramQuery:
    """Return all strings that the concatenated nodes can match, or a query if there are too many."""
    required, strings = [], {b""}
    for part in (
        part for opcode, value in nodes for part in _analyze_node(opcode, value)
    ):
        if isinstance(part, TrigramQuery):
            required += [_as_query(strings), part]
            strings = {b""}
            continue
        if len(strings) * len(part) > _MAX_STRINGS:
            required.append(_as_query(strings))
            suffixes = {text[-2:] for text in strings}
            strings = suffixes if len(suffixes) * len(part) <= _MAX_STRINGS else {b""}
        strings = {left + right for left in strings for right in part}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyze_node(opcode: object, value: object) -> list[set[bytes] | TrigramQuery]:
    """Convert one regex node into a sequence of string sets or queries to concatenate."""
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    if opcode in (syntax.LITERAL, syntax.IN):
        return [_expand_char_class(value if opcode is syntax.IN else [(opcode, value)])]
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return [_analyze_sequence(value[-1])]
    if opcode is syntax.BRANCH:
        return [
            _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
        ]
    if opcode in _REPEATS:
        min_repeats, max_repeats, nodes = value
        if (min_repeats, max_repeats) == (0, 1):
            return [_analyze_alternation([_analyze_sequence(nodes), {b""}])]
        n_unrolled = min(min_repeats, 3)
        return [_analyze_sequence(nodes)] * n_unrolled + [MATCH_ALL] * (
            max_repeats > n_unrolled
        )
    return [MATCH_ALL]


def _analyze_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of([_as_query(branch) for branch in branches])


def _expand_char_class(members: list) -> set[bytes] | TrigramQuery:
    chars = set()
    for opcode, value in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = value if opcode is syntax.RANGE else (value, value)
        if high - low >= _MAX_STRINGS:
            return MATCH_ALL
        chars |= {
            chr(code).encode(errors="replace").lower() for code in range(low, high + 1)
        }
    return chars if len(chars) <= _MAX_STRINGS else MATCH_ALL
