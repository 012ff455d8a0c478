"""Compile a regular expression into a Boolean query over the trigrams that every match must contain.

Only ASCII is considered, and it is lowercased, so one index serves case-sensitive and case-insensitive rules.
"""

import re
from re import _constants as op
from re import _parser

# A subpattern that expands to more exact strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 64
MAX_CHAR_CLASS_SIZE = 8

# All clauses must hold. A clause holds if the text contains every trigram of at least one alternative.
TrigramQuery = list[frozenset[frozenset[str]]]


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of ``pattern`` satisfies; it is empty if no trigram is required."""
    exact_strings, query = _analyze_sequence(_parser.parse(pattern, re.ASCII))
    return list(dict.fromkeys(query + _strings_to_query(exact_strings)))


def get_query_trigrams(query: TrigramQuery) -> set[str]:
    return {
        trigram for clause in query for alternative in clause for trigram in alternative
    }


def _strings_to_query(exact_strings: set[str] | None) -> TrigramQuery:
    if not exact_strings or min(map(len, exact_strings)) < 3:
        return []
    alternatives = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2))
        for text in exact_strings
    }
    return [
        frozenset(
            trigrams
            for trigrams in alternatives
            if not any(other < trigrams for other in alternatives)
        )
    ]


def _analyze_sequence(nodes) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a node sequence can match, or None and a query that its matches satisfy."""
    prefixes, query, is_exact = {""}, [], True
    for node in nodes:
        exact_strings, node_query = _analyze_node(*node)
        if (
            exact_strings is not None
            and len(prefixes) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
        else:
            query += _strings_to_query(prefixes) + node_query
            prefixes, is_exact = exact_strings or {""}, False
    return (prefixes, []) if is_exact else (None, query + _strings_to_query(prefixes))


def _analyze_node(opcode, argument) -> tuple[set[str] | None, TrigramQuery]:
    match opcode:
        case op.LITERAL:
            return _expand_char_class([(opcode, argument)]), []
        case op.IN:
            return _expand_char_class(argument), []
        case op.AT | op.ASSERT | op.ASSERT_NOT:
            return {""}, []
        case op.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case op.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[-1]]
            )
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([({""}, []), _analyze_sequence(body)])
            exact_strings, query = _analyze_sequence(list(body) * min(min_count, 3))
            return (
                (exact_strings, query)
                if min_count == max_count <= 3
                else (None, query + _strings_to_query(exact_strings))
            )
    return None, []


def _expand_char_class(members) -> set[str] | None:
    if any(opcode not in (op.LITERAL, op.RANGE) for opcode, _ in members):
        return None
    ranges = [
        value if opcode is op.RANGE else (value, value) for opcode, value in members
    ]
    if any(last > 127 for _, last in ranges):
        return None
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) <= MAX_CHAR_CLASS_SIZE else None


def _analyze_alternation(
    branches: list[tuple[set[str] | None, TrigramQuery]],
) -> tuple[set[str] | None, TrigramQuery]:
    if all(exact_strings is not None for exact_strings, _ in branches):
        return set().union(*(exact_strings for exact_strings, _ in branches)), []
    queries = [
        query + _strings_to_query(exact_strings) for exact_strings, query in branches
    ]
    if not all(queries):
        return None, []
    most_selective_clauses = (
        max(query, key=lambda clause: min(map(len, clause))) for query in queries
    )
    return None, [frozenset().union(*most_selective_clauses)]
