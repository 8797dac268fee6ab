"""A trigram index over texts, and translation of regular expressions into Boolean index queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are taken from the
UTF-8 bytes with A-Z lowercased. A query may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Self

import numpy as np
import pyarrow as pa

from rollbook.llm import batches

# Maximum number of literal expansions of a subpattern. Beyond this, it adds no constraint.
MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset["int | Query"]

    @property
    def is_trivial(self) -> bool:
        return self.needs_all and not self.parts

    def trigrams(self) -> set[int]:
        return set().union(
            *(p.trigrams() if isinstance(p, Query) else {p} for p in self.parts)
        )


@dataclass(frozen=True)
class Postings:
    """An inverted index from sorted `trigrams` to the sorted `rows` of texts containing each."""

    trigrams: np.ndarray
    rows: pa.ListArray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array, only: np.ndarray | None = None) -> Self:
        """Index a chunk of texts, optionally limited to trigrams set in the lookup table `only`."""
        data, offsets = batches.concat_bytes(texts)
        codes = (batches.uint64_windows(data.lower())[:-1] & 0xFFFFFF).view(np.int64)
        positions = (
            np.arange(len(codes)) if only is None else np.flatnonzero(only[codes])
        )
        pairs = np.sort(
            codes[positions] << 32 | np.searchsorted(offsets, positions, "right") - 1
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        group_starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        rows = batches.list_array(
            np.append(group_starts, len(pairs)), pairs.astype(np.int32)
        )
        return cls((pairs[group_starts] >> 32).astype(np.int32), rows, len(texts))

    def candidates(self, query: Query | int) -> np.ndarray:
        """Return the rows that satisfy a query, intersecting the shortest posting lists first."""
        if not isinstance(query, Query):
            start, end = np.searchsorted(self.trigrams, [query, query + 1])
            return self.rows[start:end].flatten().to_numpy()
        if query.is_trivial:
            return np.arange(self.n_texts)
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        return reduce(np.intersect1d if query.needs_all else np.union1d, posting_lists)


def trigram_query(pattern: str) -> Query:
    """Build the query a text must satisfy to contain a match for `pattern` under `re.ASCII`."""
    return _sequence_query(syntax.parse(pattern, re.ASCII))


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(query for query in queries if not query.is_trivial))


def _any_of(queries: list[Query]) -> Query:
    is_trivial = any(query.is_trivial for query in queries)
    return _all_of([]) if is_trivial else Query(False, frozenset(queries))


def _contains_any_literal(literals: set[bytes]) -> Query:
    def build_literal_query(literal: bytes) -> Query:
        codes = (
            int.from_bytes(literal[i : i + 3], "little")
            for i in range(len(literal) - 2)
        )
        return Query(True, frozenset(codes))

    return _any_of([build_literal_query(literal) for literal in literals])


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Greedily expand consecutive nodes into literal sets, and require one literal from each set."""
    clauses, literals = [], {b""}
    for opcode, argument in _unroll_nodes(nodes):
        expansions = _expand_literals(opcode, argument)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        clauses.append(_contains_any_literal(literals))
        if opcode == syntax.BRANCH and not expansions:
            clauses.append(_any_of([_sequence_query(branch) for branch in argument[1]]))
        literals = expansions or {b""}
    return _all_of([*clauses, _contains_any_literal(literals)])


def _unroll_nodes(nodes: Iterable[tuple]) -> Iterator[tuple]:
    """Flatten groups, rewrite optional nodes as branches, and unroll the first few repetitions."""
    for opcode, argument in nodes:
        if opcode == syntax.SUBPATTERN and not argument[1] & re.UNICODE:
            yield from _unroll_nodes(argument[3])
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                yield syntax.BRANCH, (None, [[], body])
                continue
            copies = min(min_repeats, 3)
            yield from list(_unroll_nodes(body)) * copies
            if max_repeats > copies:
                yield syntax.ANY, None
        else:
            yield opcode, argument


def _expand_literals(opcode, argument) -> set[bytes] | None:
    """Return all literals a node can match, lowercased, or None if they are unknown or too many."""
    if opcode == syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").lower()}
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode == syntax.RANGE and argument[1] - argument[0] < MAX_EXPANSIONS:
        alternatives = [
            _expand_literals(syntax.LITERAL, c)
            for c in range(argument[0], argument[1] + 1)
        ]
    elif opcode == syntax.IN:
        alternatives = [_expand_literals(*member) for member in argument]
    elif opcode == syntax.BRANCH:
        branches = (
            [_expand_literals(*node) for node in _unroll_nodes(branch)]
            for branch in argument[1]
        )
        alternatives = [
            reduce(_concat_expansions, branch, {b""}) for branch in branches
        ]
    else:
        return None
    if (
        None in alternatives
        or len(expansions := set().union(*alternatives)) > MAX_EXPANSIONS
    ):
        return None
    return expansions


def _concat_expansions(
    heads: set[bytes] | None, tails: set[bytes] | None
) -> set[bytes] | None:
    if heads and tails and len(heads) * len(tails) <= MAX_EXPANSIONS:
        return {head + tail for head in heads for tail in tails}
    return None
