"""The clinical vocabulary that configures the text rules, compiled to column expressions."""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    col,
    concat,
    flatten,
    lit,
    regexp_replace,
    transform,
)

from oncostage.errors import InputError
from oncostage.functions.collections import collection_literal, hashed_lookup
from oncostage.functions.matches import find_all
from oncostage.functions.patterns import (
    SPACES,
    Term,
    is_word_character,
    longest_term_pattern,
    word_start_term_pattern,
)

# The vocabulary is embedded in the query plan and serialized to every task, so its size is capped.
MAX_TERMS = 50_000
MAX_TERM_LENGTH = 250

_BOUNDARY_MODES = ("both", "start", "none")


class Vocabulary:
    """A mapping from concepts, such as `negation` or `lobular`, to their search terms.

    A *mention* of a concept is a leftmost-longest, non-overlapping match of its terms. Matching is
    accent-sensitive and case-insensitive, and a concept without terms never matches. Patterns
    expect text normalized with `fold_case`.
    """

    def __init__(self, entries: Iterable[tuple[str, str, str]]) -> None:
        """Build from `(concept, term, edges)` entries; `edges` is the word boundary mode: `both`, `start` or `none`."""
        self._terms: dict[str, set[Term]] = {}
        for concept, raw_term, boundary_mode in entries:
            text = " ".join((raw_term or "").lower().split())
            if (
                boundary_mode not in _BOUNDARY_MODES
                or not 0 < len(text) <= MAX_TERM_LENGTH
            ):
                raise InputError(
                    f"unusable term for {concept}: {raw_term!r} with edges {boundary_mode!r}"
                )
            self._terms.setdefault(concept, set()).add(Term(text, boundary_mode))
        self._scanned = {
            term
            for terms in self._terms.values()
            for term in terms
            if _requires_word_start(term)
        }

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self._terms == other._terms

    def __hash__(self) -> int:
        return hash(frozenset(self._terms))

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> Vocabulary:
        """Load a table of `concept`, `term` and `edges`, raising `InputError` if it exceeds `MAX_TERMS` rows."""
        entries = terms_df.select("concept", "term", "edges").take(MAX_TERMS + 1)
        if len(entries) > MAX_TERMS:
            raise InputError(f"the vocabulary has more than {MAX_TERMS} terms")
        return cls(entries)

    @property
    def concepts(self) -> list[str]:
        """The sorted names of all concepts."""
        return sorted(self._terms)

    def restricted_to(self, *concepts: str) -> Vocabulary:
        """Return a vocabulary containing only `concepts`, which makes scanning faster."""
        return Vocabulary(
            (concept, term.text, term.edges)
            for concept in concepts
            for term in self._terms_of(concept)
        )

    def pattern(self, *concepts: str) -> str:
        """Return a regex, without capturing groups, that matches a mention of any of `concepts`."""
        return longest_term_pattern(
            term for concept in concepts for term in self._terms_of(concept)
        )

    def found_in(self, text: Column, *concepts: str) -> Column:
        """Return whether a short text, such as a label or an excerpt, mentions any of `concepts`."""
        return text.rlike(self.pattern(*concepts))

    def scan(self, text: Column | str) -> Column:
        """Return the concepts that `text` may mention, using a single regex pass.

        The pass captures the longest term starting at each word boundary. Any other term matching
        there is a prefix of that one, so a static lookup table gives all their concepts.
        """
        concepts_by_term = self._implied_concepts()
        matches = array_distinct(
            find_all(concat(lit(" "), text), word_start_term_pattern(self._scanned), 1)
        )
        matched_terms = transform(
            matches, lambda match: regexp_replace(match, SPACES, " ")
        )
        return flatten(
            transform(
                matched_terms,
                lambda term: hashed_lookup(concepts_by_term, term, "array<string>"),
            )
        )

    def candidates(self) -> Column:
        """Return the distinct concepts that a tagged report may mention."""
        unscanned = [
            concept
            for concept in self.concepts
            if not self._terms[concept] <= self._scanned
        ]
        return array_union("concepts", collection_literal(unscanned, "array<string>"))

    def holds(self, *concepts: str) -> Column:
        """Return whether a report mentions any of `concepts`. Requires the columns added by `tag_concepts`."""
        return reduce(or_, map(self._holds, concepts))

    def _terms_of(self, concept: str) -> set[Term]:
        if concept not in self._terms:
            warnings.warn(
                f"the vocabulary has no term for {concept!r}, so no text will mention it",
                stacklevel=1,
            )
        return self._terms.get(concept, set())

    def _holds(self, concept: str) -> Column:
        terms = self._terms_of(concept)
        if not terms <= self._scanned:
            return self.found_in(col("folded"), concept)
        is_tagged = array_contains("concepts", concept)
        # The scan can't distinguish a whole-word term from another concept's prefix term with the same text.
        if any(
            term.edges == "both" and Term(term.text, "start") in self._scanned
            for term in terms
        ):
            return is_tagged & self.found_in(col("folded"), concept)
        return is_tagged

    def _implied_concepts(self) -> dict[str, list[str]]:
        """Map each scanned term's text to the concepts that have a term matching a prefix of it."""
        concepts_by_term = defaultdict(set)
        for concept, terms in self._terms.items():
            for term in terms:
                concepts_by_term[term].add(concept)
        return {
            text: sorted(
                {
                    concept
                    for term in _prefix_terms(text)
                    for concept in concepts_by_term.get(term, ())
                }
            )
            for text in sorted({term.text for term in self._scanned})
        }


def _requires_word_start(term: Term) -> bool:
    return term.edges != "none" and is_word_character(term.text[0])


def _prefix_terms(text: str) -> Iterable[Term]:
    """Yield every term that would match at the start of `text`."""
    for end in range(1, len(text) + 1):
        yield Term(text[:end], "start")
        if end == len(text) or is_word_character(text[end - 1]) != is_word_character(
            text[end]
        ):
            yield Term(text[:end], "both")
