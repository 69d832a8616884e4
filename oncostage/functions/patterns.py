"""Building blocks for the Java regular expressions that Spark runs over report text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

# Java lookbehinds count code points rather than UTF-16 units only if the pattern contains a
# character above U+FFFF. Including one such letter enables that behavior.
_ASTRAL_LETTER = "\U00010400"
BY_CODE_POINT = f"{_ASTRAL_LETTER}{{0}}"

# Defined explicitly because Java's \b and \w classify superscripts and combining accents differently from this class.
WORD_CHAR = rf"[\p{{L}}\p{{N}}_{_ASTRAL_LETTER}]"
WORD_START = f"(?<!{WORD_CHAR})"
WORD_END = f"(?!{WORD_CHAR})"

SPACE = r"\p{IsWhite_Space}"
SPACES = f"{SPACE}++"
OPTIONAL_SPACE = f"{SPACE}*+"

ANY_CHAR = "(?s:.)"
NON_NEWLINE_CHAR = r"[^\n]"
NEVER_MATCH = "(?!)"

_PREFILTER_LENGTH = 3


class Term(NamedTuple):
    """A lowercase search term and the word boundaries it requires (`both`, `start` or `none`)."""

    text: str
    edges: str


def is_word_character(character: str) -> bool:
    """Check whether `character` is alphanumeric or an underscore."""
    return character.isalnum() or character == "_"


def sequence_pattern(*patterns: str, gap: int, between: str = ANY_CHAR) -> str:
    """Build a regex that matches `patterns` in order, each at most `gap` characters after the previous one."""
    return f"{between}{{0,{gap}}}?".join(patterns)


def either_order_pattern(first: str, second: str, *, gap: int) -> str:
    """Build a regex that matches two patterns in either order, at most `gap` characters apart."""
    return f"{sequence_pattern(first, second, gap=gap)}|{sequence_pattern(second, first, gap=gap)}"


def longest_term_pattern(terms: Iterable[Term]) -> str:
    """Build a regex that matches the longest of `terms` at a position. A space matches any run of whitespace.

    The regex starts with a prefilter: one character class for each of the first few characters. This is Java's
    cheapest check, and it rejects nearly every position before word boundaries or terms are evaluated.
    """
    terms = set(terms)
    if not terms:
        return NEVER_MATCH
    prefix_length = min(
        _PREFILTER_LENGTH, *(len(term.text.split()[0]) for term in terms)
    )
    prefilter = "".join(
        _char_class({term.text[index] for term in terms})
        for index in range(prefix_length)
    )

    def build_suffix_path(term: Term) -> tuple[str, ...]:
        return (
            f"(?<={re.escape(term.text[:prefix_length])})",
            *_steps(term)[prefix_length:],
        )

    def build_start_boundary(term: Term) -> str:
        return f"(?<{'!' if is_word_character(term.text[0]) else '='}{WORD_CHAR}.{{{prefix_length}}})"

    anchored_paths = {
        (build_start_boundary(term), *build_suffix_path(term)) for term in terms
    }
    unanchored_paths = {
        build_suffix_path(term) for term in terms if term.edges == "none"
    }
    return f"{prefilter}(?>{'|'.join(_trie_pattern(paths) for paths in (anchored_paths, unanchored_paths) if paths)})"


def word_start_term_pattern(terms: Iterable[Term]) -> str:
    """Build a regex that matches the character before any of `terms` at a word start, capturing the longest term.

    Shared prefixes are factored into a trie, so the cost per word is nearly independent of the number of terms.
    """
    paths = {_steps(term) for term in terms}
    return f"[^a-z]{WORD_START}(?=({_trie_pattern(paths) if paths else NEVER_MATCH}))"


def _char_class(characters: set[str]) -> str:
    return f"[{re.escape(''.join(sorted(characters)))}]"


def _steps(term: Term) -> tuple[str, ...]:
    """Return one regex fragment per character of `term`, then its end boundary assertion (empty if not required)."""
    char_patterns = (
        SPACES if character == " " else re.escape(character) for character in term.text
    )
    end_boundary = WORD_END if is_word_character(term.text[-1]) else f"(?={WORD_CHAR})"
    return (*char_patterns, end_boundary if term.edges == "both" else "")


def _trie_pattern(paths: set[tuple[str, ...]]) -> str:
    """Build a trie-structured alternation of `paths` that tries longer matches first."""
    suffixes_by_prefix = defaultdict(set)
    for path in paths:
        if len(path) > 1:
            suffixes_by_prefix[path[0]].add(path[1:])
    alternatives = [
        prefix + _trie_pattern(suffixes)
        for prefix, suffixes in sorted(suffixes_by_prefix.items())
    ]
    alternatives += sorted(path[0] for path in paths if len(path) == 1)
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )
