"""Find concept mentions by brute force, matching every term at every possible offset."""

import re
import unicodedata
from collections import defaultdict
from itertools import product

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def strip(text):
    return (text or "").strip(WHITESPACE)


def is_word_char_at(text, index):
    return 0 <= index < len(text) and (
        text[index] == "_" or unicodedata.category(text[index])[0] in "LN"
    )


def is_word_boundary(text, index):
    return is_word_char_at(text, index - 1) != is_word_char_at(text, index)


def to_lowercase(text):
    return text.replace("İ", "i").lower()


def find_overlapping_matches(pattern, text):
    """Yield a match for every offset where `pattern` matches, including overlapping matches."""
    compiled, position = re.compile(pattern), 0
    while match := compiled.search(text, position):
        yield match
        position = match.start() + 1


def remove_overlaps(spans):
    """Select non-overlapping `(start, end, ...)` spans using the leftmost-longest rule."""
    selected = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not selected or span[0] >= selected[-1][1]:
            selected.append(span)
    return selected


class TermMatcher:
    def __init__(self, entries):
        self.by_concept = defaultdict(list)
        for concept, term, boundary_mode in entries:
            pattern = re.compile(f"[{WHITESPACE}]+".join(map(re.escape, term.split())))
            self.by_concept[concept].append((term.split()[0], pattern, boundary_mode))


class Text:
    def __init__(self, terms, text):
        self.terms = terms
        self.text = text
        self.low = to_lowercase(text)
        self._mentions = {}

    def mentions(self, concept):
        if concept not in self._mentions:
            self._mentions[concept] = remove_overlaps(
                match.span()
                for first_word, pattern, boundary_mode in self.terms.by_concept.get(
                    concept, ()
                )
                if first_word in self.low
                for match in find_overlapping_matches(pattern, self.low)
                if boundary_mode == "none" or is_word_boundary(self.low, match.start())
                if boundary_mode != "both" or is_word_boundary(self.low, match.end())
            )
        return self._mentions[concept]

    def has(self, *concepts):
        return any(self.mentions(concept) for concept in concepts)

    def window(self, span, before, after):
        return Text(self.terms, self.text[max(0, span[0] - before) : span[1] + after])

    def lead(self, span, length):
        return self.window((span[0], span[0]), length, 0)

    def close(self, end, start, max_gap, stop_chars=""):
        return 0 <= start - end <= max_gap and not set(stop_chars) & set(
            self.text[end:start]
        )

    def chain(self, concepts, max_gap, stop_chars=""):
        """Return whether `concepts` occur in order, at most `max_gap` characters apart, with no `stop_chars` between."""
        matched_spans = self.mentions(concepts[0])
        for concept in concepts[1:]:
            pairs = product(matched_spans, self.mentions(concept))
            matched_spans = {
                span
                for prev_span, span in pairs
                if self.close(prev_span[1], span[0], max_gap, stop_chars)
            }
        return bool(matched_spans)

    def pair(self, first, second, max_gap):
        return self.chain([first, second], max_gap) or self.chain(
            [second, first], max_gap
        )

    def values(self, pattern, require_word_boundary=True):
        """Return `(start, value)` for each match of `pattern`, whose only capture group is the value."""
        matches = find_overlapping_matches(pattern, self.low)
        return [
            (match.start(), match[1])
            for match in matches
            if not require_word_boundary or is_word_boundary(self.low, match.start())
        ]

    def taken(self, concept, values, max_gap, stop_chars=""):
        """Yield the first of `values` within `max_gap` characters after each mention of `concept`."""
        for _, end in self.mentions(concept):
            yield from [
                value
                for start, value in values
                if self.close(end, start, max_gap, stop_chars)
            ][:1]
