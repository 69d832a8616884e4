"""Extract regex matches, their positions and their context in time linear in the text length."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    transform,
    zip_with,
)

from oncostage.functions.collections import running_sum
from oncostage.functions.patterns import BY_CODE_POINT

# Neither a word character nor whitespace, so rules treat it like the end of the text.
_PADDING = "\x01"

# Safe as a delimiter because normalized text never contains a tab.
_MATCH_DELIMITER = "\t"


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract `group` from every non-overlapping match, left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_groups(match: Column, pattern: str, num_groups: int) -> Column:
    """Extract the first `num_groups` capture groups of a full match, lowercased. Unmatched groups are empty strings."""
    template = "|".join(f"${group}" for group in range(1, num_groups + 1))
    return split(lower(regexp_replace(match, rf"\A(?:{pattern})", template)), r"\|")


def split_keeping_matches(normalized_text: Column | str, pattern: str) -> Column:
    """Split normalized text into alternating unmatched and matched segments, starting and ending with an unmatched one.

    Spark's `split` recompiles its pattern for every row, so wrap the matches in a delimiter and split on that instead.
    """
    return split(
        regexp_replace(
            normalized_text, pattern, f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}"
        ),
        _MATCH_DELIMITER,
    )


def get_split_matches(segments: Column | str) -> Column:
    """Return the matched segments from the output of `split_keeping_matches`."""
    return F.filter(segments, lambda _, index: index % 2 == 1)


def get_split_match_starts(segments: Column | str) -> Column:
    """Return each match's 1-based start position in code points, followed by the position just past the text."""
    unmatched_ends = F.filter(
        running_sum(transform(segments, F.length)), lambda _, index: index % 2 == 0
    )
    return transform(unmatched_ends, lambda end: end + 1)


def find_start_positions(normalized_text: Column | str, pattern: str) -> Column:
    """Find the start positions of `pattern` in normalized text, as returned by `get_split_match_starts`."""
    return get_split_match_starts(split_keeping_matches(normalized_text, pattern))


def with_start_positions(records: Column | str, start_positions: Column) -> Column:
    """Add `start_pos` to an array of structs that has one entry per match."""
    return array_compact(
        zip_with(
            records,
            start_positions,
            lambda record, start: record.withField("start_pos", start),
        )
    )


@dataclass(frozen=True)
class MatchContextExtractor:
    """Extracts each match with `reach` characters of context on either side.

    The text is padded so that the match has the same offset in every excerpt. Narrower windows
    are then sliced from the excerpt, which avoids scanning from the start of a long text.
    """

    reach: int

    def excerpts(self, text: Column | str, pattern: str) -> Column:
        """Return one excerpt per match of `pattern`, which must not contain capture groups."""
        padding = lit(_PADDING * self.reach)
        context_pattern = f".{{{self.reach}}}"
        excerpt_pattern = rf"(?=({pattern}))(?s)(?<=(?=({context_pattern}\1{context_pattern})){context_pattern})\1{BY_CODE_POINT}"
        return find_all(concat(padding, text, padding), excerpt_pattern, 2)

    def lead(self, excerpt: Column, length: int) -> Column:
        """Return the `length` characters before the match."""
        return substring(excerpt, self.reach - length + 1, length)

    def window(self, excerpt: Column, before: int, after: int) -> Column:
        """Return the match with `before` characters of left context and `after` characters of right context."""
        return substring(
            excerpt,
            self.reach - before + 1,
            F.length(excerpt) - (2 * self.reach - before - after),
        )
