"""Document quality rules: thresholds on counts and ratios, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from oncostage.functions.collections import let, struct_of
from oncostage.llm.corpus import NON_WHITESPACE_TOKEN, sanitize_text, extract_words

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"a an and are as at be but by for from have in is it not of on or that the this to was with".split(),
    *"au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une".split(),
    *"als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    *"al con de del el en es la las lo los no para por que se su un una y".split(),
)

REPEAT_WINDOW = 3

_START_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """A named rule that bounds the metric `count`, or the ratio `count` / `per` if `per` is set."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the `counts` struct violates the rule. Values equal to a bound pass."""
        denominator = counts[self.per] if self.per else lit(1)
        too_low = (
            lit(False)
            if self.least is None
            else counts[self.count] < denominator * self.least
        )
        too_high = (
            lit(False)
            if self.most is None
            else counts[self.count] > denominator * self.most
        )
        return too_low | too_high


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", per="n_words", most=0.5)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("odd_word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("many_symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("many_non_words", "n_letterless_words", per="n_words", most=0.2),
    QualityRule("mostly_capitals", "n_capitals", per="word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("mostly_bullets", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the quality metrics, `broken_rules` and a `kept` flag for each row.

    Rows are evaluated independently, regardless of ids or duplicates. Null or empty text has zero counts
    and fails as too short. There is no maximum length. Other columns are ignored.
    """
    return docs.select(
        "doc_id", inline(array(_evaluate_rules(rules, stop_words)))
    ).select(
        "doc_id", "counts.*", "broken_rules", (size("broken_rules") == 0).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    return docs.where(size(_evaluate_rules(rules, stop_words)["broken_rules"]) == 0)


def _evaluate_rules(rules: Sequence[QualityRule], stop_words: Sequence[str]) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return struct_of(counts=counts, broken_rules=array_compact(violations))

    def compute_metrics(text: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_TOKEN)
        )
        parts = struct_of(words=extract_words(text), lines=lines)
        return let(
            parts,
            lambda parsed: _quality_metrics(
                text, parsed["words"], parsed["lines"], stop_words
            ),
        )

    return let(let(sanitize_text(), compute_metrics), apply_rules)


def _quality_metrics(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": size(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(set(stop_words))))
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct_of(**{name: count.cast("long") for name, count in counts.items()})


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorts all n-grams by hash to find candidate duplicates, then sorts those by their words to confirm them.
    """
    offsets = range(REPEAT_WINDOW)

    def hash_ngrams(word_hashes: Column) -> Column:
        def pack_hash_and_start(_: Column, start: Column) -> Column:
            parts = (
                shiftleft(get(word_hashes, start + offset), _START_BITS + offset)
                for offset in offsets
            )
            return coalesce(
                reduce(
                    lambda acc, part: acc.bitwiseXOR(part), parts, start.cast("long")
                ),
                lit(0),
            )

        num_ngrams = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
        return transform(F.slice(word_hashes, 1, num_ngrams), pack_hash_and_start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        # Inside a lambda, `slice` would copy all the words for each n-gram.
        return struct_of(
            words=array(*(get(words, start + offset) for offset in offsets)),
            start=start,
        )

    hashed_ngrams = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    candidates = _keep_duplicates(
        hashed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    duplicates = _keep_duplicates(
        transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    word_positions = transform(
        duplicates,
        lambda ngram: array(*(ngram["start"] + offset for offset in offsets)),
    )
    return size(array_distinct(flatten(word_positions)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. `key` must be the items' leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)
