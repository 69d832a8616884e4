"""Replace personally identifiable information (PII) with realistic surrogates, using only DataFrame operations.

Detects email, IP and street addresses, phone, card, bank account and social security numbers, access
tokens and names. A name is detected by a title or a known given name, and each of its words is then
replaced wherever it appears capitalized in that document. All mentions of an entity get the same
surrogate across documents, preserving each mention's case and formatting.

The intermediate tables written to the shared folder map real values to their surrogates. Treat them as
being as sensitive as the input.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    overlay,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    zip_with,
)

from oncostage.functions.collections import case_when, struct_of
from oncostage.functions.text import or_empty
from oncostage.llm import pii_patterns as known
from oncostage.llm.corpus import select_keyed_rows, sanitize_text
from oncostage.llm.surrogates import assign_surrogates
from oncostage.operators.skew import Salting
from oncostage.session import stored

_GIVEN_NAMES = list(chain.from_iterable(known.GIVEN_NAMES.values()))
_NAME_WORD = r"\p{Lu}\p{L}{1,39}+"
_FAMILY_NAME = rf"(?:\p{{Lu}}['’])?{_NAME_WORD}(?:-{_NAME_WORD})?"
_GIVEN_NAME = f"(?:{'|'.join(_GIVEN_NAMES)})"
_TITLE = rf"(?:(?:{'|'.join(known.TITLES)})\.? ){{1,3}}"
_FULL_NAME = (
    rf"(?=\p{{Lu}}){known.WORD_START}(?:{_TITLE}|(?={_GIVEN_NAME}[ -]{_FAMILY_NAME}))"
    rf"((?:{_GIVEN_NAME}[ -]){{1,3}}{_FAMILY_NAME}|{_FAMILY_NAME}(?: {_FAMILY_NAME})?){known.WORD_END}"
)

_SEPARATOR_CHAR = r"[ ().-]"

# The country code is optional in North American phone numbers, so it is treated as formatting too.
_OPTIONAL_PREFIX = r"^\+1"


def find_entities(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention: the document's `row_key`, `place` (mention index), `spelling`, `kind` and `value`."""
    return _explode_mentions(_with_raw_mentions(docs))


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Return each input `row` as a struct, with its pseudonymized `text` and the PII `kinds` replaced, in order.

    The result is deterministic for a given corpus and `secret`. Text without PII is unchanged, and null
    text stays null. Long texts are not truncated. Rows with null or duplicate ids are rewritten
    independently, and duplicate rows are preserved.
    """
    scanned_docs = stored(_with_raw_mentions(docs), "searched")
    has_mentions = size("spellings") > 0
    segments = split(
        sanitize_text("row.text"), _mention_pattern(sanitize_text("row.text"))
    )
    rewritten_text = array_join(
        zip_with(
            segments,
            "edits.text",
            lambda segment, replacement: concat(segment, or_empty(replacement)),
        ),
        "",
    )

    # The replacements grow with the corpus and are never broadcast, so join only the rows that have mentions.
    changed_docs = scanned_docs.where(has_mentions).join(
        _build_replacements(_explode_mentions(scanned_docs), secret).hint("merge"),
        "row_key",
    )
    unchanged_docs = scanned_docs.where(~has_mentions).select(
        "row", "row.text", array()
    )
    return changed_docs.select(
        "row", rewritten_text.alias("text"), col("edits.kind").alias("kinds")
    ).union(unchanged_docs)


def replace_personal_data(
    docs: DataFrame, secret: str, length_column: str = "n_chars"
) -> DataFrame:
    """Return `docs` with `text` pseudonymized. If `length_column` exists, recompute it for the changed rows."""
    updated_row = col("row").withField("text", col("text"))
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, length("text").cast(docs.schema[length_column].dataType)
        )
    output_row = when(size("kinds") > 0, updated_row).otherwise(col("row"))
    return pseudonymize(docs, secret).select(output_row.alias("row")).select("row.*")


def _with_raw_mentions(docs: DataFrame) -> DataFrame:
    text = sanitize_text("row.text")
    return select_keyed_rows(docs).withColumn(
        "spellings", regexp_extract_all(text, _mention_pattern(text), 0)
    )


def _explode_mentions(scanned_docs: DataFrame) -> DataFrame:
    spelling = col("spelling")
    format_rules = (
        (spelling.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in known.FORMATTED_KINDS
    )
    name_rules = [
        (
            lower(spelling).isin([name.lower() for name in _GIVEN_NAMES]),
            known.GIVEN_NAME.name,
        ),
        (
            spelling.rlike(f"^(?!{known.SECRET.pattern}){_NAME_WORD}$"),
            known.FAMILY_NAME.name,
        ),
    ]
    normalized = when(
        _is_grouped(),
        regexp_replace(spelling, f"{_OPTIONAL_PREFIX}|{_SEPARATOR_CHAR}", ""),
    ).otherwise(spelling)
    return (
        scanned_docs.select(
            "row_key", posexplode_outer("spellings").alias("place", "spelling")
        )
        .dropna(subset="place")
        .withColumn("kind", case_when([*format_rules, *name_rules], known.SECRET.name))
        .withColumn("value", lower(normalized))
    )


def _build_replacements(mentions: DataFrame, secret: str) -> DataFrame:
    """Collect the `kind` and replacement `text` of each mention per `row_key`, in document order."""
    entity_key = concat_ws(":", "kind", "value").alias("entity")
    mentions = stored(mentions.select("*", entity_key), "mentions")
    surrogates = assign_surrogates(mentions, secret).select(entity_key, "surrogate")
    joined = Salting.measure(mentions, "entity", "row_key").join(
        mentions, surrogates, "inner"
    )
    edit = struct_of(place=col("place"), kind=col("kind"), text=_format_surrogate())
    return joined.groupBy("row_key").agg(sort_array(collect_set(edit)).alias("edits"))


def _mention_pattern(text: Column) -> Column:
    """Build a per-document regex that matches the fixed PII formats and each word of the names detected in `text`."""
    full_names = array_join(regexp_extract_all(text, lit(_FULL_NAME), 1), " ")
    name_words = array_distinct(regexp_extract_all(full_names, lit(_NAME_WORD), 0))
    name_pattern = array_join(array_append(name_words, "(?!)"), "|")
    format_pattern = "|".join(
        kind.pattern for kind in (*known.FORMATTED_KINDS, known.SECRET)
    )
    return concat(
        lit(rf"{known.WORD_START}(?:{format_pattern}|(?=\p{{Lu}})(?iu:"),
        name_pattern,
        lit(f")){known.WORD_END}"),
    )


def _is_grouped() -> Column:
    return col("kind").isin([kind.name for kind in known.KINDS if kind.grouped])


def _format_surrogate() -> Column:
    """Format `surrogate` to match the separators and case of the mention's original `spelling`."""
    spelling = col("spelling")
    surrogate = col("surrogate")
    original_chars = split(spelling, "")

    def insert_separator(acc: Column, separator: Column) -> Column:
        return overlay(acc, separator["character"], separator["place"] + 1, 0)

    def match_case(new_char: Column, original_char: Column) -> Column:
        return when(original_char != lower(original_char), upper(new_char)).otherwise(
            new_char
        )

    indexed_chars = transform(
        original_chars, lambda char, index: struct_of(character=char, place=index)
    )
    prefixed = concat(regexp_extract(spelling, _OPTIONAL_PREFIX, 0), surrogate)
    with_separators = aggregate(
        F.filter(
            indexed_chars, lambda entry: entry["character"].rlike(_SEPARATOR_CHAR)
        ),
        prefixed,
        insert_separator,
    )
    formatted = when(_is_grouped(), with_separators).otherwise(surrogate)
    case_matched = array_join(
        zip_with(split(formatted, ""), original_chars, match_case), ""
    )
    is_uppercase = (spelling == upper(spelling)) & (spelling != lower(spelling))
    return when(is_uppercase, upper(formatted)).otherwise(case_matched)
