"""Text cleaning functions. Whitespace always means Unicode whitespace, including no-break spaces."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    when,
)

from oncostage.functions.patterns import SPACES

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Replacements for PDF text extraction artefacts: no-break space, soft hyphen, two ligatures,
# carriage return and tab.
_CHAR_REPLACEMENTS = {
    "\xa0": " ",
    "\xad": "",
    "\ufb01": "fi",
    "\ufb02": "fl",
    "\r": "\n",
    "\t": " ",
}


def null_string() -> Column:
    """Return a string-typed null literal, for use where Spark can't infer the type."""
    return lit(None).cast("string")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace from `text`."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim `text`, returning null if the result is empty."""
    return empty_to_null(trim(text))


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first of `texts` that is neither null nor empty."""
    return coalesce(*map(empty_to_null, texts))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(regexp_replace(text, SPACES, " "))


def contains_any(text: Column, *substrings: str) -> Column:
    """Check whether `text` contains any of `substrings`, ignoring word boundaries."""
    return reduce(or_, map(text.contains, substrings))


def normalize(text: Column | str) -> Column:
    """Replace PDF artefacts and collapse repeated spaces, preserving case, accents and line breaks."""
    text = cleaned = or_empty(text)
    for artefact, replacement in _CHAR_REPLACEMENTS.items():
        cleaned = replace(cleaned, lit(artefact), lit(replacement))
    return when(
        contains_any(text, *_CHAR_REPLACEMENTS, "  "),
        regexp_replace(cleaned, "  +", " "),
    ).otherwise(text)


def fold_case(text: Column | str) -> Column:
    """Lowercase `text`, preserving character offsets.

    The dotted capital I is replaced first, as it is the only character that gets longer when lowercased.
    """
    return lower(replace(text, lit("\u0130"), lit("I")))
