"""Parse untrusted bytes and text into typed values. Malformed input yields null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat,
    decode,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rpad,
    size,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from oncostage.functions.collections import let, lookup
from oncostage.functions.dates import parse_compact_date
from oncostage.functions.matches import find_all
from oncostage.functions.patterns import OPTIONAL_SPACE, SPACE
from oncostage.functions.text import empty_to_null, trim, trim_to_null
from oncostage.schemas import STRING_ARRAY

# Tokens that represent null, true and false in result files.
_NULL_TOKENS = ("null", "nan", "nat")
_TRUE_TOKENS = ("true", "1", "yes", "y", "oui")
_FALSE_TOKENS = ("false", "0", "no", "n", "non")

_NON_NULL_CELL = rf"(?is)\A{OPTIONAL_SPACE}(?!(?:{'|'.join(_NULL_TOKENS)}){OPTIONAL_SPACE}\z)(.*)(?<!{SPACE})"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMBER_PARTS = r"([+-]?)([0-9]*)\.?([0-9]*)[eE]?(.*)"
_ISO_DATE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Windows-1252 differs from Latin-1 only in bytes 0x80 to 0x9F, five of which it leaves undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", errors="ignore")
    for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED = "".join(
    latin1_char for latin1_char, cp1252_char in _CP1252.items() if cp1252_char
)
_CP1252_UNDEFINED = "".join(
    latin1_char for latin1_char, cp1252_char in _CP1252.items() if not cp1252_char
)


def detect_encoding(content: Column) -> Column:
    """Return the first of `utf-8`, `cp1252` and `latin-1` that can decode `content`."""
    return (
        when(is_valid_utf8(content.cast("string")), "utf-8")
        .when(decode(content, "ISO-8859-1").rlike(f"[{_CP1252_UNDEFINED}]"), "latin-1")
        .otherwise("cp1252")
    )


def decode_text(content: Column, encoding: Column) -> Column:
    """Decode `content` using the encoding from `detect_encoding`, stripping any UTF-8 byte-order mark."""
    latin1_text = decode(content, "ISO-8859-1")
    return (
        when(
            encoding == "utf-8", regexp_replace(content.cast("string"), "\\A\ufeff", "")
        )
        .when(
            encoding == "cp1252",
            translate(latin1_text, _CP1252_DEFINED, "".join(_CP1252.values())),
        )
        .otherwise(latin1_text)
    )


def is_json(text: Column, prefix: str = "") -> Column:
    """Check whether `text` is exactly one well-formed JSON value that starts with `prefix`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array followed by a sentinel that the parser must reach. The sentinel is a hash, so the text can't forge it.
    """
    sentinel = md5(text)
    wrapped_json = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    items = from_json(wrapped_json, STRING_ARRAY, _STRICT_JSON)
    is_single_value = let(
        items, lambda parsed: (size(parsed) == 2) & get(parsed, 1).contains(sentinel)
    )
    return coalesce(trim(text).startswith(prefix) & is_single_value, lit(False))


def parse_json(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse `text` as JSON with `schema`, rejecting single quotes, NaN and Infinity."""
    return from_json(text, schema, _STRICT_JSON)


def text_cell(cell: Column | str) -> Column:
    """Trim a cell, returning null if it is blank or a null token."""
    return empty_to_null(regexp_extract(cell, _NON_NULL_CELL, 1))


def flag_cell(text: Column) -> Column:
    """Parse a boolean written in English, in French or as 0 or 1."""
    return lookup(
        dict.fromkeys(_TRUE_TOKENS, "true") | dict.fromkeys(_FALSE_TOKENS, "false"),
        lower(text),
    ).cast("boolean")


def integer_cell(text: Column) -> Column:
    """Parse a decimal number as a 32-bit integer, truncating toward zero. Return null on overflow."""

    def truncate_to_int(number: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            regexp_extract(number, _NUMBER_PARTS, group) for group in range(1, 5)
        )
        decimal_position = length(integer_part) + coalesce(
            exponent.try_cast("int"), lit(0)
        )
        digits = rpad(concat(integer_part, fraction), decimal_position, "0")
        # The double is only used to handle extreme exponents. Digits are truncated as a string to avoid rounding.
        magnitude = F.abs(number.try_cast("double"))
        return when(magnitude < 0.5, 0).when(
            magnitude < 1e10, concat(sign, lit("0"), digits).try_cast("int")
        )

    fast_path = when(
        text.isNull() | text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int")
    )
    return fast_path.otherwise(let(regexp_substr(text, lit(_NUMBER)), truncate_to_int))


def date_cell(text: Column) -> Column:
    """Parse a date formatted as YYYYMMDD, YYYY-MM-DD or YYYY-MM-DD HH:MM:SS."""
    return parse_compact_date(regexp_replace(text, _ISO_DATE, "$1$2$3"))


def list_cell(text: Column) -> Column:
    """Parse a JSON array, falling back to splitting on pipes, semicolons and commas.

    Items are trimmed and empty ones dropped. Only JSON input can produce an empty array.
    """

    def clean_items(items: Column) -> Column:
        return array_compact(transform(items, trim_to_null))

    delimited_items = let(
        clean_items(find_all(text, "[^|;,]+")),
        lambda items: when(size(items) > 0, items),
    )
    return when(
        is_json(text, "["), clean_items(parse_json(text, STRING_ARRAY))
    ).otherwise(delimited_items)
