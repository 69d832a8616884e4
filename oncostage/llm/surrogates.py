"""Keyed PII pseudonymization: each entity gets one unique surrogate across the whole corpus.

An entity is a `kind` and a lowercase `value`. Candidate surrogates are derived from a secret, so they
can't be traced back without it. A candidate that collides with a real value in the corpus or another
entity's surrogate is rejected, and the entity is retried with a new one.
"""

from __future__ import annotations

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_substr,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from oncostage.errors import InputError
from oncostage.functions.collections import case_when, hashed_lookup, let, lookup
from oncostage.functions.text import or_empty
from oncostage.llm import pii_patterns as known
from oncostage.session import stored

# If a value still collides after this many attempts, its format is widened by one character per further attempt.
FORMAT_PRESERVING_ATTEMPTS = 8
MAX_ATTEMPTS = 64

_ENTITY_KEY_COLUMNS = ["kind", "value"]


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `value`) pair in `entities`."""
    if not secret:
        raise InputError("surrogates need a secret")
    originals = stored(entities.select(*_ENTITY_KEY_COLUMNS).distinct(), "entities")
    is_given_name = col("kind") == known.GIVEN_NAME.name
    name_surrogate = hashed_lookup(
        build_given_name_mapping(secret), col("value"), "string"
    )
    assigned_dfs = [
        originals.where(is_given_name).withColumn("surrogate", name_surrogate)
    ]
    pending = originals.where(~is_given_name)
    reserved = originals.withColumnRenamed("value", "surrogate")

    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _generate_candidate(secret, attempt)
        ).join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = stored(
            candidates.groupBy("kind", "surrogate").agg(F.min("value").alias("value")),
            "surrogates",
        )
        assigned_dfs.append(accepted)
        pending = stored(
            pending.join(accepted, _ENTITY_KEY_COLUMNS, "left_anti"),
            "colliding-entities",
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
        reserved = reserved.unionByName(accepted.drop("value"))
    raise InputError(
        f"{pending.count()} entities found no free surrogate in {MAX_ATTEMPTS} draws"
    )


def build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each given name to another name of the same script and gender.

    A large corpus contains every listed name, leaving none unused, so the mapping is a keyed cyclic permutation.
    """
    mapping = {}
    for names in known.GIVEN_NAMES.values():
        cycle = sorted(
            (name.lower() for name in names), key=lambda name: _derive_key(secret, name)
        )
        mapping.update(zip(cycle, cycle[1:] + cycle[:1]))
    return mapping


def _derive_key(secret: str, purpose: str) -> str:
    return hmac.new(secret.encode(), purpose.encode(), "sha256").hexdigest()


def _generate_candidate(secret: str, attempt: int) -> Column:
    kind = col("kind")
    extra_chars = max(attempt + 1 - FORMAT_PRESERVING_ATTEMPTS, 0)

    def generate_from_seed(seed: Column) -> Column:
        randomized = _randomize_preserving_format(seed, extra_chars)
        overrides = {
            known.IPV4: _generate_ipv4(seed, extra_chars > 0),
            known.CARD: let(randomized, _with_luhn_digit),
            known.IBAN: let(randomized, _with_iban_digits),
        }
        return case_when(
            ((kind == pii_kind.name, value) for pii_kind, value in overrides.items()),
            randomized,
        )

    return let(
        sha2(
            concat_ws(
                ":", lit(_derive_key(secret, f"draw {attempt}")), *_ENTITY_KEY_COLUMNS
            ),
            256,
        ),
        generate_from_seed,
    )


def _randomize_preserving_format(seed: Column, extra_chars: int) -> Column:
    """Randomize the letters and digits of `value`, preserving its prefix, suffix and common words."""
    value, kind = col("value"), col("kind")
    prefix = or_empty(
        regexp_substr(
            value,
            lookup(
                {pii_kind.name: f"^(?:{pii_kind.head})" for pii_kind in known.KINDS},
                kind,
            ),
        )
    )
    suffix = or_empty(
        regexp_substr(
            value,
            lookup(
                {pii_kind.name: f"(?:{pii_kind.tail})$" for pii_kind in known.KINDS},
                kind,
            ),
        )
    )
    body = substring(
        value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
    )
    is_hex = kind.isin(known.SECRET.name, known.IPV6.name) & body.rlike("^[0-9a-f:-]+$")
    token_pattern = lookup(
        {pii_kind.name: f"{pii_kind.common_words}|." for pii_kind in known.KINDS}, kind
    )
    tokens = regexp_extract_all(
        concat(repeat(left(body, lit(1)), extra_chars), body), token_pattern, 0
    )

    def randomize_tokens(use_hex: Column) -> Column:
        def randomize_token(token: Column, index: Column) -> Column:
            return when(length(token) > 1, token).otherwise(
                _randomize_character(token, xxhash64(seed, index), use_hex)
            )

        return transform(tokens, randomize_token)

    return concat(prefix, array_join(let(is_hex, randomize_tokens), ""), suffix)


def _randomize_character(
    character: Column, hash_value: Column, use_hex: Column
) -> Column:
    """Pick a character of the same class. Punctuation is preserved, and letters of unknown classes become Latin."""

    def pick_from(alphabet: Column) -> Column:
        return substring(
            alphabet, pmod(hash_value, length(alphabet)).cast("int") + 1, 1
        )

    def build_range_case(first: int, last: int) -> tuple[Column, Column]:
        code_point = lpad(
            F.hex(first + pmod(hash_value, lit(last - first + 1))), 4, "0"
        )
        return F.ascii(character).between(first, last), decode(
            unhex(code_point), "UTF-16BE"
        )

    hex_letters = lit(known.HEX_LETTERS)
    cases = [
        (use_hex & hex_letters.contains(character), pick_from(hex_letters)),
        *(
            (alphabet.contains(character), pick_from(alphabet))
            for alphabet in map(lit, known.CHARACTER_CLASSES)
        ),
        *(build_range_case(first, last) for first, last in known.LETTER_RANGES),
        (character.rlike(r"[\p{L}\p{N}]"), pick_from(hex_letters)),
    ]
    return case_when(cases, character)


def _generate_ipv4(seed: Column, any_width: bool) -> Column:
    """Generate an IPv4 address, preserving the digit count of each octet of `value` unless `any_width` is set."""

    def generate_octet(digits: Column, index: Column) -> Column:
        low = lit(0) if any_width else element_at(lit([0, 10, 100]), length(digits))
        high = (
            lit(256) if any_width else element_at(lit([10, 100, 256]), length(digits))
        )
        return (low + pmod(xxhash64(seed, index), high - low)).cast("string")

    return array_join(transform(split("value", r"\."), generate_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit of the card `number` with a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return when(product > 9, product - 9).otherwise(product)

    payload = left(number, length(number) - 1)
    terms = transform(split(reverse(payload), ""), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    """Recompute the two ISO 13616 check digits of `iban`, mapping letters to the numbers 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
