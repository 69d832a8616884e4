"""Parse TNM notation in free text: standalone tokens, full expressions and their clinical context.

A token consists of a prefix, an axis (tumour, node or metastasis) and a category, as in `ypT1c`. In a prefix,
`c` means clinical, `p` pathologic, `y` post-treatment and `r` recurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    reverse,
    transform,
    when,
)

from oncostage.functions.collections import array_max_by, let, struct_of
from oncostage.functions.matches import find_all, extract_groups
from oncostage.functions.patterns import ANY_CHAR, OPTIONAL_SPACE, SPACE, WORD_END
from oncostage.functions.text import empty_to_null, collapse_whitespace

# Regex fragments for the categories of each axis, the prefix letters and the token separators.
T_CATEGORY = "(?:is|x|0|1mi|[123][abc]?|4[abcd]?)"
N_CATEGORY = "(?:x|0|1mi|1sn|[13][abc]?|2[ab]?)"
M_CATEGORY = "(?:x|0|1[abcd]?)"
_PREFIX_LETTERS = "[cpyrai]{0,4}"
_PREFIX = f"({_PREFIX_LETTERS})"
SEPARATOR = f"{OPTIONAL_SPACE}[/,;:=-]?{OPTIONAL_SPACE}"

# Anything other than an ASCII letter or digit counts as a token boundary.
TOKEN_START = r"(?<!\p{Alnum})(?i)"
TOKEN_END = r"(?!\p{Alnum})"

_VALUE = f"(t{T_CATEGORY}|n{N_CATEGORY}|m{M_CATEGORY})"
_MRI_SUFFIX = rf"[{SPACE},;:()\\/-]{{0,12}}irm{WORD_END}"
STANDALONE_TOKEN = f"{TOKEN_START}{_PREFIX}{_VALUE}{TOKEN_END}({_MRI_SUFFIX})?"

_T = f"{TOKEN_START}{_PREFIX}(t{T_CATEGORY})"
_N = f"{_PREFIX}(n{N_CATEGORY})"
# The strict form accepts an M with no category, so "T2 N0 mais" parses with `m` as its M value.
STRICT_FORM = f"{_T}{SEPARATOR}{_N}{SEPARATOR}(?:{_PREFIX}(m{M_CATEGORY}?))?"
LOOSE_FORM = f"{_T}{ANY_CHAR}{{0,120}}?{_N}{ANY_CHAR}{{0,80}}?{_PREFIX}(m{M_CATEGORY})"

POST_TREATMENT = "post_treatment"


def axis_anchored_pattern(pattern: str, axes: str) -> str:
    """Build a faster equivalent of `STANDALONE_TOKEN` or `STRICT_FORM` that captures the match in group 1.

    The regex scans for a letter in `axes` followed by a category, which is rare, and only then looks behind
    over the prefix to try `pattern`. Unlike `LOOSE_FORM` matches, matches of these two patterns can't overlap.
    """
    return (
        f"(?i)[{axes}][xi0-4](?<=[x0-4]|ti(?=s))(?<=(?=({pattern})){_PREFIX_LETTERS}..)"
    )


def extract_standalone_tokens(text: Column | str) -> Column:
    """Extract standalone tokens as structs of `prefix`, `value` and `before_irm` (followed by "IRM", i.e. MRI)."""

    def build_token(groups: Column) -> Column:
        return struct_of(prefix=groups[0], value=groups[1], before_irm=groups[2] != "")

    matches = find_all(text, axis_anchored_pattern(STANDALONE_TOKEN, "tnm"), 1)
    return transform(
        transform(matches, lambda match: extract_groups(match, STANDALONE_TOKEN, 3)),
        build_token,
    )


def is_post_treatment(prefix: Column) -> Column:
    """Whether prefix letters place a finding after treatment or at recurrence."""
    return prefix.rlike("[yr]")


def _build_tnm_struct(
    match: Column, t_prefix: Column, t: Column, groups: Column
) -> Column:
    prefixes = concat(t_prefix, groups[2], groups[4])
    return struct_of(
        raw=collapse_whitespace(match),
        t=t,
        n=groups[3],
        m=empty_to_null(groups[5]),
        prefixes=prefixes,
    )


def read_strict(match: Column) -> Column:
    """Parse a `STRICT_FORM` match into a struct of `raw`, `t`, `n`, `m` (null if absent) and `prefixes`."""
    return let(
        extract_groups(match, STRICT_FORM, 6),
        lambda groups: _build_tnm_struct(match, groups[0], groups[1], groups),
    )


def read_loose(match: Column) -> Column:
    """Parse a `LOOSE_FORM` match into the same struct as `read_strict`.

    T is taken from the last standalone T token, preferring tokens followed by "IRM".
    """
    t_tokens = F.filter(
        extract_standalone_tokens(collapse_whitespace(match)),
        lambda token: token["value"].startswith("t"),
    )
    last_t = array_max_by(reverse(t_tokens), lambda token: [token["before_irm"]])

    def build_expression(parts: Column) -> Column:
        groups, token = parts["groups"], parts["last_t"]
        return _build_tnm_struct(
            match,
            coalesce(token["prefix"], groups[0]),
            coalesce(token["value"], groups[1]),
            groups,
        )

    return let(
        struct_of(groups=extract_groups(match, LOOSE_FORM, 6), last_t=last_t),
        build_expression,
    )


def tnm_context(prefixes: Column) -> Column:
    """Classify `prefixes` as `clinical`, `pathologic`, `unknown` or one of the three `post_treatment` contexts."""
    basis = when(prefixes.contains("p"), "pathologic").when(
        prefixes.contains("c"), "clinical"
    )
    post_treatment_context = concat_ws("_", lit(POST_TREATMENT), basis)
    return when(is_post_treatment(prefixes), post_treatment_context).otherwise(
        coalesce(basis, lit("unknown"))
    )


def has_post_treatment_token(raw: Column) -> Column:
    """Check whether an expression contains a `y`-prefixed token, even one split by whitespace or punctuation."""
    return regexp_replace(raw, f"[{SPACE}._/,:;()-]+", "").rlike(
        f"(?i)y[pc]?i?{_VALUE}"
    )
