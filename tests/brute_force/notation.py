"""Parse TNM notation by brute force, trying every token variant, longest first."""

import re
from itertools import product

from tests.brute_force import stages
from tests.brute_force.mentions import (
    WHITESPACE,
    is_word_boundary,
    find_overlapping_matches,
    remove_overlaps,
)

CATEGORIES = {
    "t": "is x 0 1mi 1a 1b 1c 1 2a 2b 2c 2 3a 3b 3c 3 4a 4b 4c 4d 4".split(),
    "n": "x 0 1mi 1sn 1a 1b 1c 1 2a 2b 2 3a 3b 3c 3".split(),
    "m": "x 0 1a 1b 1c 1d 1".split(),
}
TNM_VALUES = [
    axis + category
    for axis, categories in CATEGORIES.items()
    for category in categories
]


def _ascii_lower(text):
    return text.encode().lower().decode()


def _is_alnum_at(low, index):
    return 0 <= index < len(low) and low[index].isascii() and low[index].isalnum()


def _starts(low):
    return [match.start() for match in re.finditer("[a-z0-9]+", low)]


def _tokens_at(low, start, axis, extra_categories=()):
    """Yield `(prefix, value, end)` for each possible parse of a token at `start`."""
    for axis_pos in range(start, start + 5):
        if low[axis_pos : axis_pos + 1] == axis:
            for category in (*CATEGORIES[axis], *extra_categories):
                if low.startswith(category, axis_pos + 1):
                    yield low[start:axis_pos], axis + category, axis_pos + 1 + len(
                        category
                    )
        if low[axis_pos : axis_pos + 1] not in tuple("cpyrai"):
            return


def _skip_space(low, index):
    while index < len(low) and low[index] in WHITESPACE:
        index += 1
    return index


def _skip_separator(low, index):
    index = _skip_space(low, index)
    return (
        _skip_space(low, index + 1)
        if low[index : index + 1] in tuple("/,;:=-")
        else index
    )


def find_standalone_tokens(text):
    low, tokens = _ascii_lower(text), []
    for start, axis in product(_starts(low), "tnm"):
        for prefix, value, end in _tokens_at(low, start, axis):
            if not _is_alnum_at(low, end):
                lookahead = low[end : end + 12]
                next_word_pos = (
                    end
                    + len(lookahead)
                    - len(lookahead.lstrip(WHITESPACE + ",;:()\\/-"))
                )
                tokens.append(
                    {
                        "start_pos": start + 1,
                        "axis": axis,
                        "prefix": prefix,
                        "value": value,
                        "post_treatment": "y" in prefix or "r" in prefix,
                        "before_irm": low.startswith("irm", next_word_pos)
                        and is_word_boundary(low, next_word_pos + 3),
                    }
                )
    return tokens


def _match_strict_at(low, start):
    for t in _tokens_at(low, start, "t"):
        for n in _tokens_at(low, _skip_separator(low, t[2]), "n"):
            m_start = _skip_separator(low, n[2])
            yield t, n, next(_tokens_at(low, m_start, "m", [""]), ("", None, m_start))


def _match_loose_at(low, start):
    for t in _tokens_at(low, start, "t"):
        for n in (n for gap in range(121) for n in _tokens_at(low, t[2] + gap, "n")):
            for m in (m for gap in range(81) for m in _tokens_at(low, n[2] + gap, "m")):
                yield t, n, m


def _scan(text, matcher):
    low = _ascii_lower(text)
    candidates = ((start, next(matcher(low, start), None)) for start in _starts(low))
    for start, end, t, n, m in remove_overlaps(
        (start, match[2][2], *match) for start, match in candidates if match
    ):
        raw = re.sub(f"[{WHITESPACE}]+", " ", text[start:end]).strip(" ")
        if matcher is _match_loose_at:
            t_tokens = [
                token for token in find_standalone_tokens(raw) if token["axis"] == "t"
            ]
            for token in (
                [token for token in t_tokens if token["before_irm"]] or t_tokens
            )[-1:]:
                t = token["prefix"], token["value"]
        yield {
            "start_pos": start + 1,
            "raw": raw,
            "t": t[1],
            "n": n[1],
            "m": m[1],
            "prefixes": t[0] + n[0] + m[0],
        }


def find_strict_matches(text):
    return list(_scan(text, _match_strict_at))


def matches(text):
    return find_strict_matches(text) or list(_scan(text, _match_loose_at))


def has_y_token(raw):
    compact = "".join(c for c in raw.lower() if c not in WHITESPACE + ".-_/,:;()")
    return any(
        f"y{basis}{i}{value}" in compact
        for basis, i, value in product(("", "p", "c"), ("", "i"), TNM_VALUES)
    )


def _match_spaced_token_at(low, index, axis):
    if low.startswith("p", index):
        index = _skip_space(low, index + 1)
    if low.startswith(axis, index):
        index = _skip_space(low, index + 1)
        for category in CATEGORIES[axis]:
            if low.startswith(category, index) and axis + category != "m1d":
                yield axis + category, index + len(category)


def extract_pathological_tnm(text):
    low = _ascii_lower(text)
    full_matches = []
    t_values = []
    for start in (
        match.start()
        for match in find_overlapping_matches("p", low)
        if not _is_alnum_at(low, match.start() - 1)
    ):
        candidates = []
        for t, t_end in _match_spaced_token_at(low, start, "t"):
            if not _is_alnum_at(low, t_end) and t != "tx":
                t_values.append(t)
            for n, n_end in _match_spaced_token_at(
                low, _skip_separator(low, t_end), "n"
            ):
                candidates.append(
                    (
                        t,
                        n,
                        next(
                            _match_spaced_token_at(
                                low, _skip_separator(low, n_end), "m"
                            ),
                            ["mx"],
                        )[0],
                    )
                )
        full_matches += candidates[:1]
    if not full_matches and not t_values:
        return None
    ranked = sorted(
        full_matches, key=lambda triple: sum(value.endswith("x") for value in triple)
    )
    t, n, m = (
        ranked[0] if full_matches else (max(t_values, key=stages.t_rank), "n0", "m0")
    )
    return {
        "t": t,
        "n": n,
        "m": m,
        "stage": stages.breast(t, n, m),
        "inferred": not full_matches,
    }
