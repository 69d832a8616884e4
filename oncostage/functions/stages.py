"""Stage lookup tables, stage label normalization, and the ordering of stages and categories.

Categories are lowercase with no prefix: `t1c`, `n0`, `mx`. A trailing `x` means unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    upper,
    when,
)

from oncostage.functions.collections import OrdinalScale, lookup
from oncostage.functions.text import or_empty, trim

# A function that maps T, N and M columns to a stage.
StageTable = Callable[[Column, Column, Column], Column]

# The fourteen stages, in ascending order.
NUMERALS = (
    "0",
    "I",
    "IA",
    "IB",
    "IC",
    "II",
    "IIA",
    "IIB",
    "IIC",
    "III",
    "IIIA",
    "IIIB",
    "IIIC",
    "IV",
)
STAGES = OrdinalScale([f"Stage {numeral}" for numeral in NUMERALS])
STAGE_IV = "Stage IV"
UNKNOWN = "UNKNOWN"
ROMAN = {"1": "I", "2": "II", "3": "III", "4": "IV"}

# The T categories, in ascending order. A parent category ranks above its subcategories.
T_CATEGORIES = OrdinalScale(
    "tis t0 t1mi t1a t1b t1c t1 t2a t2b t2c t2 t3a t3b t3c t3 t4a t4b t4c t4d t4 tx".split()
)


def _build_stage_grid(
    n_groups: Sequence[str], rows: Mapping[str, Sequence[str | None]]
) -> dict[str, str]:
    """Flatten a grid with one row per T and one column per N into a lookup keyed by `<t> <n>`."""
    return {
        f"{t} {n}": f"Stage {cell}"
        for t, row in rows.items()
        for n, cell in zip(n_groups, row)
        if cell
    }


# Non-metastatic stages for any organ. The empty T key is the fallback for all other categories.
_GENERAL_GRID = _build_stage_grid(
    ("n0", "nx", "n1mi", "n1", "n2", "n3"),
    {
        "tis": ("I", "I", None, None, None, "IIIC"),
        "t0": (None, None, "IIA", "IIA", "IIIA", "IIIC"),
        "t1": ("I", "I", "IIA", "IIA", "IIIA", "IIIC"),
        "t2": ("IIA", "IIA", None, "IIB", "IIIA", "IIIC"),
        "t3": ("IIB", "IIB", "IIIA", "IIIA", "IIIA", "IIIC"),
        "t4": ("IIIB", "IIIB", None, "IIIB", "IIIB", "IIIC"),
        "": (None, None, None, None, None, "IIIC"),
    },
)

# Non-metastatic anatomical stages of breast cancer.
_BREAST_GRID = _build_stage_grid(
    ("n0", "n1mi", "n1", "n2", "n3"),
    {
        "tis": ("0", None, None, None, "IIIC"),
        "t0": (None, "IIA", "IIA", "IIIA", "IIIC"),
        "t1": ("IA", "IIA", "IIA", "IIIA", "IIIC"),
        "t2": ("IIA", "IIB", "IIB", "IIIA", "IIIC"),
        "t3": ("IIB", "IIIA", "IIIA", "IIIA", "IIIC"),
        "t4": ("IIIB", "IIIB", "IIIB", "IIIB", "IIIC"),
        "": (None, None, None, None, "IIIC"),
    },
)

# Non-metastatic melanoma stages, by exact T. The empty N key is the fallback for all other known categories.
_MELANOMA_GRID = _build_stage_grid(
    ("n0", "", "n3"),
    {
        "tis": ("0", "0", "0"),
        "t1": ("IA", "IIIA", "IIIA"),
        "t1a": ("IA", "IIIA", "IIIA"),
        "t1b": ("IB", "IIIA", "IIIA"),
        "t2": ("IB", "IIIA", "IIIA"),
        "t2a": ("IB", "IIIA", "IIIA"),
        "t2b": ("IIA", "IIIB", "IIIB"),
        "t3": ("IIA", "IIIB", "IIIB"),
        "t3a": ("IIA", "IIIB", "IIIB"),
        "t3b": ("IIB", "IIIB", "IIIB"),
        "t4": ("IIB", "IIIB", "IIIB"),
        "t4a": ("IIB", "IIIB", "IIIB"),
        "t4b": ("IIC", "IIIB", "IIIC"),
    },
)


def normalize_category(raw_category: Column | str, axis: str) -> Column:
    """Normalize a raw category (`yp T1c`) to its canonical form (`t1c`). Null becomes the empty string."""
    return regexp_replace(
        lower(or_empty(raw_category)), rf"\A[^{axis}]+(?={axis})| ", ""
    )


def _group_key(t: Column, n: Column) -> Column:
    t_group = regexp_extract(or_empty(t), r"\A(?:(?:tis|t0)\z|t[1-4])", 0)
    n_group = regexp_extract(n, r"\A(?:(?:n0|nx|n1mi)\z|n[1-3])", 0)
    return concat_ws(" ", t_group, n_group)


def _is_unknown(category: Column, axis: str) -> Column:
    return or_empty(category).isin("", f"{axis}x")


def general_stage(t: Column, n: Column, m: Column) -> Column:
    """Return the stage for any organ. Nx is treated as N0; an unknown M is treated as M0 and appends ` (Mx)`."""
    m0_stage = lookup(_GENERAL_GRID, _group_key(t, n))
    return (
        when(m.startswith("m1"), STAGE_IV)
        .when(m == "m0", m0_stage)
        .when(_is_unknown(m, "m"), concat(m0_stage, lit(" (Mx)")))
    )


def breast_stage(t: Column, n: Column, m: Column) -> Column:
    """Return the anatomical breast cancer stage. Requires a known M, and a known N unless M is M1."""
    return when(m.startswith("m1"), STAGE_IV).when(
        ~_is_unknown(m, "m"), lookup(_BREAST_GRID, _group_key(t, n))
    )


def melanoma_stage(t: Column, n: Column, m: Column) -> Column:
    """Return the melanoma stage, falling back to the general stage if T is not in the melanoma table.

    Requires a known M, and a known N unless M is M1.
    """
    n_group = regexp_extract(n, r"\A(?:n0\z|n3(?=[abc]?\z))", 0)
    m0_stage = coalesce(
        lookup(_MELANOMA_GRID, concat(t, lit(" "), n_group)), general_stage(t, n, m)
    )
    return when(m.startswith("m1"), STAGE_IV).when(
        ~(_is_unknown(m, "m") | _is_unknown(n, "n")), m0_stage
    )


def stage_rank(stage: Column | str) -> Column:
    """Return the ordinal rank of a stage, ignoring any ` (Mx)` suffix, or 0 if there is no stage."""
    return STAGES.rank(substring_index(or_empty(stage), " (", 1))


def normalize_stage(label: Column | str) -> Column:
    """A free-form label (`stade 3`, `Stage IIA (Mx)`) as one of the fourteen stages, else null."""
    base_label = trim(upper(substring_index(label, "(", 1)))
    numeral = trim(regexp_replace(base_label, r"\ASTA[DG]E|AJCC", ""))
    return lookup(
        {
            spelling: f"Stage {ROMAN.get(spelling, spelling)}"
            for spelling in (*NUMERALS, *ROMAN)
        },
        numeral,
    )


def count_label(label: Column | str) -> Column:
    """Map a free-form stage label to its label in the count table, defaulting to `UNKNOWN`."""
    return coalesce(normalize_stage(label), lit(UNKNOWN))
