"""General, breast and melanoma staging tables, implemented as plain conditionals."""

import re


def normalize_tnm_value(value, axis):
    value = (value or "").lower().replace(" ", "")
    return axis + value.split(axis, 1)[1] if axis in value else value


def _parse_t_category(t):
    """Return the numeric T category, -1 for in situ, or None if neither applies."""
    return {"tis": -1, "t0": 0}.get(t, int(t[1]) if re.match("t[1-4]", t) else None)


def _node_positive_stage(t_category, n):
    if n.startswith("n3"):
        return "IIIC"
    if t_category is None or t_category < 0 or n[:2] not in ("n1", "n2"):
        return None
    if t_category == 4:
        return "IIIB"
    return (
        "IIIA"
        if t_category == 3 or n.startswith("n2")
        else "IIB" if t_category == 2 else "IIA"
    )


def _format_stage_label(numeral, suffix=""):
    return numeral and f"Stage {numeral}{suffix}"


def general(t, n, m):
    t_category = _parse_t_category(normalize_tnm_value(t, "t"))
    n = normalize_tnm_value(n, "n")
    m = normalize_tnm_value(m, "m")
    if m.startswith("m1"):
        return "Stage IV"
    if m not in ("m0", "mx", "") or (n == "n1mi" and t_category in (2, 4)):
        return None
    node_negative_stages = {-1: "I", 1: "I", 2: "IIA", 3: "IIB", 4: "IIIB"}
    return _format_stage_label(
        (
            node_negative_stages.get(t_category)
            if n in ("n0", "nx")
            else _node_positive_stage(t_category, n)
        ),
        "" if m == "m0" else " (Mx)",
    )


def breast(t, n, m):
    t_category = _parse_t_category(normalize_tnm_value(t, "t"))
    n = normalize_tnm_value(n, "n")
    m = normalize_tnm_value(m, "m")
    if m.startswith("m1"):
        return "Stage IV"
    if m in ("mx", ""):
        return None
    node_negative_stages = {-1: "0", 1: "IA", 2: "IIA", 3: "IIB", 4: "IIIB"}
    return _format_stage_label(
        node_negative_stages.get(t_category)
        if n == "n0"
        else _node_positive_stage(t_category, n)
    )


def melanoma(t, n, m):
    t = normalize_tnm_value(t, "t")
    n = normalize_tnm_value(n, "n")
    m = normalize_tnm_value(m, "m")
    if m.startswith("m1"):
        return "Stage IV"
    if m in ("mx", "") or n in ("nx", ""):
        return None
    for categories, node_negative_stage, node_positive_stage in (
        ("tis", "0", "0"),
        ("t1 t1a", "IA", "IIIA"),
        ("t1b t2 t2a", "IB", "IIIA"),
        ("t2b t3 t3a", "IIA", "IIIB"),
        ("t3b t4 t4a", "IIB", "IIIB"),
        ("t4b", "IIC", "IIIC" if n in ("n3", "n3a", "n3b", "n3c") else "IIIB"),
    ):
        if t in categories.split():
            return _format_stage_label(
                node_negative_stage if n == "n0" else node_positive_stage
            )
    return general(t, n, m)


def rank(stage):
    if stage is None:
        return -1
    numeral, substage = re.match("Stage (0|IV|I+)([ABC]?)", stage).groups()
    return 10 * ["0", "I", "II", "III", "IV"].index(numeral) + [
        "",
        "A",
        "B",
        "C",
    ].index(substage)


def t_rank(t):
    if t in ("tis", "tx"):
        return -1 if t == "tis" else 99
    return 10 * int(t[1]) + ["mi", "a", "b", "c", "d", ""].index(t[2:])


def to_count_label(stage):
    """Convert a stage to its count-table label. Supports staging-table output only, not free-form stages."""
    return stage.removesuffix(" (Mx)") if stage else "UNKNOWN"
