"""DuckDB SQL equivalents of some of the queries."""

from __future__ import annotations

import re
from importlib.resources import files

from oncostage.functions.text import WHITE_SPACE

_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load `<name>.sql` and expand its placeholders. The SQL expects each input table as a view of the same name."""
    return expand_placeholders(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(sql: str) -> str:
    """Expand `{{white_space}}` to the whitespace characters, and any other `{{name}}` to that statement as a CTE."""
    sql = sql.replace(
        "{{white_space}}",
        f"concat({', '.join(f'chr({ord(char)})' for char in WHITE_SPACE)})",
    )
    ctes = ",\n".join(
        f"{name} AS (\n{load_statement(name)})"
        for name in dict.fromkeys(_PLACEHOLDER_PATTERN.findall(sql))
    )
    body = _PLACEHOLDER_PATTERN.sub(r"\1", sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n" if ctes else body
