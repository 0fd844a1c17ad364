"""Independent DuckDB statements of what the queries return, for testing them.

Each statement is a ``.sql`` file beside the code that it checks. A line ``-- uses: a, b`` lets it read other
statements' results as tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct = [
        used
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for used in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            step for used in direct for step in (*_resolve_dependencies(used), used)
        )
    )


def has_sql_query(name: str) -> bool:
    """Whether there is a statement for the result called ``name``."""
    return name in _load_statements()


def build_sql_query(name: str) -> str:
    """One self-contained query for the result called ``name``, over views named like the input tables."""
    steps = ",\n".join(
        f"{used} AS MATERIALIZED (\n{_load_statements()[used]})"
        for used in _resolve_dependencies(name)
    )
    return (
        f"WITH {steps}\nSELECT * FROM (\n{_load_statements()[name]})"
        if steps
        else _load_statements()[name]
    )
