"""Reference DuckDB queries over the input tables for each job with exact results.

Tests compare job output against these queries, which favour clarity over speed and share no code with the
jobs. A ``-- uses: a, b`` line makes the named queries available as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a single query, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}
