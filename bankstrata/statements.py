"""DuckDB reference queries that define each job's expected output, independently of the Spark implementation.

Each statement is a file in the `sql` folder next to its job and queries views named after the archive's tables. A
`-- uses: a, b` line declares dependencies on other statements, which are included as CTEs under their own names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    return set(_read_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dependency in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
