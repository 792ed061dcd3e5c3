"""Reference SQL queries that define each job's output, in DuckDB's dialect.

Each ``NAME.sql`` is stored next to the job of that name and is written for clarity, not for scale.
The tests compare every job with its reference query. A query can reference the input tables by
name, as well as any other queries listed in its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    package_dir = Path(__file__).parents[1]
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in package_dir.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
