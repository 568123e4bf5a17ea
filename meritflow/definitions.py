"""Reference SQL queries that define the expected output of each job.

Each package stores them in its ``sql`` directory, in the DuckDB dialect. They favour clarity over
scalability, and the tests validate the Spark jobs against them. A query can declare dependencies
in a ``-- uses:`` line. It can also contain a ``{name}`` placeholder, which expands to the full
query of that name so that it can run against a redefined input table.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


def build_definition_query(name: str) -> str:
    """Build a self-contained query for ``name`` over the input tables, with dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    expanded_ctes = _PLACEHOLDER_PATTERN.sub(
        lambda match: build_definition_query(match[1]), ctes
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ] + [name]
