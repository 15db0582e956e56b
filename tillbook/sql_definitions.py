"""Reference SQL definitions of job outputs, for cross-checking results on another engine.

Each package keeps them in its `sql` folder: one DuckDB statement per file, over views named after
the input tables. They share no code with the jobs and are not designed to scale. A file declares
its dependencies on other definitions in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definition_names() -> set[str]:
    return set(_load_definitions())


def build_standalone_sql(name: str) -> str:
    """Build a single statement for the definition `name`, with all its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_build_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_build_order(name: str) -> list[str]:
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [step for dep in dependencies for step in _resolve_build_order(dep)]
            + [name]
        )
    )
