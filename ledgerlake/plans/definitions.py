"""Reference DuckDB SQL that defines each job's expected output from the raw feeds.

The ``.sql`` files next to the jobs favour readability over performance, so they serve as an
independent check. They omit non-deterministic columns, such as load timestamps.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def statements() -> dict[str, str]:
    """Return all SQL statements by name. A statement may reference others as tables."""
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for folder in files(__package__).iterdir()
        if folder.is_dir()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name]):
        if table in statements():
            dependencies += [*resolve_dependencies(table), table]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(name: str) -> str:
    """Build a query that inlines its dependencies as CTEs and needs only the raw feed tables."""
    cte_names = [*resolve_dependencies(name), name]
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]})"
        for cte_name in cte_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
