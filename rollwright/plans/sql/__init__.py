"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The queries document the expected results and serve as test oracles; no job runs them. Each file references the
input tables by name, and can reference other files by declaring them as dependencies on a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def build_query(name: str) -> str:
    """Build a self-contained query with all of its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _collect_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_ctes(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            ctes |= _collect_ctes(dependency)
    return ctes | {name: sql}
