"""Reference DuckDB SQL for validating query results against a second engine.

Each statement is a file in the `sql` directory next to its query. It references the raw tables by
name, and can declare dependencies on other statements with a `-- uses: a, b` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the library, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined."""
    return inline_dependencies(statement_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of `query` as CTEs."""
    dependencies = _resolve_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            body = statement_files()[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
