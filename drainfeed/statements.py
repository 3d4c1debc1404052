"""Reference SQL for job results, in the DuckDB dialect.

Statements live in the `sql` folder next to the jobs, one file per result. They are not designed to scale: they
validate the jobs and serve as a readable specification. A `-- uses: a, b` line declares the other results that
a statement selects from. `{{name}}` inlines another statement with its dependencies, so it reads whichever tables
are in scope at that position.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in dependencies:
                dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(dependency_sql, dependencies)
                dependencies[name] = dependency_sql


def inline_dependencies(sql: str) -> str:
    """Expand `sql` into a single query over the source tables, with its dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    sql = re.sub(r"\{\{(\w+)}}", lambda match: load_statement(match[1]), sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{dependency_sql})"
        for name, dependency_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
