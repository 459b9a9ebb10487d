"""Reference SQL statements, in DuckDB's dialect, for independently verifying job output.

They are stored in each package's `sql` folder, in the source tree only: they are not installed. Leading
lines of the form `-- uses: a, b` declare the other statements that a statement depends on.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Return the named statement with its dependencies as CTEs, ready to run against views of the raw tables."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def find_statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = find_statement_files()[name].read_text(encoding="utf-8")
    while sql.startswith(_USES_DIRECTIVE):
        directive, sql = sql.split("\n", 1)
        for dependency in directive.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
