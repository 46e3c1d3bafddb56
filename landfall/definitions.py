"""Reference SQL queries that define each job's expected output.

Each package stores these in its ``sql`` directory, written in DuckDB SQL against the raw tables. They share no code
with the jobs and are not optimized for scale, so they serve as an independent check. A query can declare dependencies
on other queries with a line such as ``-- uses: cleaned_arrivals, country_dimension``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            statements.update(_load_with_dependencies(dependency))
    return {**statements, name: sql}


def load_sql_definition(name: str) -> str:
    """Return ``<name>.sql`` as a standalone query over the raw tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
