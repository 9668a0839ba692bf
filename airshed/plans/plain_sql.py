"""Reference implementations of the queries in plain DuckDB SQL, used to verify results in tests.

Each `sql/NAME.sql` file defines one unoptimized query. A first line like `-- uses: a, b` declares
dependencies on other files, whose results become available as CTEs of the same name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def exists(name: str) -> bool:
    """Return whether a query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for a query and its transitive dependencies, in dependency order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", sql)
    sql_by_name = {}
    for dependency in uses_match.group(1).split(", ") if uses_match else ():
        sql_by_name |= _load_sql_with_dependencies(dependency)
    return sql_by_name | {name: sql}
