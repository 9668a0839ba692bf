"""Inspect the catalog through the read-only service, as SQL users see it."""

from collections import Counter

from airshed.jobs.sql_service import SqlError, SqlService
from airshed.sources.catalog import TableName, quoted, string_literal


def check_table_exists(service: SqlService, table: TableName) -> None:
    """Raise `SqlError` unless the catalog lists both the database and the table."""
    statements = (
        f"SHOW DATABASES LIKE {string_literal(table.database)}",
        f"SHOW TABLES IN {quoted(table.database)} LIKE {string_literal(table.name)}",
    )
    if not all(service.run(statement).json_rows for statement in statements):
        raise SqlError(f"the catalog does not list {table}")


def describe_columns(
    service: SqlService, table: TableName
) -> list[tuple[str, int, str, bool]]:
    """Return each column's name, 1-based ordinal, type, and whether it is a partition column.

    `DESCRIBE` lists all columns, then repeats the partition columns under a separate header.
    """
    rows = service.run(f"DESCRIBE TABLE {table}").records()
    column_counts = Counter(
        (row["col_name"], row["data_type"].lower())
        for row in rows
        if row["col_name"] and not row["col_name"].startswith("# ")
    )
    return [
        (name, ordinal, data_type, count > 1)
        for ordinal, ((name, data_type), count) in enumerate(column_counts.items(), 1)
    ]


def explain(service: SqlService, sql: str) -> list[str]:
    """Return the lines of a statement's physical plan without executing it."""
    plan = "\n".join(
        row["plan"] for row in service.run(f"EXPLAIN FORMATTED {sql}").records()
    )
    # For an invalid statement, `EXPLAIN` returns the error as text instead of raising.
    if not plan.startswith("== Physical Plan =="):
        raise SqlError(plan.strip())
    return [line for line in plan.splitlines() if line.strip()]
