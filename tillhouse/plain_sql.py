"""DuckDB SQL reference implementations of the exact queries, used by tests to verify Spark results.

The statements favour obvious correctness over performance. They live in the `sql` directory of
their query's package, and build on the shared definitions in `plans/sql/definitions.sql`.
"""

from __future__ import annotations

from importlib.resources import files


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions to a statement; it reads views named after the raw files."""
    definitions = (
        files("tillhouse.plans").joinpath("sql/definitions.sql").read_text("utf-8")
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def load_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql` with the shared definitions prepended."""
    sql_file = files(f"tillhouse.{package}").joinpath(f"sql/{name}.sql")
    return with_definitions(sql_file.read_text("utf-8"))
