"""Reference DuckDB SQL for the corpus queries, used by tests to validate the Spark results."""

from importlib.resources import files

NEAR_DUPLICATE_COMPONENTS_SQL = (
    files("tillhouse.llm")
    .joinpath("sql/near_duplicate_components.sql")
    .read_text("utf-8")
)
