"""DuckDB reference implementations of the queries that can be expressed in SQL.

They favour readability over speed and share no code with the Spark jobs, so the tests use them as
an independent check. They expect the input tables as views, and return instants as timezone-naive
UTC timestamps.
"""

from importlib.resources import files

_COMMON_CTES_NAME = "parsed_logs"


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql` with the common CTEs prepended."""
    return with_common_ctes(_read_sql_file(name))


def with_common_ctes(query: str) -> str:
    """Prepend the common CTEs to a query that references them."""
    return f"{_read_sql_file(_COMMON_CTES_NAME)}\nSELECT * FROM (\n{query})"


def list_statement_names() -> list[str]:
    """List the statement names, each of which matches the name of its Spark query."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    names = {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}
    return sorted(names - {_COMMON_CTES_NAME})


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
