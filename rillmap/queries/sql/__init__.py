"""Queries restated in DuckDB's SQL, over views named after the input tables. The tests hold both forms equal."""

from importlib.resources import files


def read_sql(query: str) -> str:
    """The SQL of one query."""
    return files(__name__).joinpath(f"{query}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
