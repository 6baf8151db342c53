"""Reference SQL implementations of the queries, evaluated minute by minute.

The statements in the ``sql`` directory use the DuckDB dialect and read the input tables by name.
They share no logic with the Spark code, and the tests compare each query with its reference SQL.
A ``${name}`` placeholder expands to another statement or to a shared fragment from ``sql/terms``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"
_SQL_FRAGMENTS_DIR = _SQL_DIR / "terms"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir() if entry.is_file())
    return sorted(name.removesuffix(".sql") for name in file_names)


def load_query_sql(name: str) -> str:
    """Load a query's SQL statement and recursively expand its placeholders."""
    query_path = _SQL_DIR / f"{name}.sql"
    fragment_path = _SQL_FRAGMENTS_DIR / f"{name}.sql"
    template = Template(
        (fragment_path if fragment_path.is_file() else query_path).read_text(
            encoding="utf-8"
        )
    )
    return template.substitute(
        {key: load_query_sql(key).strip() for key in template.get_identifiers()}
    )
