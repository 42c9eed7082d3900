"""Reference DuckDB queries that the tests compare with the output of the Spark jobs.

The SQL files live in the ``sql`` folder next to each query's code. They favor clarity over scalability and
deliberately use different approaches from the Spark jobs.
"""

from importlib.resources import files


def build_sql_spec(package: str, *names: str) -> str:
    """Concatenate the named SQL files in ``package`` into a statement that runs against views of the stored tables."""
    return with_shared_ctes("".join(read_statement(package, name) for name in names))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``current_bookings`` and ``current_listings``, to a statement."""
    return f"{read_statement('stayflow.sources', 'shared_relations')}SELECT * FROM (\n{statement})"


def read_statement(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
