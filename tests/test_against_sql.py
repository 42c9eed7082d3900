"""Check that every query with a SQL spec returns the same rows as that spec."""

from importlib.resources import files

import pytest

from stayflow.queries import QUERIES
from stayflow.sql_specs import build_sql_spec
from tests.compare import assert_matches_sql


def get_query_package(name):
    return QUERIES[name].__module__.rpartition(".")[0]


QUERIES_WITH_SQL_SPEC = [
    name
    for name in QUERIES
    if files(get_query_package(name)).joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(spark, any_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, any_dir),
        build_sql_spec(get_query_package(name), name),
        any_dir,
    )


def test_every_sql_spec_has_a_registered_query():
    sql_dirs = {files(get_query_package(name)).joinpath("sql") for name in QUERIES}
    assert {
        path.name.removesuffix(".sql")
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
    } == set(QUERIES_WITH_SQL_SPEC)
