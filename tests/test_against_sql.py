"""Check that each query with DuckDB reference SQL returns exactly the same result as that SQL."""

import importlib
import pkgutil

import pytest

from rollbook import linkage, plans, reports, streaming
from tests import awkward
from tests.support import assert_matches_sql, make_signup

QUERIES_ALLOWED_TO_RAISE = {
    "assess_ledger",
    "daily_cycle",
    "legacy_intake",
    "legacy_cycle",
    "review_changes",
}


def find_queries_with_sql():
    """Yield a test case per query whose uppercased name is in its package's `duckdb_sql` module."""
    for package in (plans, reports, linkage, streaming):
        sql_by_name = vars(importlib.import_module(f"{package.__name__}.duckdb_sql"))
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, query in vars(importlib.import_module(module.name)).items():
                is_public = (
                    getattr(query, "__module__", None) == module.name and name[0] != "_"
                )
                if is_public and name.upper() in sql_by_name:
                    yield pytest.param(query, sql_by_name[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


@pytest.mark.parametrize(
    ("query", "sql"),
    [q for q in find_queries_with_sql() if q.id in QUERIES_ALLOWED_TO_RAISE],
)
def test_query_matches_sql_when_stage_is_rejected(spark, tmp_path, query, sql):
    """The first file has no tag, there are no lookups, and the review only reorders the rows."""
    base_tables = awkward.make_tables(seed=0)
    signups = [
        *base_tables["signups"][:99],
        make_signup(-99, {}, file_name="untagged.csv"),
    ]
    inputs = {
        "signups": signups,
        "ledger": base_tables["ledger"],
        "reviewed": base_tables["ledger"][::-1],
    }
    data_dir = awkward.write_tables(tmp_path, inputs)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
