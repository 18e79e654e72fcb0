"""Each named query equals its DuckDB statement over the same tables."""

import os

import pytest

from tests.sql_compare import diff, duck
from wikipulse.plans import catalog, editor_catalog

QUERIES = [(module, n[:-4].lower()) for module in (catalog, editor_catalog,) for n in sorted(dir(module))
           if n.endswith("_SQL") and hasattr(module, n[:-4].lower())]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("module, name", QUERIES, ids=[name for _, name in QUERIES])
def test_query_matches_sql(spark, tables, module, name):
    path, con = tables
    only_spark, only_sql, n_spark, n_sql = diff(getattr(module, name)(spark, path), con, getattr(module, name.upper() + "_SQL"))
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
    assert n_spark == n_sql
