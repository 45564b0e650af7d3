"""Every query with a SQL twin gives the same rows in Spark and in DuckDB.

Run over the small sample and over the deliberately dirty copy of the tables
(nulls, repeated rows, repeated keys, orphans).
"""

from __future__ import annotations

import os

import pytest

from storeflow.plans import queries
from storeflow.plans.queries_sql import SQL_BY_QUERY
from storeflow.testing import compare_with_sql, duckdb_over_folder

from conftest import data_root

_CONNECTIONS: dict[str, object] = {}


def _connection(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_over_folder(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(queries, name)(spark, path)
    problems = compare_with_sql(df, _connection(path), SQL_BY_QUERY[name])
    assert not problems, "\n".join(problems)
