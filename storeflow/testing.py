"""Comparing a Spark query with DuckDB SQL over the same Parquet tables.

Used by the test suite; kept in the package so that any deployment can check
its own data the same way.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_over_folder(folder: str):
    """A DuckDB connection with one view per ``<name>.parquet`` (file or folder of parts) in ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def normalised_rows(rows, digits: int = 9) -> Counter:
    """Rows as a multiset of tuples, doubles rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare_with_sql(df: DataFrame, con, sql: str, digits: int = 9) -> list[str]:
    """Differences between a Spark result and a DuckDB result, as readable lines."""
    got_rows = [tuple(r) for r in df.collect()]
    want = con.execute(sql)
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in want_cols]:
        problems.append(f"columns differ: {df.columns} vs {want_cols}")
    got, exp = normalised_rows(got_rows, digits), normalised_rows(want_rows, digits)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        problems.append(
            f"rows differ ({len(got_rows)} vs {len(want_rows)}): missing {missing} extra {extra}"
        )
    return problems
