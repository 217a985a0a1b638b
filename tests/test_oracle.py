"""Every job that has DuckDB SQL returns the same rows as that SQL, on the small and the odd tables."""

import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from crmstar import jobs
from crmstar.oracle import ORACLE_SQL


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("deal_extract", "warehouse_members", "deal_feed_text"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, tables).collect())
    want = Counter(tuple(_norm(x) for x in r) for r in _duck(tables).sql(ORACLE_SQL[name]).fetchall())
    assert got == want
