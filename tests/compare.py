"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["stg_payment", "stg_billing", "stg_traffic", "stg_issue", "mdm_user_snapshot"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def diff(spark_df, con, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (both empty when equal)."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = Counter(tuple(_norm(v) for v in row) for row in res.fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.select(*cols).collect())
    only_spark = list((got - expected).elements())[:limit]
    only_duck = list((expected - got).elements())[:limit]
    return cols, only_spark, only_duck, sum(got.values()), sum(expected.values())
