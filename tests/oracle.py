"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def bag(rows):
    return Counter(tuple(normalise(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, data_dir: str, sql: str):
    got = bag(tuple(r) for r in df.collect())
    expected = bag(duckdb_rows(data_dir, sql))
    assert got == expected, (
        f"only in Spark: {list((got - expected).items())[:3]}; only in SQL: {list((expected - got).items())[:3]}"
    )
