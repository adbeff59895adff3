"""Comparing a Spark result with a DuckDB result, row for row.

Rows are matched as multisets after normalising types: timestamps become UTC
epoch microseconds, dates ISO strings, arrays tuples, and doubles compare with
a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["card_txns", "profile_log", "profile_log_v1", "alert_store", "alert_msgs", "injection_log", "txn_records"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6) if isinstance(v, float) else v)) for v in row)


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()], df.columns


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(spark_df, con, sql, columns=None, rel=1e-9):
    s_recs, s_cols = spark_rows(spark_df)
    d_recs, d_cols = duck_rows(con, sql)
    columns = columns or s_cols
    missing = [c for c in columns if c not in d_cols]
    assert not missing, f"columns missing from SQL result: {missing}"
    a = sorted(_rows(s_recs, columns), key=_key)
    b = sorted(_rows(d_recs, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
