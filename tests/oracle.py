"""Comparing a Spark job's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("mail_corpus", "incoming_mail", "score_log", "score_outcomes", "sender_domains", "stop_words", "model_versions")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        v = v.tolist()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, duck_df: pd.DataFrame, key=None, tol: float = 1e-9):
    """Same columns and, keyed or sorted, the same rows; floats within ``tol``."""
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    got = spark_df.toPandas()
    a = rows_of(got, cols)
    b = rows_of(duck_df, cols)
    keyf = (lambda r: tuple((x is None, str(x)) for x in r)) if key is None else (
        lambda r: tuple((r[cols.index(k)] is None, str(r[cols.index(k)])) for k in key))
    a.sort(key=keyf)
    b.sort(key=keyf)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, rb)
            else:
                assert x == y, (ra, rb)
