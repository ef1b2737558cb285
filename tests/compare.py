"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["halfhourly_load", "daily_load", "weather_hourly", "weather_daily", "temperatures", "bank_holidays",
          "forecasts", "halfhourly_template"]


# DuckDB names of the Spark column types the jobs return.
DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "date": "DATE",
              "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "array<double>": "DOUBLE[]",
              "array<string>": "VARCHAR[]", "array<int>": "INTEGER[]"}


def _connect(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    return _connect(data_dir).execute(sql).fetchdf()


def duckdb_schema(sql: str, data_dir: str) -> list[tuple[str, str]]:
    rel = _connect(data_dir).sql(sql)
    return [(c, str(t)) for c, t in zip(rel.columns, rel.types)]


def spark_schema_in_duckdb_terms(schema) -> list[tuple[str, str]]:
    return [(f.name, DUCK_TYPES[f.dataType.simpleString()]) for f in schema.fields]


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    return (2, str(v))


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        r = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
                v = v  # dates and midnights are compared as datetimes below
            if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
                v = dt.datetime(v.year, v.month, v.day)
            r.append(v)
        out.append(tuple(r))
    return sorted(out, key=lambda t: tuple(_key(x) for x in t))


def same(a, b, rel: float = 1e-7, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> str | None:
    """None when equal as row sets, else a short description of the difference."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return f"columns missing from SQL result: {missing}"
    if len(spark_df) != len(duck_df):
        return f"row counts differ: spark {len(spark_df)} sql {len(duck_df)}"
    a, b = rows_of(spark_df, cols), rows_of(duck_df, cols)
    for ra, rb in zip(a, b):
        if not all(same(x, y) for x, y in zip(ra, rb)):
            return f"first differing rows:\n spark {ra}\n sql   {rb}"
    return None
