"""Relational helpers used when preparing series: projection, selection by
series and period, completeness, de-duplication, type coercion, union and
ordering.  Each is a thin composition of DataFrame operations that Catalyst
optimises with the rest of the plan."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns."""
    if keep:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def filter_series(df: DataFrame, col: str, values) -> DataFrame:
    """Rows of the listed series (one value or several)."""
    vals = [values] if isinstance(values, str) else list(values)
    return df.where(F.col(col).isin(vals))


def filter_period(df: DataFrame, col: str, start: dt.date | None = None, end: dt.date | None = None,
                  months: list[int] | None = None) -> DataFrame:
    """Rows within an inclusive date range and/or a set of months; the
    predicates reach the Parquet scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    if months:
        cond = cond & F.month(col).isin(months)
    return df.where(cond)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null in the listed columns (all columns by default)."""
    cols = subset or df.columns
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def deduplicate(df: DataFrame, on: list[str] | None = None, order_by: list | None = None) -> DataFrame:
    """Distinct rows, or the first row per key in an explicit order."""
    if not on:
        return df.distinct()
    w = Window.partitionBy(*on).orderBy(*(order_by or on))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text or boolean columns to double: booleans become 0/1, text that is
    not a number becomes null."""
    out = {}
    for c in cols:
        t = dict(df.dtypes)[c]
        out[c] = F.col(c).cast("int").cast("double") if t == "boolean" else F.col(c).try_cast("double")
    return df.withColumns(out)


def union_series(frames: dict[str, DataFrame] | list[DataFrame], tag: str | None = None) -> DataFrame:
    """Bag union by column name (missing columns become null), optionally
    tagging each frame's rows with its name."""
    items = frames.items() if isinstance(frames, dict) else enumerate(frames)
    parts = [f.withColumn(tag, F.lit(str(k))) if tag else f for k, f in items]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def sort_series(df: DataFrame, keys: list[str], ts: str, key_order: list[str] | None = None) -> DataFrame:
    """Sort by series and time; ``key_order`` puts the listed values of the
    first key first, in that order, the rest after them by value."""
    if not key_order:
        return df.orderBy(*keys, ts)
    pos = F.array_position(F.array(*[F.lit(v) for v in key_order]), F.col(keys[0]))
    rank = F.when(pos > 0, pos).otherwise(F.lit(len(key_order) + 1))
    return df.orderBy(rank, *keys, ts)
