"""Gap detection in keyed series.

Runs of missing steps are found from each observed step and the next one
(``lead`` over the series window), so one shuffle by key suffices; repeated
steps give a zero distance and are not mistaken for gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_gap_runs(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """One row per run of missing dates strictly inside each series:
    keys, gap_start, gap_end (inclusive), gap_days."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    runs = df.select(*keys, F.col(date_col).alias("_d"), nxt.alias("_n")).where(
        F.datediff("_n", "_d") > 1)
    return runs.select(*keys, F.date_add("_d", 1).alias("gap_start"),
                       F.date_sub("_n", 1).alias("gap_end"),
                       (F.datediff("_n", "_d") - 1).cast("long").alias("gap_days"))


def missing_dates(df: DataFrame, keys: list[str], date_col: str, out: str = "missing_date") -> DataFrame:
    """Every absent date between each series' first and last date."""
    runs = date_gap_runs(df, keys, date_col)
    return runs.select(*keys, F.explode(F.sequence("gap_start", "gap_end")).alias(out))


def time_gap_runs(df: DataFrame, keys: list[str], ts_col: str, step_minutes: int = 30) -> DataFrame:
    """Runs of missing steps of ``step_minutes`` strictly inside each series."""
    w = Window.partitionBy(*keys).orderBy(ts_col)
    nxt = F.lead(ts_col).over(w)
    step = step_minutes * 60
    dist = F.timestamp_diff("SECOND", F.col("_t"), F.col("_n"))
    runs = df.select(*keys, F.col(ts_col).alias("_t"), nxt.alias("_n")).where(dist > step)
    interval = F.expr(f"INTERVAL {step_minutes} MINUTES")
    return runs.select(*keys, (F.col("_t") + interval).alias("gap_start"),
                       (F.col("_n") - interval).alias("gap_end"),
                       (F.floor(dist / step) - 1).cast("long").alias("n_slots"))
