"""Prepared inputs shared by the jobs: current versions of the load feeds,
the weather of each day, and the holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import weather_day
from ..functions.numeric import nan_to_null
from ..models.grouping import spread_groups
from ..operators.joins import broadcast_if_small
from ..operators.versions import latest_versions
from ..sources.catalog import read_table


def _narrow(df: DataFrame, keys: list[str], cols: list[str] | None) -> DataFrame:
    """Keep only the columns a job needs before versions are resolved: the
    resolution packs the other columns into one struct, which Catalyst cannot
    prune afterwards, so pruning here is what keeps the scan narrow."""
    if cols is None:
        return df
    keep = keys + ["received_at"] + [c for c in cols if c not in keys and c != "received_at"]
    return df.select(*keep)


def daily_series(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    """Current version of every (area, Date) of the daily feed, NaN as null;
    ``cols`` limits the columns carried (all by default)."""
    raw = _narrow(read_table(spark, root, "daily_load"), ["area", "Date"], cols)
    df = latest_versions(raw, ["area", "Date"])
    return df.withColumn("Conso_kWh", nan_to_null("Conso_kWh")) if "Conso_kWh" in df.columns else df


def halfhourly_series(spark: SparkSession, root: str, cols: list[str] | None = None, by_area: bool = False,
                      spans: DataFrame | None = None) -> DataFrame:
    """Current version of every (area, DateTime) of the half-hourly feed, NaN
    as null; ``cols`` limits the columns carried (all by default).

    ``spans`` (``area, first, last``, one row per area) limits the rows to those
    times before anything is shuffled.

    With ``by_area`` each area's rows are in one task, for jobs that group by
    area: these narrow rows are then the only ones shuffled, however many
    columns are joined to them."""
    raw = _narrow(read_table(spark, root, "halfhourly_load"), ["area", "DateTime"], cols)
    if spans is not None:
        raw = raw.join(broadcast_if_small(spans), "area").where(F.col("DateTime").between(F.col("first"), F.col("last"))).select(*raw.columns)
    if by_area:
        raw = spread_groups(raw, "area", large=True)
    df = latest_versions(raw, ["area", "DateTime"])
    return df.withColumn("Conso_moy", nan_to_null("Conso_moy")) if "Conso_moy" in df.columns else df


def weather_by_day(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """One daily-weather row per described day (the earliest stored row of it),
    with the column ``day`` first.  Exact repeats collapse in the aggregate."""
    w = raw if raw is not None else read_table(spark, root, "weather_daily")
    cols = w.columns
    w = w.withColumn("day", weather_day("time"))
    picked = w.groupBy("day").agg(F.min_by(F.struct(*cols), F.col("time")).alias("_w"))
    return picked.select("day", *[F.col(f"_w.{c}").alias(c) for c in cols])


def holiday_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct holiday dates, the calendar used as given."""
    return read_table(spark, root, "bank_holidays").select(
        F.col("holiday_date").alias("_hday")).where(F.col("_hday").isNotNull()).distinct()


def with_holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "Date",
                      name: str = "is_holiday") -> DataFrame:
    """Adds a boolean membership flag without multiplying rows.

    The calendar is one row per distinct date, bounded by the number of days
    in the covered years, so it is broadcast.
    """
    h = broadcast_if_small(holidays.select(F.col("_hday"), F.lit(True).alias("_hit")))
    return (df.join(h, F.col(date_col) == F.col("_hday"), "left")
            .withColumn(name, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_hday", "_hit"))
