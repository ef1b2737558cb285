"""Data-quality jobs: missing values, distinct values, gaps, coverage and
arrival delays of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, NumericType, StringType, TimestampNTZType, TimestampType

from ..functions.calendar import weather_day
from ..functions.numeric import is_missing, nan_to_null
from ..operators.gaps import date_gap_runs, missing_dates as _missing_dates, time_gap_runs
from ..operators.ordering import global_position
from ..operators.parsing import parse_decimal_comma, parse_wallclock
from ..operators.quantiles import exact_quantiles
from ..sources.catalog import read_table
from .inputs import daily_series, halfhourly_series


def _missing_flags(df: DataFrame) -> dict[str, object]:
    return {f.name: is_missing(f.name, isinstance(f.dataType, DoubleType)) for f in df.schema.fields}


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls (and NaN in double columns) per column of the raw load and weather
    tables, rows counted as stored.  One aggregate pass per table."""
    out = None
    for name in ["halfhourly_load", "daily_load", "weather_hourly", "weather_daily"]:
        df = read_table(spark, root, name)
        flags = _missing_flags(df)
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.count_if(c).alias(f"m_{i}") for i, c in enumerate(flags.values())])
        cols = list(flags)
        long = agg.select(
            F.lit(name).alias("table_name"), "n_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("n_missing"))
                                for i, c in enumerate(cols)])).alias("m"))
        long = long.select("table_name", "m.column_name", "n_rows", "m.n_missing")
        out = long if out is None else out.unionByName(long)
    return out.withColumn("missing_share", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")))


def weather_null_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather rows with at least one null (or NaN double), as stored."""
    df = read_table(spark, root, "weather_hourly")
    any_missing = None
    for c in _missing_flags(df).values():
        any_missing = c if any_missing is None else (any_missing | c)
    return df.where(any_missing)


def pressure_null_context(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct hourly row with missing pressure, with its neighbours in
    time order (ties by temperature, then summary), each listed once."""
    df = read_table(spark, root, "weather_hourly").distinct()
    pos = global_position(df, F.to_date("time"), ["time", "temperature", "summary"])
    pos = pos.withColumn("is_null", F.col("pressure").isNull())
    wanted = (pos.where("is_null")
              .select(F.explode(F.array(F.col("position") - 1, F.col("position"), F.col("position") + 1))
                      .alias("position")).distinct())
    return pos.join(wanted, "position", "left_semi").select(
        "position", "time", "pressure", "temperature", "is_null")


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values per hourly-weather column; a null adds one value."""
    df = read_table(spark, root, "weather_hourly")
    cols = df.columns
    agg = df.agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(cols)],
                 *[F.max(F.col(c).isNull().cast("int")).alias(f"n_{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"),
                     (F.col(f"d_{i}") + F.col(f"n_{i}")).cast("long").alias("n_distinct"),
                     (F.col(f"n_{i}") == 1).alias("has_null")) for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def category_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, share and rank of each icon and precipitation type value in
    both weather tables."""
    parts = []
    for table in ["weather_hourly", "weather_daily"]:
        df = read_table(spark, root, table)
        for c in ["icon", "precipType"]:
            parts.append(df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
                F.count(F.lit(1)).alias("n")).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    g = Window.partitionBy("table_name", "column_name")
    return out.select(
        "table_name", "column_name", "value", "n",
        (F.col("n") / F.sum("n").over(g)).alias("share"),
        F.row_number().over(g.orderBy(F.col("n").desc(), F.col("value"))).alias("rank"))


def describe_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of daily consumption per segment."""
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).where(F.col("Conso_kWh").isNotNull())
    moments = s.groupBy("Acorn").agg(
        F.avg("Conso_kWh").alias("mean"), F.stddev_samp("Conso_kWh").alias("std"),
        F.min("Conso_kWh").alias("min"), F.max("Conso_kWh").alias("max"))
    q = exact_quantiles(s, ["Acorn"], "Conso_kWh", [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    return q.join(moments, "Acorn").select("Acorn", "n", "mean", "std", "min", "q25", "median", "q75", "max")


def daily_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per area: span, rows, distinct dates, missing and duplicated dates, dates
    whose current value is missing, and the share a 2-day holdout takes."""
    raw = read_table(spark, root, "daily_load")
    per_date = raw.groupBy("area", "Date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(nan_to_null("Conso_kWh"), F.col("received_at")).alias("latest"),
        F.max_by(F.col("Conso_kWh").isNull() | F.isnan("Conso_kWh"), F.col("received_at")).alias("latest_missing"))
    out = per_date.groupBy("area").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.sum("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("rows") > 1).alias("duplicate_dates"),
        F.count_if(F.col("latest_missing")).alias("null_dates"))
    expected = (F.datediff("last_date", "first_date") + 1).cast("long")
    return out.select(
        "area", "first_date", "last_date", "n_rows", "n_dates", expected.alias("expected_days"),
        (expected - F.col("n_dates")).alias("missing_days"), "duplicate_dates", "null_dates",
        (F.lit(2.0) / expected).alias("holdout_share"))


def daily_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """The three longest runs of consecutive missing days per area."""
    runs = date_gap_runs(read_table(spark, root, "daily_load").select("area", "Date"), ["area"], "Date")
    w = Window.partitionBy("area").orderBy(F.col("gap_days").desc(), F.col("gap_start"))
    return (runs.withColumn("gap_rank", F.row_number().over(w)).where("gap_rank <= 3")
            .select("area", "gap_rank", "gap_start", "gap_end", "gap_days"))


def halfhourly_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run of missing half-hours inside each area's history."""
    raw = read_table(spark, root, "halfhourly_load").select("area", "DateTime")
    return time_gap_runs(raw, ["area"], "DateTime", 30).select("area", "gap_start", "gap_end", "n_slots")


def parsed_temperatures(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "temperatures")
    return t.select(parse_wallclock("DateTime").alias("DateTime"),
                    parse_decimal_comma("Temperature").alias("Temperature"))


def bad_temperature_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with more than seven missing temperature readings."""
    t = parsed_temperatures(spark, root).where(F.col("DateTime").isNotNull())
    return (t.groupBy(F.to_date("DateTime").alias("day"))
            .agg(F.count_if(F.col("Temperature").isNull()).alias("n_missing"))
            .where(F.col("n_missing") > 7))


def weather_midnight_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether every daily-weather timestamp is exactly at midnight."""
    w = read_table(spark, root, "weather_daily")
    off = F.col("time") != F.date_trunc("day", F.col("time")).cast("timestamp_ntz")
    return w.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(off | F.col("time").isNull()).alias("n_not_midnight")).withColumn(
        "all_midnight", F.col("n_not_midnight") == 0)


def unusable_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with an incomplete daily-weather row (repeats kept) plus days with
    too many missing temperatures."""
    w = read_table(spark, root, "weather_daily")
    any_null = None
    for f in w.schema.fields:
        c = F.col(f.name).isNull()
        any_null = c if any_null is None else (any_null | c)
    weather = w.where(any_null).select(weather_day("time").alias("day"), F.lit("weather").alias("reason"))
    temps = bad_temperature_days(spark, root).select("day", F.lit("temperature").alias("reason"))
    return weather.unionByName(temps)


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates absent from each area's daily history between its first and last day."""
    return _missing_dates(read_table(spark, root, "daily_load").select("area", "Date"), ["area"], "Date")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day of reading: distinct rows, rows arriving over a day late, the
    largest delay and the number of corrected keys."""
    # One shuffle by reading key serves both the exact-copy removal and the
    # per-key counts (hash partitioning on a subset of both groupings).
    raw = read_table(spark, root, "halfhourly_load").repartition("area", "DateTime").distinct()
    delay = F.timestamp_diff("SECOND", F.col("DateTime") + F.expr("INTERVAL 30 MINUTES"), F.col("received_at"))
    per_key = raw.groupBy("Date", "area", "DateTime").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(delay > 86400).alias("late"),
        F.max(delay).alias("max_delay"), F.count_distinct("received_at").alias("nv"))
    out = per_key.groupBy("Date").agg(
        F.sum("rows").cast("long").alias("n_rows"), F.sum("late").cast("long").alias("n_late"),
        F.max("max_delay").cast("long").alias("max_delay_s"),
        F.count_if(F.col("nv") >= 2).alias("n_corrected_keys"))
    return out.withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def _roles(name: str, schema) -> tuple:
    times = [f.name for f in schema.fields if isinstance(f.dataType, (TimestampType, TimestampNTZType, DateType))]
    named = [c for c in times if "date" in c.lower() or "time" in c.lower()]
    numeric = [f.name for f in schema.fields if isinstance(f.dataType, NumericType)]
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]
    value = [c for c in numeric if "conso" in c.lower() or "kwh" in c.lower()]
    strings = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    time_col = named[0] if named else (times[0] if times else None)
    value_col = value[0] if value else (doubles[0] if doubles else None)
    return (name, time_col, value_col, numeric, strings)


def detect_column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Guess each table's time column, consumption column and numeric and
    categorical columns from its stored schema alone."""
    rows = [_roles(n, read_table(spark, root, n).schema)
            for n in ["halfhourly_load", "daily_load", "weather_hourly", "weather_daily", "forecasts"]]
    return spark.createDataFrame(
        rows, "table_name string, time_column string, value_column string, "
              "numeric_columns array<string>, categorical_columns array<string>")


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per area and day: which load feeds report it, and how far their energy
    and their number of readings differ.  Columns of an absent feed are null."""
    none = F.lit(None)
    daily = daily_series(spark, root, ["nb_pts", "Conso_kWh"]).select(
        "area", "Date", F.lit(1).alias("feed"), F.col("Conso_kWh").alias("daily_kwh"), none.cast("double").alias("halfhourly_kwh"),
        F.col("nb_pts").alias("daily_points"), none.cast("long").alias("halfhourly_points"))
    halfhourly = halfhourly_series(spark, root, ["Date", "Conso_moy"]).groupBy("area", "Date").agg(
        F.lit(2).alias("feed"), none.cast("double").alias("daily_kwh"), F.sum("Conso_moy").alias("halfhourly_kwh"),
        none.cast("long").alias("daily_points"), F.count("Conso_moy").alias("halfhourly_points"))
    values = ["daily_kwh", "halfhourly_kwh", "daily_points", "halfhourly_points"]
    # Each feed has one row per area and day at most, so the maximum is its value.
    both = daily.unionByName(halfhourly).groupBy("area", "Date").agg(
        F.sum("feed").alias("feeds"), *[F.max(c).alias(c) for c in values])
    source = F.when(F.col("feeds") == 3, "both").when(F.col("feeds") == 1, "daily").otherwise("halfhourly")
    return both.select(
        "area", "Date", source.alias("source"), "daily_kwh", "halfhourly_kwh",
        (F.col("daily_kwh") - F.col("halfhourly_kwh")).alias("diff_kwh"), "daily_points", "halfhourly_points",
        (F.col("daily_points") - F.col("halfhourly_points")).alias("diff_points"))
