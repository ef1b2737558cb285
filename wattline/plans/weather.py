"""Weather jobs: cleaning and upsampling of the observations, repair and
summaries of the daily table, and the temperature export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import day_name, epoch_seconds, weather_day
from ..functions.numeric import cdd, hdd, nan_to_null, round_half_even
from ..operators.neighbours import linear_between, nearest_non_null
from ..operators.ordering import global_position
from ..session import materialize, run_folder
from ..sources.catalog import read_table
from ..sources.schemas import DAILY_WEATHER_DOUBLES, DAILY_WEATHER_TIMES, HOURLY_WEATHER_DOUBLES
from ..sources.sinks import write_and_reload
from .inputs import daily_series, weather_by_day
from .quality import parsed_temperatures


def hourly_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per whole hour: repeats once, differing rows averaged (numbers)
    or their smallest value taken (strings); pressure filled linearly by
    position, trailing gaps with the last value, leading gaps left null."""
    raw = read_table(spark, root, "weather_hourly")
    on_hour = (F.minute("time") == 0) & (F.second("time") == 0)
    # One shuffle by day serves the de-duplication, the per-hour aggregate and
    # the day-block windows below.
    rows = raw.where(F.col("time").isNotNull() & on_hour).withColumn("_day", F.to_date("time")).repartition("_day")
    hourly = rows.distinct().groupBy("_day", "time").agg(
        *[F.avg(nan_to_null(c)).alias(c) for c in HOURLY_WEATHER_DOUBLES],
        F.min("precipType").alias("precipType"), F.min("icon").alias("icon"))
    pos = materialize(global_position(hourly, F.col("_day"), ["time"], "_pos"))
    nb = nearest_non_null(pos, F.col("_day"), "_pos", ["pressure"])
    filled = F.coalesce(linear_between("pressure", F.col("_pos"), "_prev_pressure", "_next_pressure"),
                        F.col("_prev_pressure")["v"])
    return nb.withColumn("pressure", filled).drop("_pos", "_prev_pressure", "_next_pressure", "_day")


def half_hour_weather(spark: SparkSession, root: str) -> DataFrame:
    """The clean half-hourly covariate table (see ``clean_hourly_weather``)."""
    hourly = hourly_observations(spark, root)
    bounds = hourly.agg(F.min("time").alias("a"), F.max("time").alias("b"))
    # Steps are generated day by day, so no single row explodes into the whole grid.
    days = bounds.select("a", "b", F.explode(F.sequence(F.to_date("a"), F.to_date("b"))).alias("d"))
    steps = days.select("a", "b", F.explode(F.sequence(
        F.col("d").cast("timestamp_ntz"),
        F.col("d").cast("timestamp_ntz") + F.expr("INTERVAL 1410 MINUTES"),
        F.expr("INTERVAL 30 MINUTES"))).alias("time")).where(
        (F.col("time") >= F.col("a")) & (F.col("time") <= F.col("b"))).select("time")
    grid = materialize(steps.join(hourly, "time", "left").withColumn("_sec", epoch_seconds("time")))
    cols = HOURLY_WEATHER_DOUBLES + ["precipType", "icon"]
    nb = nearest_non_null(grid, F.to_date("time"), "_sec", cols)
    out = {c: round_half_even(linear_between(c, F.col("_sec"), f"_prev_{c}", f"_next_{c}", unit=1_000_000_000), 2)
           for c in HOURLY_WEATHER_DOUBLES}
    out.update({c: F.col(f"_prev_{c}")["v"] for c in ["precipType", "icon"]})
    out["day_of_week"] = day_name("time")
    return nb.select("time", *[out[c].alias(c) for c in HOURLY_WEATHER_DOUBLES], out["precipType"].alias("precipType"),
                     out["icon"].alias("icon"), out["day_of_week"].alias("day_of_week"))


def clean_hourly_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw hourly weather to the clean half-hourly covariate table, written as
    Parquet: whole hours only, pressure gaps filled, time-weighted
    interpolation onto a 30-minute grid, numbers rounded half-to-even to 2
    places, categories carried forward, summary dropped, day name added."""
    return write_and_reload(spark, half_hour_weather(spark, root),
                            out or run_folder(spark, "clean_hourly_weather"))


def complete_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather rows with no null in any column, summary and all
    timestamps except ``time`` dropped, repeats once, with the described day."""
    w = read_table(spark, root, "weather_daily")
    # Null in any column (NaN is a value here, unlike dropna's rule).
    complete = None
    for c in w.columns:
        complete = F.col(c).isNotNull() if complete is None else (complete & F.col(c).isNotNull())
    w = w.where(complete)
    keep = [c for c in w.columns if c not in ("summary",) and (c == "time" or c not in DAILY_WEATHER_TIMES)]
    w = w.select(*keep).distinct()
    return w.select(weather_day("time").alias("day"), "time", *DAILY_WEATHER_DOUBLES, "icon", "precipType")


def clean_daily_weather(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Complete daily weather rows (see ``complete_daily_weather``), written as Parquet."""
    return write_and_reload(spark, complete_daily_weather(spark, root),
                            out or run_folder(spark, "clean_daily_weather"))


def repair_daily_weather(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily rows in time order with cloud cover filled linearly by
    position (trailing gaps with the last value, leading left null) and the
    UV index time dropped."""
    w = read_table(spark, root, "weather_daily").distinct().drop("uvIndexTime")
    pos = global_position(w, F.year("time"), ["time"], "_pos")
    nb = nearest_non_null(pos, F.year("time"), "_pos", ["cloudCover"])
    filled = F.coalesce(linear_between("cloudCover", F.col("_pos"), "_prev_cloudCover", "_next_cloudCover"),
                        F.col("_prev_cloudCover")["v"])
    others = [c for c in w.columns if c not in ("time", "cloudCover")]
    return nb.select("time", filled.alias("cloudCover"), *others)


def parse_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """The temperature export with text timestamps (bare dates are midnight)
    and decimal-comma numbers parsed; failures become null."""
    return parsed_temperatures(spark, root)


def degree_days(spark: SparkSession, root: str) -> DataFrame:
    """Heating (base 18) and cooling (base 21) degree days per day from the
    daily maximum, and from the mean of maximum and minimum."""
    w = weather_by_day(spark, root)
    tmean = (F.col("temperatureMax") + F.col("temperatureMin")) / 2.0
    return w.select("day", hdd("temperatureMax").alias("HDD"), cdd("temperatureMax").alias("CDD"),
                    hdd(tmean).alias("hdd_mean"), cdd(tmean).alias("cdd_mean"))


def weather_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Maximum temperature x humidity and the real and apparent temperature ranges per day."""
    w = weather_by_day(spark, root)
    return w.select("day", (F.col("temperatureMax") * F.col("humidity")).alias("temp_humidity"),
                    (F.col("temperatureMax") - F.col("temperatureMin")).alias("temp_difference"),
                    (F.col("apparentTemperatureMax") - F.col("apparentTemperatureMin")).alias("apparent_temp_diff"))


def unpivot_weather_long(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather in long form: one row per distinct row and variable, missing values dropped."""
    w = read_table(spark, root, "weather_daily").distinct()
    long = w.select("time", weather_day("time").alias("day"), *DAILY_WEATHER_DOUBLES).unpivot(
        ["time", "day"], DAILY_WEATHER_DOUBLES, "variable", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def winter_climatology(spark: SparkSession, root: str) -> DataFrame:
    """December-February mean, sample std and count of each daily weather
    variable (area null) and of each area's client count."""
    w = weather_by_day(spark, root).where(F.month("day").isin(12, 1, 2))
    wl = w.select(*[nan_to_null(c).alias(c) for c in DAILY_WEATHER_DOUBLES]).unpivot(
        [], DAILY_WEATHER_DOUBLES, "variable", "v")
    weather = wl.groupBy("variable").agg(F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                                         F.count("v").alias("n")).select(
        F.lit(None).cast("string").alias("area"), "variable", "mean", "std", "n")
    d = daily_series(spark, root, ["nb_clients"]).where(F.month("Date").isin(12, 1, 2))
    clients = d.groupBy("area").agg(F.avg("nb_clients").alias("mean"), F.stddev_samp("nb_clients").alias("std"),
                                    F.count("nb_clients").alias("n")).select(
        "area", F.lit("nb_clients").alias("variable"), "mean", "std", "n")
    return weather.unionByName(clients)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """0-based codes of the icon and precipitation type values in sorted string order."""
    w = read_table(spark, root, "weather_daily")
    vals = w.select(F.explode(F.array(
        F.struct(F.lit("icon").alias("column_name"), F.col("icon").alias("value")),
        F.struct(F.lit("precipType").alias("column_name"), F.col("precipType").alias("value")))).alias("x")
    ).select("x.*").where(F.col("value").isNotNull()).distinct()
    return vals.select("column_name", "value", (F.dense_rank().over(
        Window.partitionBy("column_name").orderBy("value")) - 1).cast("int").alias("code"))
