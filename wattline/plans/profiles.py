"""Consumption profiles: totals, resampling, calendar and seasonal profiles,
distribution figures and duration curves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import DAY_NAMES, SEASONS, iso_week, season, weekday
from ..operators.joins import broadcast_if_small
from ..operators.ordering import rank_within
from ..session import materialize
from ..operators.quantiles import exact_quantiles
from ..sources.catalog import read_table
from .inputs import daily_series, halfhourly_series


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily kWh per household of each area, summed from current half-hourly readings."""
    s = halfhourly_series(spark, root, ["Acorn", "Date", "Conso_moy"])
    return s.groupBy("area", "Date").agg(
        F.min("Acorn").alias("Acorn"), F.sum("Conso_moy").alias("daily_kwh"),
        F.count("Conso_moy").alias("n_slots"))


def hourly_downsample(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means on a complete grid of left-closed, start-labelled hours per area."""
    s = halfhourly_series(spark, root, ["Conso_moy"]).withColumn("hour_start", F.date_trunc("hour", "DateTime").cast("timestamp_ntz"))
    binned = s.groupBy("area", "hour_start").agg(F.avg("Conso_moy").alias("mean_kwh"),
                                                 F.count("Conso_moy").alias("n"))
    spine = (binned.groupBy("area").agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b"))
             .select("area", F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")))
    return (spine.join(binned, ["area", "hour_start"], "left")
            .select("area", "hour_start", "mean_kwh", F.coalesce("n", F.lit(0)).alias("n")))


def calendar_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily kWh per segment at five calendar grains in one grouping-sets pass."""
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).where(F.col("Conso_kWh").isNotNull()).select(
        "Acorn", "Conso_kWh", season("Date").alias("season"), weekday("Date").alias("weekday"),
        iso_week("Date").alias("iso_week"), F.month("Date").cast("int").alias("month"))
    g = s.groupingSets(
        [["Acorn", "weekday"], ["Acorn", "season", "weekday"], ["Acorn", "iso_week"],
         ["Acorn", "season"], ["Acorn", "month"]],
        "Acorn", "season", "weekday", "iso_week", "month",
    ).agg(F.avg("Conso_kWh").alias("mean_kwh"), F.count("Conso_kWh").alias("n"),
          F.grouping_id().alias("gid"))
    # grouping_id bits, most significant first: Acorn, season, weekday, iso_week, month
    grain = (F.when(F.col("gid") == 0b01011, "weekday").when(F.col("gid") == 0b00011, "season_weekday")
             .when(F.col("gid") == 0b01101, "iso_week").when(F.col("gid") == 0b00111, "season")
             .otherwise("month"))
    return g.select("Acorn", grain.alias("grain"), "season", "weekday", "iso_week", "month", "mean_kwh", "n")


def _hh_values(spark: SparkSession, root: str) -> DataFrame:
    return halfhourly_series(spark, root, ["Acorn", "Conso_moy"]).where(F.col("Conso_moy").isNotNull())


def hour_weekday_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean per segment by hour x weekday, with the extreme cells over all segments."""
    s = _hh_values(spark, root)
    cells = s.groupBy("Acorn", F.hour("DateTime").alias("hour"), weekday("DateTime").alias("day_index")).agg(
        F.avg("Conso_moy").alias("mean_kwh"))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    # The cell table is bounded by segments x 24 x 7 rows, so one task may hold it.
    every = Window.partitionBy()
    return cells.select("Acorn", "hour", F.element_at(names, F.col("day_index") + 1).alias("day_name"),
                        "day_index", "mean_kwh", F.min("mean_kwh").over(every).alias("all_min"),
                        F.max("mean_kwh").over(every).alias("all_max"))


def seasonal_bands(spark: SparkSession, root: str) -> DataFrame:
    """Mean and a one-std band per segment, season and hour of day."""
    s = _hh_values(spark, root)
    g = s.groupBy("Acorn", season("DateTime").alias("season"), F.hour("DateTime").alias("hour")).agg(
        F.avg("Conso_moy").alias("mean_kwh"), F.stddev_samp("Conso_moy").alias("std_kwh"),
        F.count("Conso_moy").alias("n"))
    return g.select("Acorn", "season", "hour", "mean_kwh", "std_kwh",
                    (F.col("mean_kwh") - F.col("std_kwh")).alias("lower"),
                    (F.col("mean_kwh") + F.col("std_kwh")).alias("upper"), "n")


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hour and level of the highest and lowest hourly mean per segment and
    season; the earliest hour wins a tie."""
    s = _hh_values(spark, root)
    hourly = s.groupBy("Acorn", season("DateTime").alias("season"), F.hour("DateTime").alias("hour")).agg(
        F.avg("Conso_moy").alias("m"))
    out = hourly.groupBy("Acorn", "season").agg(
        F.max_by(F.struct("hour", "m"), F.struct(F.col("m"), -F.col("hour"))).alias("pk"),
        F.min_by(F.struct("hour", "m"), F.struct(F.col("m"), F.col("hour"))).alias("lo"))
    return out.select("Acorn", "season", F.col("pk.hour").alias("peak_hour"), F.col("pk.m").alias("peak_kwh"),
                      F.col("lo.hour").alias("low_hour"), F.col("lo.m").alias("low_kwh"))


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Moments, quartiles, IQR, CV and range per segment and season (unrounded)."""
    # Written once: the moments and the quantiles both read the values.
    s = materialize(_hh_values(spark, root).select("Acorn", season("DateTime").alias("season"), "Conso_moy"), "season_values")
    m = s.groupBy("Acorn", "season").agg(
        F.avg("Conso_moy").alias("mean"), F.stddev_samp("Conso_moy").alias("std"),
        F.min("Conso_moy").alias("min"), F.max("Conso_moy").alias("max"))
    q = exact_quantiles(s, ["Acorn", "season"], "Conso_moy", [0.25, 0.5, 0.75], ["q25", "median", "q75"], materialized=True)
    j = q.join(m, ["Acorn", "season"])
    return j.select("Acorn", "season", "n", "mean", "median", "std", "min", "max", "q25", "q75",
                    (F.col("q75") - F.col("q25")).alias("iqr"), F.try_divide("std", "mean").alias("cv"),
                    (F.col("max") - F.col("min")).alias("value_range"))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and values beyond the fences per segment and hour."""
    # Values are written once: the quantiles and the whisker pass both read them.
    s = materialize(_hh_values(spark, root).select("Acorn", F.hour("DateTime").alias("hour"),
                                                   F.col("Conso_moy").alias("v")), "box_values")
    q = exact_quantiles(s, ["Acorn", "hour"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], materialized=True)
    # The quartile table feeds the whisker join and the result: written once.
    q = materialize(q, "box_quartiles")
    q = q.withColumn("lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per segment and hour: bounded, so it is broadcast to the values.
    j = s.join(broadcast_if_small(q.select("Acorn", "hour", "lo_f", "hi_f")), ["Acorn", "hour"])
    w = j.groupBy("Acorn", "hour").agg(
        F.min(F.when(F.col("v") >= F.col("lo_f"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("hi_f"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("lo_f")) | (F.col("v") > F.col("hi_f"))).alias("n_outside"))
    return q.join(w, ["Acorn", "hour"]).select("Acorn", "hour", "q1", "median", "q3", "whisker_low",
                                               "whisker_high", "n_outside")


def density_curve(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of daily kWh per segment on an even grid from
    min to max, bandwidth s * n^(-1/5)."""
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).where(F.col("Conso_kWh").isNotNull()).select(
        "Acorn", F.col("Conso_kWh").alias("v"))
    st = s.groupBy("Acorn").agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                                F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = st.where((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = st.select("Acorn", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"),
                     "lo", "hi").withColumn("x", F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / (points - 1))
    # The grid has `points` rows per segment, a bounded table, so it is broadcast.
    j = s.join(broadcast_if_small(grid.select("Acorn", "j", "x", "h", "n"), derived=True), "Acorn")
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = j.groupBy("Acorn", "j", "x", "h", "n").agg(F.sum(F.exp(-z * z / 2.0)).alias("k"))
    return dens.select("Acorn", F.col("j").cast("int").alias("j"), "x",
                       (F.col("k") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))).alias("density"))


def load_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Half-hourly values per area in descending order against the percent of
    time each is exceeded (100 * i / n, i from 0)."""
    # The two-column values feed three passes: written once, read three times.
    s = materialize(_hh_values(spark, root).select("area", F.col("Conso_moy").alias("value")), "duration_values")
    ranked = rank_within(s, ["area"], "value", "i", descending=True)
    n = s.groupBy("area").agg(F.count(F.lit(1)).alias("n"))
    return ranked.join(n, "area").select("area", "i", "value", (F.lit(100.0) * F.col("i") / F.col("n")).alias("pct"))


def approx_quantile_profiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles per segment and hour from a mergeable sketch: rank error at
    most n / accuracy, memory bounded per group whatever its size."""
    s = _hh_values(spark, root)
    g = s.groupBy("Acorn", F.hour("DateTime").alias("hour")).agg(
        F.count("Conso_moy").alias("n"),
        F.percentile_approx("Conso_moy", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("Acorn", "hour", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))


def season_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Segment x season matrices of mean, CV and range of daily kWh."""
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).where(F.col("Conso_kWh").isNotNull())
    g = s.groupBy("Acorn", season("Date").alias("season")).agg(
        F.avg("Conso_kWh").alias("mean"), F.stddev_samp("Conso_kWh").alias("sd"),
        F.min("Conso_kWh").alias("lo"), F.max("Conso_kWh").alias("hi"))
    long = g.select("Acorn", "season", F.explode(F.array(
        F.struct(F.lit("mean").alias("stat"), F.col("mean").alias("v")),
        F.struct(F.lit("cv").alias("stat"), F.try_divide("sd", "mean").alias("v")),
        F.struct(F.lit("range").alias("stat"), (F.col("hi") - F.col("lo")).alias("v")))).alias("x"))
    long = long.select("Acorn", "season", "x.stat", "x.v")
    return long.groupBy("Acorn", "stat").pivot("season", SEASONS).agg(F.first("v")).select(
        "Acorn", "stat", *SEASONS)


def trailing_period(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Each area's readings from its last ``days`` days, inclusive."""
    ends = read_table(spark, root, "halfhourly_load").groupBy("area").agg(F.max("DateTime").alias("end"))
    # The earliest start over all areas, as a literal that reaches the scan.
    start = ends.agg(F.min("end") - F.expr(f"INTERVAL {days} DAYS")).first()[0]
    s = halfhourly_series(spark, root, ["Conso_moy"]).where(F.col("DateTime") >= F.lit(start))
    last = F.max("DateTime").over(Window.partitionBy("area"))
    return s.select("area", "DateTime", "Conso_moy", last.alias("_last")).where(
        F.col("DateTime") >= F.col("_last") - F.expr(f"INTERVAL {days} DAYS")).drop("_last")


def series_head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows of each area's daily history."""
    s = daily_series(spark, root, ["Conso_kWh"])
    asc = F.row_number().over(Window.partitionBy("area").orderBy("Date"))
    desc = F.row_number().over(Window.partitionBy("area").orderBy(F.col("Date").desc()))
    r = s.select("area", "Date", "Conso_kWh", asc.alias("a"), desc.alias("d")).where(
        (F.col("a") <= n) | (F.col("d") <= n))
    ends = F.array(F.struct(F.lit("head").alias("end"), F.col("a").alias("pos")),
                   F.struct(F.lit("tail").alias("end"), F.col("d").alias("pos")))
    return r.select("area", "Date", "Conso_kWh", F.explode(F.filter(ends, lambda e: e["pos"] <= n)).alias("e")) \
        .select("area", "e.end", "e.pos", "Date", "Conso_kWh")
