"""Correlation jobs: consumption against weather, at the same time and at
earlier hours and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null, pearson
from ..operators.correlation import pairwise_correlations
from ..operators.joins import broadcast_if_small
from ..sources.catalog import read_table
from ..sources.schemas import DAILY_WEATHER_DOUBLES
from .inputs import daily_series, halfhourly_series, weather_by_day

# Weather variables paired with consumption at earlier hours and days.
HOURLY_LAG_VARS = ["temperature", "humidity", "windSpeed", "apparentTemperature", "dewPoint", "pressure"]
DAILY_LAG_VARS = ["temperatureMax", "temperatureMin", "humidity", "windSpeed", "pressure", "cloudCover",
                  "apparentTemperatureMax", "apparentTemperatureMin"]


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r and pair count for every ordered pair of daily consumption and
    the 17 daily weather variables, per segment."""
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).select("Acorn", "Date", "Conso_kWh")
    w = weather_by_day(spark, root).select("day", *DAILY_WEATHER_DOUBLES)
    # One weather row per day: bounded by the calendar, broadcast.
    j = s.join(broadcast_if_small(w), s["Date"] == w["day"])
    return pairwise_correlations(j, ["Acorn"], ["Conso_kWh", *DAILY_WEATHER_DOUBLES])


def _lagged(load: DataFrame, weather: DataFrame, time_col: str, wtime: str, lags: list[int], variables: list[str],
            unit: str, shift) -> DataFrame:
    shifted = load.select("Acorn", "y", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"), time_col)
    shifted = shifted.withColumn("_t", shift(F.col(time_col), F.col("lag")))
    j = shifted.join(broadcast_if_small(weather), shifted["_t"] == weather[wtime])
    g = j.groupBy("Acorn", "lag").agg(*[F.struct(pearson("y", v).alias("r"), F.regr_count(v, "y").alias("n"))
                                        .alias(v) for v in variables])
    long = g.select("Acorn", "lag", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}.r").alias("r"), F.col(f"{v}.n").alias("n"))
        for v in variables])).alias("x")).select("Acorn", "lag", "x.*")
    return long.select("Acorn", F.lit(unit).alias("unit"), "variable", F.col("lag").cast("int").alias("lag"), "r", "n")


def hourly_lagged(spark: SparkSession, root: str) -> DataFrame:
    s = halfhourly_series(spark, root, ["Acorn", "Conso_moy"]).where(F.minute("DateTime") == 0).select(
        "Acorn", "DateTime", F.col("Conso_moy").alias("y"))
    raw = read_table(spark, root, "weather_hourly").select("time", *HOURLY_LAG_VARS).distinct()
    w = raw.groupBy("time").agg(*[F.avg(nan_to_null(v)).alias(v) for v in HOURLY_LAG_VARS])
    return _lagged(s, w, "DateTime", "time", list(range(1, 7)), HOURLY_LAG_VARS, "hour",
                   lambda t, k: t - F.make_dt_interval(hours=k))


def daily_lagged(spark: SparkSession, root: str) -> DataFrame:
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).select("Acorn", "Date", F.col("Conso_kWh").alias("y"))
    w = weather_by_day(spark, root).select("day", *[nan_to_null(v).alias(v) for v in DAILY_LAG_VARS])
    out = _lagged(s, w, "Date", "day", list(range(1, 8)), DAILY_LAG_VARS, "day", lambda d, k: F.date_sub(d, k))
    return out.withColumn("r", F.coalesce("r", F.lit(0.0)))


def lagged_correlation(spark: SparkSession, root: str) -> DataFrame:
    """r between consumption and weather 1-6 hours earlier (six variables) and
    1-7 days earlier (eight variables), per segment."""
    return hourly_lagged(spark, root).unionByName(daily_lagged(spark, root))


def best_lags(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Each variable's daily lag of largest |r| (shortest on a tie), and the
    ``top`` variables per segment by that |r|."""
    d = daily_lagged(spark, root)
    best = d.groupBy("Acorn", "variable").agg(F.max_by(F.struct("lag", "r"), F.struct(F.abs("r"), -F.col("lag")))
                                              .alias("b")).select("Acorn", "variable", "b.lag", "b.r")
    w = Window.partitionBy("Acorn").orderBy(F.abs("r").desc(), F.col("variable"))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("Acorn", "rank", "variable", F.col("lag").alias("best_lag"), "r")


# Strength classes by |r|, from the strongest down.
STRENGTHS = ["strong", "moderate", "weak", "negligible"]


def correlation_strength(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of the segment correlation pairs in each strength class."""
    m = correlation_matrix(spark, root).where((F.col("col_a") < F.col("col_b")) & F.col("r").isNotNull())
    a = F.abs("r")
    cls = F.when(a > 0.7, "strong").when(a > 0.3, "moderate").when(a > 0.1, "weak").otherwise("negligible")
    g = m.groupBy("Acorn").agg(*[F.count_if(cls == s).alias(s) for s in STRENGTHS], F.count(F.lit(1)).alias("_tot"))
    long = g.select("Acorn", "_tot", F.explode(F.array(*[
        F.struct(F.lit(s).alias("strength"), F.col(s).alias("n")) for s in STRENGTHS])).alias("x"))
    return long.select("Acorn", "x.strength", "x.n", (F.col("x.n") / F.col("_tot")).alias("share"))


AUTOCORR_LAGS = list(range(1, 15))


def load_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Per area, Pearson r of daily consumption with itself 1 to 14 calendar
    days earlier (pairs where both days are known), the profile behind the
    choice of lags for the daily models."""
    from ..operators.windows import calendar_lags
    s = daily_series(spark, root, ["Conso_kWh"]).select("area", "Date", "Conso_kWh")
    s = calendar_lags(s, ["area"], "Date", "Conso_kWh", {f"_l{k}": k for k in AUTOCORR_LAGS})
    g = s.groupBy("area").agg(*[F.struct(pearson("Conso_kWh", f"_l{k}").alias("r"),
                                         F.regr_count("Conso_kWh", f"_l{k}").alias("n")).alias(f"_c{k}")
                                for k in AUTOCORR_LAGS])
    long = g.select("area", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_c{k}.r").alias("r"), F.col(f"_c{k}.n").alias("n"))
        for k in AUTOCORR_LAGS])).alias("x"))
    return long.select("area", "x.lag", "x.r", "x.n")
