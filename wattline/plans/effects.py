"""Calendar effects on daily consumption: outliers, weekend, Sunday and
holiday effects, and the holiday t-tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import season, weekday
from ..functions.numeric import pct_of
from ..functions.stats import student_t_two_sided_p
from ..operators.joins import broadcast_if_small
from ..operators.quantiles import exact_quantiles
from ..sources.catalog import read_table
from .inputs import daily_series, holiday_dates, with_holiday_flag


def _values(spark: SparkSession, root: str) -> DataFrame:
    return daily_series(spark, root, ["Acorn", "Conso_kWh"]).where(F.col("Conso_kWh").isNotNull())


def _fences(q: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - k * iqr).withColumn("upper_fence", F.col("q3") + k * iqr)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Area-days strictly outside their segment's 1.5 IQR fences, with a holiday flag."""
    s = _values(spark, root)
    f = _fences(exact_quantiles(s, ["Acorn"], "Conso_kWh", [0.25, 0.75], ["q1", "q3"]))
    # One row per segment: a bounded table, broadcast to the readings.
    j = s.join(broadcast_if_small(f.select("Acorn", "lower_fence", "upper_fence"), derived=True), "Acorn").where(
        (F.col("Conso_kWh") < F.col("lower_fence")) | (F.col("Conso_kWh") > F.col("upper_fence")))
    j = with_holiday_flag(j, holiday_dates(spark, root))
    return j.select("area", "Date", "Acorn", "Conso_kWh", "lower_fence", "upper_fence", "is_holiday")


# Every group of every grain reported by the outlier rates, in a fixed domain.
_GRAINS = ([("all", "all")] + [("weekday", str(d)) for d in range(7)]
           + [("season", s) for s in ["Winter", "Spring", "Summer", "Fall"]]
           + [("month", str(m)) for m in range(1, 13)])


def outlier_rates(spark: SparkSession, root: str) -> DataFrame:
    """Outlier counts and shares per segment overall and by weekday, season and
    month; empty groups report zeros."""
    s = _values(spark, root)
    tagged = s.select("Acorn", "Conso_kWh", F.explode(F.array(
        F.struct(F.lit("all").alias("grain"), F.lit("all").alias("group_value")),
        F.struct(F.lit("weekday").alias("grain"), weekday("Date").cast("string").alias("group_value")),
        F.struct(F.lit("season").alias("grain"), season("Date").alias("group_value")),
        F.struct(F.lit("month").alias("grain"), F.month("Date").cast("string").alias("group_value")))).alias("g")
    ).select("Acorn", "g.grain", "g.group_value", "Conso_kWh")
    keys = ["Acorn", "grain", "group_value"]
    f = _fences(exact_quantiles(tagged, keys, "Conso_kWh", [0.25, 0.75], ["q1", "q3"]))
    # Fences: at most segments x 24 groups, broadcast.
    j = tagged.join(broadcast_if_small(f.select(*keys, "lower_fence", "upper_fence"), derived=True), keys)
    counts = j.groupBy(*keys).agg(
        F.count_if((F.col("Conso_kWh") < F.col("lower_fence")) | (F.col("Conso_kWh") > F.col("upper_fence")))
        .alias("n_outliers"), F.count("Conso_kWh").alias("n_total"))
    domain = s.select("Acorn").distinct().select("Acorn", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), F.lit(v).alias("group_value")) for g, v in _GRAINS])).alias("g")
    ).select("Acorn", "g.grain", "g.group_value")
    out = domain.join(counts, keys, "left").select(
        *keys, F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
        F.coalesce("n_total", F.lit(0)).cast("long").alias("n_total"))
    return out.withColumn("pct", F.coalesce(
        F.try_divide(100.0 * F.col("n_outliers"), F.col("n_total")), F.lit(0.0)))


def weekend_effect(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday mean daily kWh per segment."""
    s = _values(spark, root)
    we = weekday("Date") >= 5
    g = s.groupBy("Acorn").agg(F.avg(F.when(~we, F.col("Conso_kWh"))).alias("weekday_mean"),
                               F.avg(F.when(we, F.col("Conso_kWh"))).alias("weekend_mean"))
    diff = F.col("weekend_mean") - F.col("weekday_mean")
    return g.select("Acorn", "weekday_mean", "weekend_mean", diff.alias("diff"),
                    pct_of(diff, F.col("weekday_mean")).alias("pct"))


def sunday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Sunday mean against the mean over all days, Sundays included."""
    s = _values(spark, root)
    g = s.groupBy("Acorn").agg(F.avg(F.when(weekday("Date") == 6, F.col("Conso_kWh"))).alias("sunday_mean"),
                               F.avg("Conso_kWh").alias("all_mean"))
    diff = F.col("sunday_mean") - F.col("all_mean")
    return g.select("Acorn", "sunday_mean", "all_mean", diff.alias("diff"),
                    pct_of(diff, F.col("all_mean")).alias("pct"))


def holiday_effect(spark: SparkSession, root: str) -> DataFrame:
    """Holiday against non-holiday mean daily kWh per segment."""
    s = with_holiday_flag(_values(spark, root), holiday_dates(spark, root))
    g = s.groupBy("Acorn").agg(
        F.avg(F.when(F.col("is_holiday"), F.col("Conso_kWh"))).alias("holiday_mean"),
        F.avg(F.when(~F.col("is_holiday"), F.col("Conso_kWh"))).alias("other_mean"),
        F.count_if(F.col("is_holiday")).alias("n_holiday_days"))
    diff = F.col("holiday_mean") - F.col("other_mean")
    return g.select("Acorn", "holiday_mean", "other_mean", diff.alias("diff"),
                    pct_of(diff, F.col("other_mean")).alias("pct"), "n_holiday_days")


def day_type(date_col: str = "Date") -> F.Column:
    wk = weekday(date_col)
    return F.when(F.col("is_holiday"), "Holiday").when(wk >= 5, "Weekend").otherwise("Weekday")


def day_type_ttest(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance t-test of holiday against weekend and against weekday
    consumption per segment, with Cohen's d and its label."""
    s = with_holiday_flag(_values(spark, root), holiday_dates(spark, root)).withColumn("dt", day_type())
    m = s.groupBy("Acorn", "dt").agg(F.avg("Conso_kWh").alias("mean"), F.stddev_samp("Conso_kWh").alias("std"),
                                     F.count("Conso_kWh").alias("n"))
    h = m.where(F.col("dt") == "Holiday").select("Acorn", F.col("mean").alias("mean1"),
                                                  F.col("std").alias("std1"), F.col("n").alias("n1"))
    o = m.where(F.col("dt") != "Holiday").select("Acorn", F.col("dt").alias("other"), F.col("mean").alias("mean2"),
                                                  F.col("std").alias("std2"), F.col("n").alias("n2"))
    j = h.join(o, "Acorn")
    n1, n2 = F.col("n1"), F.col("n2")
    s1 = F.coalesce(F.col("std1"), F.lit(0.0))
    s2 = F.coalesce(F.col("std2"), F.lit(0.0))
    pooled = F.sqrt(F.try_divide((n1 - 1) * s1 * s1 + (n2 - 1) * s2 * s2, (n1 + n2 - 2).cast("double")))
    j = j.withColumn("diff", F.col("mean1") - F.col("mean2")).withColumn("sp", pooled)
    pos_sp = F.col("sp").isNotNull() & (F.col("sp") > 0)
    t = F.when(pos_sp, F.col("diff") / (F.col("sp") * F.sqrt(1.0 / n1 + 1.0 / n2)))
    j = j.withColumn("t", t).withColumn("d", F.when(pos_sp, F.col("diff") / F.col("sp")).otherwise(F.lit(0.0)))
    j = j.withColumn("p", student_t_two_sided_p(F.col("t"), n1 + n2 - 2))
    ad = F.abs(F.col("d"))
    effect = (F.when(ad < 0.2, "negligible").when(ad < 0.5, "small").when(ad < 0.8, "medium").otherwise("large"))
    direction = F.when(F.col("d") > 0, "higher").when(F.col("d") < 0, "lower").otherwise("none")
    return j.select("Acorn", "other", "mean1", "std1", "n1", "mean2", "std2", "n2", "diff", "t", "p", "d",
                    F.coalesce(F.col("p") < alpha, F.lit(False)).alias("significant"),
                    effect.alias("effect"), direction.alias("direction"))


def holiday_readings(spark: SparkSession, root: str) -> DataFrame:
    """Current daily readings dated on a holiday (once even if listed twice)."""
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"])
    h = broadcast_if_small(holiday_dates(spark, root))
    return s.join(h, s["Date"] == h["_hday"], "left_semi").select("area", "Acorn", "Date", "Conso_kWh")


def day_category(spark: SparkSession, root: str) -> DataFrame:
    """Holiday, Weekend or Weekday for every date of the daily history, with
    the smallest holiday name listed for it."""
    dates = read_table(spark, root, "daily_load").select("Date").distinct()
    names = read_table(spark, root, "bank_holidays").groupBy(F.col("holiday_date").alias("Date")).agg(
        F.min("Type").alias("holiday_name"))
    j = dates.join(broadcast_if_small(names), "Date", "left")
    cat = (F.when(F.col("holiday_name").isNotNull(), "Holiday").when(weekday("Date") >= 5, "Weekend")
           .otherwise("Weekday"))
    return j.select("Date", cat.alias("category"), "holiday_name")
