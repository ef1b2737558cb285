"""Feature jobs: calendar features, model tables, series windows, lags,
smoothing, gap filling and look-back samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.numeric import cdd, hdd
from ..operators import windows as win
from ..operators.features import align_features, cyclical
from ..operators.joins import broadcast_if_small
from ..session import run_folder
from ..sources.catalog import read_table
from ..sources.sinks import write_and_reload
from .inputs import daily_series, halfhourly_series, holiday_dates, weather_by_day, with_holiday_flag
from .weather import complete_daily_weather, half_hour_weather

SERIES = ["area"]
# The eleven daily weather numbers kept for models (six redundant temperatures dropped).
DAILY_MODEL_WEATHER = ["temperatureMax", "temperatureMin", "windBearing", "windSpeed", "dewPoint", "cloudCover",
                       "pressure", "visibility", "humidity", "uvIndex", "moonPhase"]
# Numeric inputs of the half-hourly models, in model order.
INTRADAY_NUMERIC = ["visibility", "windBearing", "temperature", "dewPoint", "pressure", "windSpeed", "humidity",
                    "hour", "dayofweek", "month", "dayofyear", "is_holiday"]


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, names, flags, seasons and cyclical encodings per date of the daily history."""
    d = read_table(spark, root, "daily_load").select("Date").distinct()
    wd = cal.weekday("Date")
    return d.select(
        "Date", wd.alias("weekday"), F.dayofmonth("Date").alias("day"), F.month("Date").alias("month"),
        F.dayofyear("Date").alias("dayofyear"), F.quarter("Date").alias("quarter"),
        cal.iso_week("Date").alias("iso_week"), cal.day_name("Date").alias("day_name"),
        cal.month_name("Date").alias("month_name"), F.date_format("Date", "yyyy-MM-dd").alias("date_text"),
        cal.is_weekend("Date").alias("is_weekend"), cal.is_month_start("Date").alias("is_month_start"),
        cal.is_month_end("Date").alias("is_month_end"), cal.season("Date").alias("season"),
        cal.season_binned("Date").alias("season_binned"),
        cal.cyc_sin(wd, 7).alias("dow_sin"), cal.cyc_cos(wd, 7).alias("dow_cos"),
        cal.cyc_sin(F.month("Date"), 12).alias("month_sin"), cal.cyc_cos(F.month("Date"), 12).alias("month_cos"),
        cal.cyc_sin(F.dayofyear("Date"), 365).alias("doy_sin"), cal.cyc_cos(F.dayofyear("Date"), 365).alias("doy_cos"))


def intraday_rows(spark: SparkSession, root: str, weather: DataFrame | None = None, load: DataFrame | None = None) -> DataFrame:
    """Current half-hourly load joined to the clean half-hourly weather at the
    same time, with holiday flag and calendar parts.  The partitioning of
    ``load``, the current rows by default, is kept."""
    s = load if load is not None else halfhourly_series(spark, root, ["Acorn", "nb_clients", "Conso_moy"])
    about = [c for c in ("Acorn", "DateTime", "nb_clients") if c in s.columns]
    w = (weather if weather is not None else half_hour_weather(spark, root)).drop("apparentTemperature", "day_of_week")
    # The weather grid is one row per half-hour of the covered period (fixed by
    # the time span, not by the number of series), so it is broadcast.  All that
    # follows from the time alone is worked out there, not on every load row.
    w = with_holiday_flag(w.withColumn("_d", F.to_date("time")), holiday_dates(spark, root), "_d").drop("_d")
    w = w.withColumns({"is_holiday": F.col("is_holiday").cast("int"), "hour": F.hour("time"), "dayofweek": cal.weekday("time"),
                       "month": F.month("time"), "dayofyear": F.dayofyear("time")})
    j = s.join(broadcast_if_small(w), s["DateTime"] == w["time"])
    return j.select("area", *about, "Conso_moy", "visibility", "windBearing",
                    "temperature", "dewPoint", "pressure", "windSpeed", "humidity", "precipType", "icon",
                    "is_holiday", "hour", "dayofweek", "month", "dayofyear")


def intraday_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the half-hourly model table."""
    return write_and_reload(spark, intraday_rows(spark, root), out or run_folder(spark, "intraday_feature_table"))


def complete_weather_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Complete daily weather, the earliest row of each described day."""
    w = complete_daily_weather(spark, root)
    cols = [c for c in w.columns if c != "day"]
    return w.groupBy("day").agg(F.min_by(F.struct(*cols), F.col("time")).alias("_w")).select(
        "day", *[F.col(f"_w.{c}").alias(c) for c in cols])


def daily_join(spark: SparkSession, root: str, complete: bool = True) -> DataFrame:
    """Current daily load inner-joined to the weather of its day (complete
    rows only by default).  The weather side holds one row per day, a bound
    set by the calendar, so it is broadcast."""
    s = daily_series(spark, root, ["Acorn", "nb_clients", "Conso_kWh"])
    w = complete_weather_by_day(spark, root) if complete else weather_by_day(spark, root)
    return s.join(broadcast_if_small(w), s["Date"] == w["day"]).drop("day")


def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    j = with_holiday_flag(daily_join(spark, root), holiday_dates(spark, root))
    wd = cal.weekday("Date")
    return j.select(
        "area", "Acorn", "Date", "nb_clients", "Conso_kWh", *DAILY_MODEL_WEATHER, "icon", "precipType",
        F.col("is_holiday").cast("int").alias("is_holiday"), wd.alias("dayofweek"), F.month("Date").alias("month"),
        F.dayofyear("Date").alias("dayofyear"), cal.is_weekend("Date").alias("is_weekend"),
        cal.cyc_sin(wd, 7).alias("dow_sin"), cal.cyc_cos(wd, 7).alias("dow_cos"),
        cal.cyc_sin(F.month("Date"), 12).alias("month_sin"), cal.cyc_cos(F.month("Date"), 12).alias("month_cos"),
        cal.cyc_sin(F.dayofyear("Date"), 365).alias("doy_sin"), cal.cyc_cos(F.dayofyear("Date"), 365).alias("doy_cos"))


def daily_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the daily model table: load joined to complete daily
    weather with holiday, calendar, cyclical and weekend columns."""
    return write_and_reload(spark, daily_rows(spark, root), out or run_folder(spark, "daily_feature_table"))


def history_rows(spark: SparkSession, root: str) -> DataFrame:
    j = daily_join(spark, root)
    j = win.row_lags(j, SERIES, "Date", "Conso_kWh", [1, 7, 14], prefix="lag")
    j = win.rolling(j, SERIES, "Date", "Conso_kWh", 7, {"mean": "roll7_mean", "std": "roll7_std"},
                    include_current=False, min_count=1)
    return j.select("area", "Acorn", "Date", "Conso_kWh", "lag1", "lag7", "lag14", "roll7_mean", "roll7_std",
                    hdd("temperatureMax").alias("HDD"), cdd("temperatureMax").alias("CDD"),
                    cal.day_name("Date").alias("dow"), cal.month_name("Date").alias("month_name"))


def history_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Leak-free lags, prior-window statistics, degree days and names per
    area-day, written partitioned by segment so each can be read alone."""
    return write_and_reload(spark, history_rows(spark, root), out or run_folder(spark, "history_feature_table"),
                            partition_by=["Acorn"])


ADV_LAGS = [1, 2, 3, 7, 14, 21, 28]
ADV_WINDOWS = [3, 7, 14, 21, 30]
ADV_ALPHAS = {"ema_0_1": 0.1, "ema_0_3": 0.3, "ema_0_5": 0.5}


def advanced_features(df: DataFrame, value: str = "Conso_kWh", drop_warmup: bool = True) -> DataFrame:
    """Adds the wide boosted-tree feature set to daily rows holding weather:
    every window ends the day before, so no feature sees its own target."""
    df = win.row_lags(df, SERIES, "Date", value, ADV_LAGS)
    for n in ADV_WINDOWS:
        df = win.rolling(df, SERIES, "Date", value, n,
                         {s: f"rolling_{s}_{n}" for s in ("mean", "std", "min", "max")}, include_current=False)
    df = win.ewma_adjusted(df, SERIES, "Date", value, {f"_cur_{k}": a for k, a in ADV_ALPHAS.items()})
    w = Window.partitionBy(*SERIES).orderBy("Date")
    df = df.withColumns({k: F.lag(f"_cur_{k}", 1).over(w) for k in ADV_ALPHAS}).drop(
        *[f"_cur_{k}" for k in ADV_ALPHAS])
    wd = cal.weekday("Date")
    df = df.withColumns({
        "day": F.dayofmonth("Date"), "week_of_year": cal.iso_week("Date"), "quarter": F.quarter("Date"),
        "dayofweek": wd, "month": F.month("Date"), "dayofyear": F.dayofyear("Date"),
        "is_weekend": cal.is_weekend("Date"), "is_month_start": cal.is_month_start("Date"),
        "is_month_end": cal.is_month_end("Date"),
        **cyclical({"dow": (wd, 7), "month": (F.month("Date"), 12), "doy": (F.dayofyear("Date"), 365)}),
        "temp_humidity": F.col("temperatureMax") * F.col("humidity"),
        "temp_difference": F.col("temperatureMax") - F.col("temperatureMin")})
    if drop_warmup:
        df = df.withColumn("_full", F.count(value).over(w.rowsBetween(-30, -1)) == 30)
        df = df.where("_full").drop("_full")
    return df


def advanced_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the wide daily feature table for boosted-tree models."""
    df = advanced_features(daily_join(spark, root))
    feats = [f"lag_{k}" for k in ADV_LAGS] + [f"rolling_{s}_{n}" for n in ADV_WINDOWS
                                              for s in ("mean", "std", "min", "max")] + list(ADV_ALPHAS)
    cal_cols = ["day", "week_of_year", "quarter", "dayofweek", "month", "dayofyear", "is_weekend", "is_month_start",
                "is_month_end", "dow_sin", "dow_cos", "month_sin", "month_cos", "doy_sin", "doy_cos"]
    first = ["area", "Date", "Conso_kWh", "lag_1", "lag_7", "lag_28", "rolling_mean_3", "rolling_std_30",
             "rolling_max_30", "ema_0_1", "ema_0_5", "week_of_year", "quarter", "temp_humidity", "temp_difference"]
    rest = [c for c in ["Acorn", *feats, *cal_cols, *DAILY_MODEL_WEATHER, "icon", "precipType"] if c not in first]
    df = df.select(*first, *rest)
    return write_and_reload(spark, df, out or run_folder(spark, "advanced_feature_table"))


def left_join_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every current daily row with the weather of its day, null when absent."""
    s = daily_series(spark, root, ["Conso_kWh"])
    w = weather_by_day(spark, root).select("day", "temperatureMax", "temperatureMin", "humidity", "cloudCover")
    w = w.withColumn("_hit", F.lit(True))
    j = s.join(broadcast_if_small(w), s["Date"] == w["day"], "left")
    return j.select("area", "Date", "Conso_kWh", "temperatureMax", "temperatureMin", "humidity", "cloudCover",
                    F.coalesce("_hit", F.lit(False)).alias("has_weather"))


def future_covariates(spark: SparkSession, root: str, horizon: int = 32) -> DataFrame:
    """Weather of each of the ``horizon`` days after each area's last date,
    null where the day has none."""
    last = read_table(spark, root, "daily_load").groupBy("area").agg(F.max("Date").alias("_last"))
    spine = last.select("area", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("Date"))
    w = weather_by_day(spark, root).select("day", "temperatureMax", "temperatureMin", "humidity", "windSpeed",
                                           "cloudCover")
    j = spine.join(broadcast_if_small(w), spine["Date"] == w["day"], "left")
    return j.select("area", "Date", "temperatureMax", "temperatureMin", "humidity", "windSpeed", "cloudCover")


def horizon_spine(spark: SparkSession, root: str, steps: int = 96) -> DataFrame:
    """The ``steps`` half-hours after each area's last reading."""
    raw = read_table(spark, root, "halfhourly_load")
    # The Acorn on the last row; the smallest one if several rows share it.
    acorn = raw.groupBy("area").agg(
        F.max("DateTime").alias("_last"),
        F.min_by("Acorn", F.struct(-cal.epoch_seconds("DateTime"), F.col("Acorn"))).alias("Acorn"))
    return acorn.select("area", "Acorn", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("i"), "_last").select(
        "area", "Acorn", "i", (F.col("_last") + F.make_dt_interval(mins=F.col("i") * 30)).alias("DateTime"))


def align_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs in declared order, absent columns and nulls set to zero."""
    j = left_join_weather(spark, root)
    names = ["temperatureMax", "humidity", "cloudCover", "snowDepth", "Conso_kWh"]
    return j.select("area", "Date", align_features(j, names).alias("features"))


def _series(spark: SparkSession, root: str) -> DataFrame:
    return daily_series(spark, root, ["Conso_kWh"]).select("area", "Date", "Conso_kWh")


def row_lags(spark: SparkSession, root: str) -> DataFrame:
    """Daily kWh lagged by 1, 2, 3, 7, 14, 21 and 28 rows of the same area."""
    return win.row_lags(_series(spark, root), SERIES, "Date", "Conso_kWh", ADV_LAGS)


def calendar_lags(spark: SparkSession, root: str) -> DataFrame:
    """Daily kWh exactly one and seven calendar days earlier, null across gaps."""
    df = win.calendar_lags(_series(spark, root), SERIES, "Date", "Conso_kWh", {"prev_day": 1, "prev_week": 7})
    return df.select("area", "Date", "prev_day", "prev_week")


def rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean, sample std, min and max over 3 to 30 rows, current row included."""
    df = _series(spark, root)
    cols = []
    for n in ADV_WINDOWS:
        names = {s: f"{s}_{n}" for s in ("mean", "std", "min", "max")}
        df = win.rolling(df, SERIES, "Date", "Conso_kWh", n, names)
        cols += list(names.values())
    return df.select("area", "Date", *cols)


def rolling_partial(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row trailing mean and std over whatever values exist."""
    df = win.rolling(_series(spark, root), SERIES, "Date", "Conso_kWh", 7,
                     {"mean": "roll7_mean", "std": "roll7_std"}, min_count=1)
    return df.select("area", "Date", "roll7_mean", "roll7_std")


def rolling_prior(spark: SparkSession, root: str) -> DataFrame:
    """Mean and std of the previous 3 and 7 values, current day excluded."""
    df = _series(spark, root)
    for n in (3, 7):
        df = win.rolling(df, SERIES, "Date", "Conso_kWh", n, {"mean": f"prior_mean_{n}", "std": f"prior_std_{n}"},
                         include_current=False)
    return df.select("area", "Date", "prior_mean_3", "prior_std_3", "prior_mean_7", "prior_std_7")


def ewma_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Normalised-weight exponential means of daily kWh for a = 0.1, 0.3, 0.5."""
    df = win.ewma_adjusted(_series(spark, root), SERIES, "Date", "Conso_kWh",
                           {"ewm_0_1": 0.1, "ewm_0_3": 0.3, "ewm_0_5": 0.5})
    return df.select("area", "Date", "ewm_0_1", "ewm_0_3", "ewm_0_5")


def ewma_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Recursive exponential smoothing seeded with the first value, a = 0.1, 0.3, 0.5."""
    df = win.ewma_recursive(_series(spark, root), SERIES, "Date", "Conso_kWh",
                            {"ses_0_1": 0.1, "ses_0_3": 0.3, "ses_0_5": 0.5})
    return df.select("area", "Date", "ses_0_1", "ses_0_3", "ses_0_5")


def interpolate_series(spark: SparkSession, root: str) -> DataFrame:
    """Linear fill of missing daily values along each area's rows."""
    df = win.interpolate_linear(_series(spark, root), SERIES, "Date", "Conso_kWh", "filled", "filled_both")
    return df.select("area", "Date", "filled", "filled_both")


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Forward fill, and backward-then-forward fill with zero as last resort."""
    df = _series(spark, root)
    ff = win.forward_fill("Conso_kWh", SERIES, "Date")
    bf = win.backward_fill("Conso_kWh", SERIES, "Date")
    return df.select("area", "Date", ff.alias("ffill"), F.coalesce(bf, ff, F.lit(0.0)).alias("bfill_ffill"))


def next_step_features(spark: SparkSession, root: str) -> DataFrame:
    """History features for the day after each area's last date, with
    fallbacks for short histories and zeros for an empty one."""
    s = _series(spark, root)
    last = s.groupBy("area").agg(F.date_add(F.max("Date"), 1).alias("next_date"))
    v = s.where(F.col("Conso_kWh").isNotNull())
    v = win.ewma_recursive(v, SERIES, "Date", "Conso_kWh", {"s1": 0.1, "s3": 0.3, "s5": 0.5})
    r = F.row_number().over(Window.partitionBy("area").orderBy(F.col("Date").desc()))
    v = v.withColumn("r", r).withColumn("h", F.count(F.lit(1)).over(Window.partitionBy("area")))
    x = F.col("Conso_kWh")
    aggs = [F.max(F.when(F.col("r") == F.least(F.lit(k), F.col("h")), x)).alias(f"lag_{k}") for k in (1, 7, 14)]
    for n in (7, 30):
        inw = F.col("r") <= n
        aggs += [F.avg(F.when(inw, x)).alias(f"roll_mean_{n}"), F.stddev_pop(F.when(inw, x)).alias(f"roll_std_{n}"),
                 F.min(F.when(inw, x)).alias(f"roll_min_{n}"), F.max(F.when(inw, x)).alias(f"roll_max_{n}")]
    aggs += [F.max(F.when(F.col("r") == 1, F.col(c))).alias(o) for c, o in (("s1", "ses_0_1"), ("s3", "ses_0_3"),
                                                                              ("s5", "ses_0_5"))]
    feats = v.groupBy("area").agg(*aggs)
    names = [f"lag_{k}" for k in (1, 7, 14)] + [f"roll_{s}_{n}" for n in (7, 30) for s in ("mean", "std", "min", "max")] \
        + ["ses_0_1", "ses_0_3", "ses_0_5"]
    j = last.join(feats, "area", "left")
    return j.select("area", "next_date", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in names])


def lookback_samples(df: DataFrame, cols: list[str], target: str, length: int = 7) -> DataFrame:
    """Samples of the previous ``length`` rows' values (oldest first) with the
    row's target; rows with fewer earlier rows give no sample."""
    w = Window.partitionBy(*SERIES).orderBy("Date").rowsBetween(-length, -1)
    out = df.withColumn("window", F.collect_list(F.array(*[F.col(c).cast("double") for c in cols])).over(w))
    return out.where(F.size("window") == length).withColumn("target", F.col(target))


def lookback_rows(spark: SparkSession, root: str) -> DataFrame:
    s = _series(spark, root)
    w = weather_by_day(spark, root).select("day", "temperatureMax", "temperatureMin", "humidity", "windSpeed")
    return s.join(broadcast_if_small(w), s["Date"] == w["day"], "left").drop("day")


LOOKBACK_COLS = ["temperatureMax", "temperatureMin", "humidity", "windSpeed", "Conso_kWh"]


def lookback_windows(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the previous seven days of weather and load for each day,
    with that day's consumption as target."""
    df = lookback_samples(lookback_rows(spark, root), LOOKBACK_COLS, "Conso_kWh", 7)
    return df.select("area", "Date", "window", "target")
