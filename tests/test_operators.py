"""Known answers for the operators on small frames built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.functions import calendar as cal
from wattline.functions.numeric import cdd, hdd, pearson, round_half_even
from wattline.functions.stats import student_t_two_sided_p
from wattline.operators import windows as win
from wattline.operators.gaps import date_gap_runs, missing_dates, time_gap_runs
from wattline.operators.quantiles import exact_quantiles
from wattline.operators.versions import latest_versions


def series(spark, values, area="A", start=dt.date(2014, 1, 1)):
    rows = [(area, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "area string, Date date, v double")


def col(df, name, order="Date"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for a, b in zip(values, expected):
        if b is None:
            assert a is None
        else:
            assert a is not None and abs(a - b) < tol, (values, expected)


def test_interpolation_both_modes(spark):
    df = win.interpolate_linear(series(spark, [None, 1, None, None, 4, None]), ["area"], "Date", "v", "f", "fb")
    approx(col(df, "f"), [None, 1, 2, 3, 4, 4])
    approx(col(df, "fb"), [1, 1, 2, 3, 4, 4])


def test_fills(spark):
    df = series(spark, [None, 1, None, None, 4, None])
    out = df.select("Date", win.forward_fill("v", ["area"], "Date").alias("ff"),
                    F.coalesce(win.backward_fill("v", ["area"], "Date"), win.forward_fill("v", ["area"], "Date"),
                               F.lit(0.0)).alias("bf"))
    approx(col(out, "ff"), [None, 1, 1, 1, 4, 4])
    approx(col(out, "bf"), [1, 1, 4, 4, 4, 4])


def test_rolling_full_and_prior(spark):
    df = win.rolling(series(spark, [1, 2, 3, 4]), ["area"], "Date", "v", 3, {"mean": "m", "std": "s"})
    approx(col(df, "m"), [None, None, 2, 3])
    approx(col(df, "s"), [None, None, 1, 1])
    df = win.rolling(series(spark, [1, 2, 3, 4]), ["area"], "Date", "v", 3, {"mean": "m"}, include_current=False)
    approx(col(df, "m"), [None, None, None, 2])


def test_rolling_partial_with_null(spark):
    df = win.rolling(series(spark, [None, 2, 4]), ["area"], "Date", "v", 7, {"mean": "m", "std": "s"}, min_count=1)
    approx(col(df, "m"), [None, 2, 3])
    approx(col(df, "s"), [None, None, math.sqrt(2)])


def test_ewma_adjusted_and_recursive(spark):
    df = win.ewma_adjusted(series(spark, [1, 2, 3, 4]), ["area"], "Date", "v", {"e": 0.5})
    approx(col(df, "e"), [1, 1.666667, 2.428571, 3.266667])
    df = win.ewma_recursive(series(spark, [1, 2, 3, 4]), ["area"], "Date", "v", {"e": 0.5})
    approx(col(df, "e"), [1, 1.5, 2.25, 3.125])


def test_ewma_long_series_matches_pandas(spark):
    import pandas as pd
    rng = np.random.default_rng(3)
    vals = [None if rng.random() < 0.1 else float(x) for x in rng.normal(10, 2, 700)]
    df = series(spark, vals)
    got = col(win.ewma_adjusted(df, ["area"], "Date", "v", {"e": 0.1}), "e")
    want = pd.Series(vals, dtype=float).ewm(alpha=0.1, adjust=True, ignore_na=False).mean().tolist()
    approx(got, want, 1e-9)
    got = col(win.ewma_recursive(df, ["area"], "Date", "v", {"e": 0.3}), "e")
    e, want = None, []
    for x in vals:
        if x is not None:
            e = x if e is None else 0.3 * x + 0.7 * e
        want.append(e)
    approx(got, want, 1e-9)


def test_calendar_lags_null_across_gap(spark):
    rows = [("A", dt.date(2014, 1, d), float(d)) for d in (1, 2, 4, 8)]
    df = spark.createDataFrame(rows, "area string, Date date, v double")
    out = win.calendar_lags(df, ["area"], "Date", "v", {"p1": 1, "p7": 7})
    approx(col(out, "p1"), [None, 1, None, None])
    approx(col(out, "p7"), [None, None, None, 1])


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([("A", float(v)) for v in (1, 2, 3, 4)], "g string, v double")
    q = exact_quantiles(df, ["g"], "v", [0.25, 0.75], ["q1", "q3"]).collect()[0]
    assert (q.q1, q.q3) == (1.75, 3.25)
    for vals, outliers in (((1, 2, 3, 4, 7), 0), ((1, 2, 3, 4, 8), 1)):
        df = spark.createDataFrame([("A", float(v)) for v in vals], "g string, v double")
        q = exact_quantiles(df, ["g"], "v", [0.25, 0.75], ["q1", "q3"]).collect()[0]
        upper = q.q3 + 1.5 * (q.q3 - q.q1)
        assert upper == 7
        assert sum(v > upper for v in vals) == outliers


def test_exact_quantiles_large_groups_match_numpy(spark):
    rng = np.random.default_rng(7)
    big = rng.gamma(2.0, 1.0, 30000).round(3)
    small = rng.normal(0, 1, 7)
    rows = [("big", float(v)) for v in big] + [("small", float(v)) for v in small] + [("one", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.99], ["a", "b", "c"], accuracy=500).collect()}
    for name, vals in (("big", big), ("small", small), ("one", np.array([5.0]))):
        want = np.quantile(vals, [0.1, 0.5, 0.99])
        assert got[name].n == len(vals)
        approx([got[name].a, got[name].b, got[name].c], list(want), 1e-9)


def test_latest_versions_keeps_greatest_arrival(spark):
    t = dt.datetime
    rows = [("A", 1, 1.0, t(2014, 1, 1)), ("A", 1, 2.0, t(2014, 1, 3)), ("A", 1, 2.0, t(2014, 1, 3)),
            ("A", 2, 5.0, t(2014, 1, 2)), ("B", 1, None, t(2014, 1, 5)), ("B", 1, 3.0, t(2014, 1, 4))]
    df = spark.createDataFrame(rows, "area string, k int, v double, received_at timestamp_ntz")
    got = {(r.area, r.k): r.v for r in latest_versions(df, ["area", "k"]).collect()}
    assert got == {("A", 1): 2.0, ("A", 2): 5.0, ("B", 1): None}


def test_pearson_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert df.select(pearson("x", "y")).collect()[0][0] is None
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9)], "x double, y double")
    r = df.select(pearson("x", "y")).collect()[0][0]
    assert abs(r - np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]) < 1e-12


def t_two_sided_brute(t: float, v: int) -> float:
    """1 - 2 * integral of Student's t density from 0 to |t| (Simpson's rule)."""
    c = math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi)
    x = np.linspace(0.0, abs(t), 200001)
    f = c * (1 + x * x / v) ** (-(v + 1) / 2)
    h = x[1] - x[0]
    integral = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return 1 - 2 * integral


def test_student_t_p_values(spark):
    cases = [(-2.449490, 4), (2.0, 10), (1.0, 1), (3.182446, 3), (1.5, 2), (0.5, 30), (4.0, 7), (2.5, 200000)]
    df = spark.createDataFrame([(t, v) for t, v in cases], "t double, v long")
    got = [r.p for r in df.select(student_t_two_sided_p(F.col("t"), F.col("v")).alias("p")).collect()]
    for (t, v), p in zip(cases, got):
        assert abs(p - t_two_sided_brute(t, v)) < 1e-6, (t, v, p)
    assert abs(got[0] - 0.070484) < 1e-6


def test_student_t_far_tails_and_many_degrees_of_freedom(spark):
    df = spark.createDataFrame([(40.0, 2), (2.0, 99999), (2.0, 100001)], "t double, v long")
    far, below, above = [r.p for r in df.select(student_t_two_sided_p(F.col("t"), F.col("v")).alias("p")).collect()]
    assert far == pytest.approx(1 - 40 / math.sqrt(40 ** 2 + 2), rel=1e-6)
    assert below == pytest.approx(above, rel=1e-6) and below > above


def test_latest_version_of_fixed_width_columns_is_a_hash_aggregate(spark):
    df = spark.createDataFrame([(1, 2.0, 1), (1, None, 3), (1, 5.0, 2), (2, 7.0, 1)], "k long, v double, received_at long")
    got = latest_versions(df, ["k"])
    assert sorted(map(tuple, got.collect())) == [(1, None, 3), (2, 7.0, 1)]
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()


def test_calendar_functions(spark):
    df = spark.createDataFrame([(dt.date(2013, 12, 30),), (dt.date(2013, 12, 15),)], "d date")
    r = df.select(cal.weekday("d").alias("w"), cal.iso_week("d").alias("iw"), cal.season("d").alias("s"),
                  cal.season_binned("d").alias("sb"), cal.day_name("d").alias("dn")).collect()
    assert (r[0].w, r[0].iw, r[0].dn) == (0, 1, "Monday")
    assert (r[1].s, r[1].sb) == ("Winter", None)


def test_degree_days_and_rounding(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (25.0,), (None,)], "t double")
    r = df.select(hdd("t").alias("h"), cdd("t").alias("c")).collect()
    assert [x.h for x in r] == [8.0, 0.0, 0.0, None]
    assert [x.c for x in r] == [0.0, 0.0, 4.0, None]
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    assert [x[0] for x in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01]


def test_gap_runs_and_missing_dates(spark):
    rows = [("A", dt.date(2014, 1, d)) for d in (1, 2, 2, 5, 7)]
    df = spark.createDataFrame(rows, "area string, Date date")
    runs = sorted((r.gap_start.day, r.gap_end.day, r.gap_days) for r in date_gap_runs(df, ["area"], "Date").collect())
    assert runs == [(3, 4, 2), (6, 6, 1)]
    assert sorted(r.missing_date.day for r in missing_dates(df, ["area"], "Date").collect()) == [3, 4, 6]
    ts = [("A", dt.datetime(2014, 1, 1, 0, 0)), ("A", dt.datetime(2014, 1, 1, 0, 30)), ("A", dt.datetime(2014, 1, 1, 2, 0))]
    tdf = spark.createDataFrame(ts, "area string, t timestamp_ntz")
    r = time_gap_runs(tdf, ["area"], "t").collect()
    assert [(x.gap_start.hour, x.gap_start.minute, x.gap_end.hour, x.gap_end.minute, x.n_slots) for x in r] == [(1, 0, 1, 30, 2)]


def test_coded_texts_keep_null_and_empty_apart(spark):
    from wattline.operators.versions import latest_of_many
    rows = [(1, None, "a", 1), (1, "", None, 2), (2, "", None, 2), (2, None, "", 3), (3, None, None, 1)]
    df = spark.createDataFrame(rows, "k int, s string, t string, received_at int")
    assert sorted(latest_of_many(df, ["k"]).collect()) == [(1, "", None, 2), (2, None, "", 3), (3, None, None, 1)]
