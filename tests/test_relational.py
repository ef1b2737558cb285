"""Relational helpers, file readers and the per-series estimator runner."""

import datetime as dt
import os

import numpy as np

from wattline.models.grouped import MeanEstimator, fit_predict_per_series
from wattline.operators import relational as rel
from wattline.session import ship_package
from wattline.sources.files import read_locale_csv


def test_relational_helpers(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2014, 1, 5), "1", True), ("B", dt.date(2014, 3, 1), "x", False),
         ("A", dt.date(2014, 1, 5), "1", True), ("C", dt.date(2014, 2, 1), None, None)],
        "s string, d date, t string, b boolean")
    assert rel.filter_series(df, "s", ["A", "C"]).count() == 3
    assert rel.filter_period(df, "d", dt.date(2014, 1, 1), dt.date(2014, 2, 1)).count() == 3
    assert rel.filter_period(df, "d", months=[3]).count() == 1
    assert rel.drop_incomplete(df).count() == 3
    assert rel.deduplicate(df).count() == 3
    assert rel.deduplicate(df, ["s"], ["d"]).count() == 3
    c = rel.coerce_numeric(df, ["t", "b"]).orderBy("s").collect()
    assert (c[0].t, c[0].b, c[2].t, c[3].b) == (1.0, 1.0, None, None)
    u = rel.union_series({"x": df.select("s"), "y": df.select("s", "d")}, tag="src")
    assert u.count() == 8 and set(u.columns) == {"s", "d", "src"}
    order = [r.s for r in rel.sort_series(df.distinct(), ["s"], "d", ["C", "B"]).collect()]
    assert order == ["C", "B", "A"]


def test_read_locale_csv(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    # A made-up two-line export in the decimal-comma layout, for the test.
    with open(path, "w") as f:
        f.write("DateTime;Temperature\n2014-01-01;7,24\n2014-01-01 00:30:00;n/a\n")
    rows = read_locale_csv(spark, path, ["DateTime", "Temperature"], ["Temperature"]).collect()
    assert [r.Temperature for r in rows] == [7.24, None]


def test_fit_predict_per_series_with_mean_estimator(spark):
    ship_package(spark)
    train = spark.createDataFrame([("A", 1.0, 2.0), ("A", 2.0, 4.0), ("B", 1.0, 10.0)], "k string, x double, y double")
    test = spark.createDataFrame([("A", 5.0), ("B", 6.0), ("C", 1.0)], "k string, x double")
    out = fit_predict_per_series(train, test, ["k"], ["x"], "y", MeanEstimator, "k string, x double, predicted double")
    got = {r.k: r.predicted for r in out.collect()}
    assert got["A"] == 3.0 and got["B"] == 10.0 and got["C"] is None
    assert np.isclose(sum(v for v in got.values() if v is not None), 13.0)
