"""The recursive tree forecast, scores on held-back load, and the kernel approximation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from wattline.plans.inputs import daily_series, halfhourly_series
from wattline.sources.catalog import read_table


def _known(spark, root):
    load = daily_series(spark, root, ["Conso_kWh"]).select("area", "Date", "Conso_kWh").toPandas()
    return load.dropna().sort_values(["area", "Date"])


def _with_changed_end(spark, root, folder, days):
    """A copy of the daily tables in which the last days of load are made up."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    load = read_table(spark, root, "daily_load")
    held = F.col("Date") > F.date_sub(F.max("Date").over(Window.partitionBy("area")), days)
    load.withColumn("Conso_kWh", F.when(held, 1000.0).otherwise(F.col("Conso_kWh"))).write.parquet(f"{folder}/daily_load.parquet")
    for name in ("weather_daily", "bank_holidays"):
        read_table(spark, root, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_half_hours_within_spans(spark, small):
    whole = halfhourly_series(spark, small, ["Conso_moy"]).toPandas()
    ends = whole.groupby("area").DateTime.max().sort_index().iloc[:3]
    rows = [(area, (end - dt.timedelta(days=2)).to_pydatetime(), (end - dt.timedelta(days=1)).to_pydatetime()) for area, end in ends.items()]
    spans = spark.createDataFrame(rows, "area string, first timestamp_ntz, last timestamp_ntz")
    got = halfhourly_series(spark, small, ["Conso_moy"], spans=spans).toPandas()
    want = pd.concat([whole[(whole.area == area) & whole.DateTime.between(first, last)] for area, first, last in rows])
    assert len(want) > 0
    both = (t.sort_values(["area", "DateTime"]).reset_index(drop=True) for t in (got, want))
    pd.testing.assert_frame_equal(*both)
