"""Jobs without reference SQL, recomputed in pandas from the raw tables."""

import datetime as dt

import numpy as np
import pandas as pd

from wattline.plans import features, quality, weather
from wattline.plans.inputs import daily_series, weather_by_day
from wattline.sources.catalog import read_table
from wattline.sources.schemas import HOURLY_WEATHER_DOUBLES


def _pdf(spark, root, name):
    return read_table(spark, root, name).toPandas()


def _close(a, b, tol=1e-9):
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    return bool(np.all((np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= tol * np.maximum(1, np.abs(b)))))


def test_clean_hourly_weather(spark, small):
    got = weather.half_hour_weather(spark, small).toPandas().sort_values("time").reset_index(drop=True)
    raw = _pdf(spark, small, "weather_hourly")
    raw = raw[(raw.time.dt.minute == 0) & (raw.time.dt.second == 0)].drop_duplicates()
    h = raw.groupby("time").agg({**{c: "mean" for c in HOURLY_WEATHER_DOUBLES}, "precipType": "min", "icon": "min"})
    h = h.sort_index()
    h["pressure"] = h["pressure"].interpolate(method="linear", limit_direction="forward")
    grid = pd.date_range(h.index.min(), h.index.max(), freq="30min")
    g = h.reindex(grid)
    num = g[HOURLY_WEATHER_DOUBLES].interpolate(method="time", limit_area="inside")
    num = num.where(g[HOURLY_WEATHER_DOUBLES].notna() | num.notna())
    want = np.round(num, 2)
    assert len(got) == len(grid)
    for c in HOURLY_WEATHER_DOUBLES:
        assert _close(got[c], want[c].to_numpy()), c
    for c in ("precipType", "icon"):
        w = g[c].ffill().to_numpy()
        assert [x if x is not None else None for x in got[c]] == [None if pd.isna(x) else x for x in w], c
    assert list(got.day_of_week) == [t.day_name() for t in grid]


def test_next_step_features(spark, small):
    got = features.next_step_features(spark, small).toPandas().set_index("area")
    s = daily_series(spark, small, ["Conso_kWh"]).toPandas().sort_values(["area", "Date"])
    for area, g in s.groupby("area"):
        v = g.Conso_kWh.dropna().to_numpy()
        r = got.loc[area]
        assert r.next_date == g.Date.max() + dt.timedelta(days=1)
        for k in (1, 7, 14):
            assert r[f"lag_{k}"] == (v[-k] if len(v) >= k else v[0])
        for n in (7, 30):
            w = v[-n:]
            assert _close([r[f"roll_mean_{n}"], r[f"roll_std_{n}"], r[f"roll_min_{n}"], r[f"roll_max_{n}"]],
                          [w.mean(), w.std(), w.min(), w.max()])
        for a, name in ((0.1, "ses_0_1"), (0.5, "ses_0_5")):
            e = v[0]
            for x in v[1:]:
                e = a * x + (1 - a) * e
            assert abs(r[name] - e) < 1e-9


def _split_frame(spark, root):
    s = daily_series(spark, root, ["Conso_kWh"]).toPandas()
    w = weather_by_day(spark, root).toPandas()
    j = s.merge(w, left_on="Date", right_on="day").sort_values(["area", "Date"])
    out = []
    for area, g in j.groupby("area"):
        n = len(g)
        pos = np.arange(n)
        te, ve = np.floor(n * (1 - 0.2 - 0.1)), np.floor(n * (1 - 0.2))
        out.append(g.assign(split=np.where(pos < te, "train", np.where(pos < ve, "val", "test"))))
    return pd.concat(out)


def test_pressure_null_context_and_counts(spark, small):
    raw = _pdf(spark, small, "weather_hourly")
    d = raw.drop_duplicates().sort_values(["time", "temperature", "summary"]).reset_index(drop=True)
    flag = d.pressure.isna().to_numpy()
    keep = flag | np.roll(flag, 1) * (np.arange(len(d)) > 0) | np.roll(flag, -1) * (np.arange(len(d)) < len(d) - 1)
    got = quality.pressure_null_context(spark, small).toPandas().sort_values("position")
    assert list(got.position) == list(np.nonzero(keep)[0])
    dv = quality.distinct_value_counts(spark, small).toPandas().set_index("column_name")
    for c in raw.columns:
        assert dv.loc[c, "n_distinct"] == raw[c].nunique(dropna=True) + int(raw[c].isna().any())
    nc = quality.column_null_counts(spark, small).toPandas().set_index(["table_name", "column_name"])
    for t in ("daily_load", "weather_daily"):
        p = _pdf(spark, small, t)
        for c in p.columns:
            assert nc.loc[(t, c), "n_missing"] == int(p[c].isna().sum())


def test_lookback_windows(spark, small):
    got = features.lookback_windows(spark, small).toPandas()
    s = daily_series(spark, small, ["Conso_kWh"]).toPandas()
    w = weather_by_day(spark, small).toPandas().set_index("day")
    area = sorted(s.area.unique())[0]
    g = s[s.area == area].sort_values("Date").reset_index(drop=True)
    assert (got.area == area).sum() == len(g) - 7
    r = got[(got.area == area)].sort_values("Date").iloc[10]
    i = int(np.nonzero((g.Date == r.Date).to_numpy())[0][0])
    for k, row in enumerate(r.window):
        prev = g.iloc[i - 7 + k]
        wx = w.loc[prev.Date] if prev.Date in w.index else None
        want = [wx.temperatureMax, wx.temperatureMin, wx.humidity, wx.windSpeed] if wx is not None else [None] * 4
        assert _close(list(row[:4]), want) and _close([row[4]], [prev.Conso_kWh])
