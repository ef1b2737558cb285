"""Correlation jobs against pandas' pairwise-complete Pearson correlations."""

import datetime as dt

import numpy as np
import pandas as pd

from wattline.plans import correlations
from wattline.plans.inputs import daily_series, weather_by_day
from wattline.sources.schemas import DAILY_WEATHER_DOUBLES


def _joined(spark, root):
    s = daily_series(spark, root, ["Acorn", "Conso_kWh"]).toPandas()
    w = weather_by_day(spark, root).toPandas()
    return s, w


def test_correlation_matrix_matches_pandas(spark, small):
    got = correlations.correlation_matrix(spark, small).toPandas()
    s, w = _joined(spark, small)
    j = s.merge(w, left_on="Date", right_on="day")
    cols = ["Conso_kWh"] + DAILY_WEATHER_DOUBLES
    for acorn in sorted(j.Acorn.unique())[:3]:
        want = j[j.Acorn == acorn][cols].astype(float).corr(min_periods=2)
        mine = got[got.Acorn == acorn].set_index(["col_a", "col_b"])
        assert len(mine) == len(cols) ** 2
        for a in cols:
            for b in cols:
                r, w_r = mine.loc[(a, b), "r"], want.loc[a, b]
                if pd.isna(w_r):
                    assert pd.isna(r)
                else:
                    assert abs(r - w_r) < 1e-9, (acorn, a, b, r, w_r)


def test_daily_lagged_correlation_spot_check(spark, small):
    got = correlations.daily_lagged(spark, small).toPandas()
    s, w = _joined(spark, small)
    w = w.set_index("day")
    acorn = sorted(s.Acorn.unique())[0]
    sub = s[s.Acorn == acorn]
    for var, lag in (("temperatureMax", 1), ("humidity", 7)):
        prev = [w[var].get(d - dt.timedelta(days=lag), np.nan) for d in sub.Date]
        pair = pd.DataFrame({"y": sub.Conso_kWh.astype(float).to_numpy(), "x": np.array(prev, dtype=float)}).dropna()
        want = np.corrcoef(pair.x, pair.y)[0, 1]
        row = got[(got.Acorn == acorn) & (got.variable == var) & (got.lag == lag)].iloc[0]
        assert row.n == len(pair)
        assert abs(row.r - want) < 1e-9
