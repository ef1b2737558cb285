"""Run a caller's estimator over every series in parallel.

Training and scoring rows are cogrouped by series key, so each task receives
one series' training rows and the rows to predict, fits the estimator and
returns predictions; Spark runs the series in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from .grouping import spread_groups


def fit_predict_per_series(train: DataFrame, test: DataFrame, keys: list[str], features: list[str], target: str,
                           make_estimator: Callable[[], object], out_schema: str) -> DataFrame:
    """``make_estimator()`` returns an object with ``fit(X, y)`` and
    ``predict(X)`` over NumPy arrays.  The output holds the test rows' key
    and ``out_schema`` columns produced by the function below: the test
    columns listed in the schema plus ``predicted``."""
    out_cols = [f.split()[0] for f in out_schema.split(",")]

    def run(tr: pd.DataFrame, te: pd.DataFrame) -> pd.DataFrame:
        if len(te) == 0:
            return pd.DataFrame({c: [] for c in out_cols})
        est = make_estimator()
        tr = tr.dropna(subset=features + [target])
        out = te.copy()
        if len(tr) == 0:
            out["predicted"] = None
        else:
            est.fit(tr[features].to_numpy(float), tr[target].to_numpy(float))
            ok = te[features].notna().all(axis=1)
            out["predicted"] = None
            if ok.any():
                out.loc[ok, "predicted"] = est.predict(te.loc[ok, features].to_numpy(float))
        return out[out_cols]

    train, test = spread_groups(train, *keys), spread_groups(test, *keys)
    return train.groupBy(*keys).cogroup(test.groupBy(*keys)).applyInPandas(run, out_schema)


class MeanEstimator:
    """Predicts the training mean: the baseline any model should beat."""

    def fit(self, x, y):
        self.mean_ = float(y.mean())
        return self

    def predict(self, x):
        import numpy as np
        return np.full(len(x), self.mean_)
