"""Model selection and saved models against plain NumPy fits."""

import datetime as dt

import numpy as np
import pytest

from wattline.models.seasonal import Order, SeasonalModel


def _ridge(train, new, inputs, alpha):
    x, y = train[inputs].to_numpy(float), train.Conso_kWh.to_numpy()
    spread = np.where(x.std(axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / spread
    coef = np.linalg.solve(z.T @ z + alpha * np.eye(len(inputs)), z.T @ (y - y.mean()))
    return new.Conso_kWh.to_numpy() - y.mean() - (new[inputs].to_numpy(float) - x.mean(axis=0)) / spread @ coef


@pytest.mark.parametrize("d,q,sp,sd", [(0, 1, 0, 0), (1, 2, 0, 0), (0, 1, 1, 1), (1, 2, 1, 1)])
def test_first_forecast_follows_from_the_equation(d, q, sp, sd):
    rng = np.random.default_rng(3)
    y, x = rng.normal(size=200).cumsum() + np.tile(rng.normal(size=7), 29)[:200], rng.normal(size=(201, 2))
    model = SeasonalModel(Order(d, q, sp, sd, 7), y, x[:200])
    extended = np.append(y, model.forecast(x[200:]))
    polynomial = np.array([1.0])
    for lag in [1] * d + [7] * sd:
        polynomial = np.convolve(polynomial, np.r_[1.0, np.zeros(lag - 1), -1.0])
    change = lambda series, back=0: polynomial @ series[len(series) - 1 - back - np.arange(len(polynomial))]
    inputs = [1.0] * (d + sd == 0) + [change(x[:, 0]), change(x[:, 1])] + [change(extended, k) for k in ([1, 7, 8] if sp else [1])]
    inputs += [model.residuals[-k] for k in [*range(1, q + 1), 7]]
    assert change(extended) == pytest.approx(model.coef @ inputs)
