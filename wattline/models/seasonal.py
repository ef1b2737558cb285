"""Seasonal autoregressive moving-average models, estimated by regression.

The errors of a moving average can't be observed, so a long autoregression
estimates them first; with these as inputs, all coefficients come from one least
squares fit (Hannan and Rissanen).  The fit is repeated with the errors that the
model itself makes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

REPEATS = 3
# Errors beyond this many deviations of the series belong to a model that can't be inverted.
RUNAWAY = 1e4


@dataclass(frozen=True)
class Order:
    """Autoregression of lag 1, ``d`` differences and ``q`` past errors; with
    ``sp`` also the lags of one season, ``sd`` seasonal differences, and the error
    of one season before."""

    d: int
    q: int
    sp: int
    sd: int
    season: int

    @property
    def lags(self) -> list[int]:
        return [1, self.season, self.season + 1] if self.sp else [1]

    @property
    def errors(self) -> list[int]:
        return [*range(1, self.q + 1), self.season]

    def differenced(self, x: np.ndarray) -> np.ndarray:
        """``x`` after all differences; the first rows, which have none, are NaN."""
        for lag, times in ((1, self.d), (self.season, self.sd)):
            for _ in range(times):
                x = np.concatenate([np.full_like(x[:lag], np.nan), x[lag:] - x[:-lag]])
        return x


def _lagged(x: np.ndarray, lags: list[int]) -> np.ndarray:
    out = np.full((len(x), len(lags)), np.nan)
    for i, lag in enumerate(lags):
        out[lag:, i] = x[:-lag]
    return out


class SeasonalModel:
    """``y`` (no gaps) with covariates ``x`` under one order, estimated on the days from ``first`` on."""

    def __init__(self, order: Order, y: np.ndarray, x: np.ndarray, first: int = 0):
        self.order, self.y, self.x, self.first = order, y, x, first
        self.w = order.differenced(y)
        # A level is estimated only where no difference takes it away.
        self.level = np.ones((len(y), int(order.d + order.sd == 0)))
        given = np.column_stack([self.level, order.differenced(x)])
        self.known = np.column_stack([given, _lagged(self.w, order.lags)])
        long = np.column_stack([given, _lagged(self.w, [*range(1, order.season + 2)])])
        errors = self.w - long @ self._least_squares(long)
        self.coef, self.residuals, best = None, None, np.inf
        for _ in range(REPEATS):
            coef = self._least_squares(np.column_stack([self.known, _lagged(np.nan_to_num(errors), order.errors)]))
            errors = self._errors(coef)
            size = float(np.nansum(errors[first:] ** 2))
            if not np.isfinite(size) or size >= best:
                break
            self.coef, self.residuals, best = coef, errors, size
        if self.coef is None:
            raise ValueError("the errors of this model grow without bound")

    def _least_squares(self, inputs: np.ndarray) -> np.ndarray:
        rows = ~(np.isnan(inputs).any(axis=1) | np.isnan(self.w))
        rows[:self.first] = False
        if rows.sum() <= inputs.shape[1]:
            raise ValueError("the series is too short for this model")
        return np.linalg.lstsq(inputs[rows], self.w[rows], rcond=None)[0]

    def _errors(self, coef: np.ndarray) -> np.ndarray:
        """What each value differs by from its forecast one step before; errors before the first are 0."""
        split = self.known.shape[1]
        rest = self.w - self.known @ coef[:split]
        start = int(np.isnan(rest).sum())
        limit = RUNAWAY * max(float(np.nanstd(self.w)), 1e-9)
        errors, past = rest.tolist(), list(zip(coef[split:].tolist(), self.order.errors))
        for t in range(start, len(errors)):
            errors[t] -= sum(c * errors[t - lag] for c, lag in past if t - lag >= start)
            if abs(errors[t]) > limit:
                return np.full(len(errors), np.inf)
        return np.array(errors)

    def forecast(self, x: np.ndarray) -> np.ndarray:
        """The values after the last one, given their covariates; each feeds the next."""
        o, n = self.order, len(self.y)
        ahead = o.differenced(np.concatenate([self.x, x]))[n:]
        w, y, errors = self.w.tolist(), self.y.tolist(), np.nan_to_num(self.residuals).tolist()
        for row in ahead:
            t = len(w)
            inputs = [1.0] * self.level.shape[1] + row.tolist() + [w[t - lag] for lag in o.lags] + [errors[t - lag] for lag in o.errors]
            w.append(float(np.dot(self.coef, inputs)))
            errors.append(0.0)
            y.append(w[t] + (y[t - 1] if o.d else 0.0) + (y[t - o.season] if o.sd else 0.0) - (y[t - o.season - 1] if o.d and o.sd else 0.0))
        return np.array(y[n:])
