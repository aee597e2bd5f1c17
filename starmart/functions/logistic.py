"""Logistic curve fitting, ``level / (1 + exp(-rate * (x - midpoint)))``, for many short series."""

from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import exp, log, pandas_udf, when

# Constrain fits to percentages that rise over one to a few hundred periods, centered near the data.
_LEVEL_BOUNDS = (1e-6, 100.0)
_RATE_BOUNDS = (0.02, 5.0)
_MIDPOINT_MARGIN = 100.0

_TYPICAL_RATE = 0.4
_PARAMETERS = ("level", "rate", "midpoint")
_FIT_RESULT_SCHEMA = "level DOUBLE, rate DOUBLE, midpoint DOUBLE, converged BOOLEAN, at_bound ARRAY<STRING>"

# A fit has converged when no free parameter can reduce the squared error by this fraction.
_TOLERANCE = 1e-10
_MAX_DAMPING = 1e12


def logistic(x: Column, level: Column, rate: Column, midpoint: Column) -> Column:
    """Evaluate the logistic curve at ``x``."""
    return level / (1 + exp(-rate * (x - midpoint)))


def logistic_crossing(
    target: float, level: Column, rate: Column, midpoint: Column
) -> Column:
    """Return the x at which the curve reaches ``target``, or null if it saturates first."""
    return when(level > target, midpoint - log(level / target - 1) / rate)


def fit_logistic(xs: Column, percentages: Column, max_steps: int = 5000) -> Column:
    """Fit a curve to two non-empty arrays; return a struct of ``level``, ``rate`` and ``midpoint``.

    Larger values have higher variance, so points are weighted by 1 / (1 + value). Otherwise the
    last few points would dominate the fit, including the early part of the curve.

    ``converged`` is false if the fit was still improving after ``max_steps``. ``at_bound`` lists
    the parameters that ended on a bound and are therefore not determined by the data.
    """

    @pandas_udf(_FIT_RESULT_SCHEMA)
    def fit(xs: pd.Series, percentages: pd.Series) -> pd.DataFrame:
        return _fit_batch(_build_padded_batch(xs, percentages), max_steps)

    return fit(xs, percentages)


class _Batch(NamedTuple):
    """A batch with one row per series, padded to equal length with zero-weight points.

    Each row of ``params`` holds one series' log level, rate and midpoint.
    """

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray

    def first_guess(self) -> np.ndarray:
        peak = np.clip(self.y.max(axis=1), *_LEVEL_BOUNDS)
        half_peak_idx = (self.y >= peak[:, None] / 2).argmax(axis=1)
        midpoint = self.x[np.arange(len(peak)), half_peak_idx]
        return np.column_stack(
            [np.log(peak), np.full(len(peak), _TYPICAL_RATE), midpoint]
        )

    def errors_and_gradients(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        level = np.exp(params[:, :1])
        rate = params[:, 1:2]
        dx = self.x - params[:, 2:]
        sigmoid = (1 + np.tanh(rate * dx / 2)) / 2
        predicted = level * sigmoid
        slope = level * sigmoid * (1 - sigmoid)
        return self.y - predicted, np.stack(
            [predicted, slope * dx, -slope * rate], axis=1
        )

    def loss(self, residuals: np.ndarray) -> np.ndarray:
        return (self.weight * residuals**2).sum(axis=1)


def _build_padded_batch(xs: pd.Series, percentages: pd.Series) -> _Batch:
    lengths = xs.map(len).to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    x, y = np.zeros((2, *mask.shape))
    x[mask], y[mask] = np.concatenate(xs.to_numpy()), np.concatenate(
        percentages.to_numpy()
    )
    return _Batch(x, y, mask / (1 + np.abs(y)))


def _fit_batch(batch: _Batch, max_steps: int) -> pd.DataFrame:
    """Fit a batch with Levenberg-Marquardt, iterating only on series that have not converged."""
    params = batch.first_guess()
    damping = np.ones(len(batch.x))
    low = params - _MIDPOINT_MARGIN
    high = params + _MIDPOINT_MARGIN
    low[:, 0], high[:, 0] = np.log(_LEVEL_BOUNDS)
    low[:, 1], high[:, 1] = _RATE_BOUNDS

    active = np.ones(len(params), bool)
    for _ in range(max_steps):
        if not len(rows := np.flatnonzero(active)):
            break
        series = _Batch(*(array[rows] for array in batch))
        updated = _levenberg_marquardt_step(
            series, params[rows], damping[rows], low[rows], high[rows]
        )
        params[rows], damping[rows], active[rows] = updated

    bound_mask = (params <= low) | (params >= high)
    params[:, 0] = np.minimum(np.exp(params[:, 0]), _LEVEL_BOUNDS[1])
    at_bound = [list(compress(_PARAMETERS, flags)) for flags in bound_mask]
    return pd.DataFrame(params, columns=_PARAMETERS).assign(
        converged=~active, at_bound=at_bound
    )


def _levenberg_marquardt_step(
    batch: _Batch,
    params: np.ndarray,
    damping: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one step; return the new parameters, damping and a mask of series that may improve."""
    residuals, jacobian = batch.errors_and_gradients(params)
    loss = batch.loss(residuals)
    descent = (jacobian * (batch.weight * residuals)[:, None]).sum(axis=2)
    # Freeze parameters with an active bound constraint so the others can still be optimized.
    free = np.where(descent > 0, params < high, params > low)
    jacobian = jacobian * free[..., None]
    descent = descent * free
    hessian = (jacobian * batch.weight[:, None]) @ jacobian.transpose(0, 2, 1)
    can_improve = descent**2 > _TOLERANCE * loss[:, None] * hessian.diagonal(
        axis1=1, axis2=2
    )
    hessian += np.eye(3) * (damping[:, None, None] * hessian + 1e-12)

    trial = np.clip(
        params + np.linalg.solve(hessian, descent[..., None])[..., 0], low, high
    )
    improved = batch.loss(batch.errors_and_gradients(trial)[0]) < loss
    damping = np.maximum(np.where(improved, damping / 3, damping * 4), 1e-9)
    active = can_improve.any(axis=1) & (damping < _MAX_DAMPING)
    return np.where(improved[:, None], trial, params), damping, active
