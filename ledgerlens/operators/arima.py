"""ARIMA(1,1,1) fit and forecast for one short monthly series, in NumPy.

This is the per-group kernel that ``forecast.arima_forecast`` runs inside
``applyInPandas``: Spark shuffles each selected series to a task and fits the
series there, many at once across the cluster.

Model: the first difference ``w_t = y_t - y_{t-1}`` follows a zero-mean
ARMA(1,1), ``w_t = phi w_{t-1} + e_t + theta e_{t-1}``.  The exact Gaussian
likelihood comes from a Kalman filter with the stationary initial state
(Harvey 1989, Durbin and Koopman 2012).  The innovation variance is
concentrated out, and (phi, theta) is searched on a refining grid inside
(-1, 1)^2, evaluating all grid points at once.  Forecast variances come from
the same filter, propagated with the cumulative sum that turns differences
back into levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

# Two-sided 80% normal quantile.
Z_80 = 1.28155
BOUND = 0.9999


@dataclass(frozen=True)
class ArimaFit:
    phi: float
    theta: float
    sigma2: float
    loglike: float


def _filter(w: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Run the ARMA(1,1) filter with unit variance for many parameter pairs at once.

    Returns the sum of squared standardized innovations, the sum of log
    innovation variances, and the one-step-ahead state mean and variance after
    the last observation.
    """
    phi = np.asarray(phi, dtype=float)
    theta = np.asarray(theta, dtype=float)
    a0 = np.zeros_like(phi)
    p00 = (1.0 + 2.0 * phi * theta + theta**2) / (1.0 - phi**2)
    p01 = theta.copy()
    p11 = theta**2
    ssq = np.zeros_like(phi)
    logf = np.zeros_like(phi)
    for obs in w:
        f = p00
        v = obs - a0
        ssq += v * v / f
        logf += np.log(f)
        gain = (phi * p00 + p01) / f
        a0 = phi * a0 + gain * v
        p00 = phi**2 * p00 + 2.0 * phi * p01 + p11 + 1.0 - gain * (phi * p00 + p01)
        p01 = theta
        p11 = theta**2
    return ssq, logf, a0, p00, p01, p11


def concentrated_loglike(w: np.ndarray, phi, theta) -> np.ndarray:
    """Exact Gaussian log-likelihood with the innovation variance at its MLE."""
    m = len(w)
    ssq, logf, *_ = _filter(w, phi, theta)
    with np.errstate(divide="ignore", invalid="ignore"):
        sigma2 = ssq / m
        return -0.5 * m * (np.log(2.0 * np.pi * sigma2) + 1.0) - 0.5 * logf


def fit_arma11(w: np.ndarray, grid: int = 41, rounds: int = 7) -> ArimaFit | None:
    """Maximum-likelihood (phi, theta, sigma2) of a zero-mean ARMA(1,1); None if the fit fails."""
    w = np.asarray(w, dtype=float)
    if len(w) < 2 or not np.all(np.isfinite(w)):
        return None
    axis = np.linspace(-0.98, 0.98, grid)
    step = axis[1] - axis[0]
    phi, theta = np.meshgrid(axis, axis, indexing="ij")
    phi, theta = phi.ravel(), theta.ravel()
    best = None
    for _ in range(rounds + 1):
        ll = concentrated_loglike(w, phi, theta)
        ll = np.where(np.isfinite(ll), ll, -np.inf)
        i = int(np.argmax(ll))
        if not np.isfinite(ll[i]):
            return None
        if best is None or ll[i] >= best[2]:
            best = (phi[i], theta[i], ll[i])
        local = np.arange(-5, 6) * (step / 4.0)
        step = step / 4.0
        phi, theta = np.meshgrid(np.clip(best[0] + local, -BOUND, BOUND),
                                 np.clip(best[1] + local, -BOUND, BOUND), indexing="ij")
        phi, theta = phi.ravel(), theta.ravel()
    ph, th = np.array([best[0]]), np.array([best[1]])
    ssq, *_ = _filter(w, ph, th)
    sigma2 = float(ssq[0] / len(w))
    if not (np.isfinite(sigma2) and sigma2 > 0.0):
        return None
    return ArimaFit(float(best[0]), float(best[1]), sigma2, float(best[2]))


def forecast_levels(y: np.ndarray, fit: ArimaFit, steps: int, z: float = Z_80):
    """Point forecasts and interval half-widths of the next ``steps`` levels."""
    y = np.asarray(y, dtype=float)
    w = np.diff(y)
    phi, theta = fit.phi, fit.theta
    _, _, a0, p00, p01, p11 = _filter(w, np.array([phi]), np.array([theta]))
    # Augmented state: next difference, its MA part, cumulative sum of future differences.
    mean = np.array([a0[0], 0.0, a0[0]])
    cov = np.array([
        [p00[0], p01[0], p00[0]],
        [p01[0], p11[0], p01[0]],
        [p00[0], p01[0], p00[0]],
    ])
    trans = np.array([[phi, 1.0, 0.0], [0.0, 0.0, 0.0], [phi, 1.0, 1.0]])
    shock = np.array([1.0, theta, 1.0])
    points, halves = [], []
    for h in range(steps):
        if h > 0:
            mean = trans @ mean
            cov = trans @ cov @ trans.T + np.outer(shock, shock)
        points.append(y[-1] + mean[2])
        halves.append(z * np.sqrt(max(cov[2, 2], 0.0) * fit.sigma2))
    return np.array(points), np.array(halves)


def arima_111_forecast(y: np.ndarray, steps: int = 3, z: float = Z_80):
    """Fit ARIMA(1,1,1) to a level series and forecast; None if the fit fails or is not finite.

    Returns (forecast, lower, upper) arrays, each clipped below at 0.
    """
    y = np.asarray(y, dtype=float)
    fit = fit_arma11(np.diff(y))
    if fit is None:
        return None
    point, half = forecast_levels(y, fit, steps, z)
    lower, upper = point - half, point + half
    out = tuple(np.maximum(a, 0.0) for a in (point, lower, upper))
    if not all(np.all(np.isfinite(a)) for a in out):
        return None
    return out


def series_forecaster(keys: list[str], columns: list[str], steps: int, z: float = Z_80):
    """A grouped-map function: one series' rows (``month_index``, ``quantity``) to forecast rows.

    A failed fit returns no rows for the series.
    """

    def forecast_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_index")
        y = pdf["quantity"].astype(float).to_numpy()
        result = arima_111_forecast(y, steps, z)
        if result is None:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in columns})
        point, lower, upper = result
        out = {k: [pdf[k].iloc[0]] * steps for k in keys}
        out.update({
            "step": list(range(1, steps + 1)),
            "forecast_quantity": point,
            "lower_bound": lower,
            "upper_bound": upper,
            "training_months": [len(y)] * steps,
        })
        return pd.DataFrame(out)[columns]

    return forecast_group
