import numpy as np

from ledgerlens.operators.arima import arima_111_forecast, concentrated_loglike, fit_arma11


def direct_loglike(w, phi, theta, sigma2):
    """Exact Gaussian log-likelihood of a zero-mean ARMA(1,1) from its autocovariance matrix."""
    n = len(w)
    g0 = sigma2 * (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = sigma2 * (1 + phi * theta) * (phi + theta) / (1 - phi**2)
    gam = np.zeros(n)
    gam[0] = g0
    if n > 1:
        gam[1] = g1
    for k in range(2, n):
        gam[k] = phi * gam[k - 1]
    cov = np.array([[gam[abs(i - j)] for j in range(n)] for i in range(n)])
    sign, logdet = np.linalg.slogdet(cov)
    return -0.5 * (n * np.log(2 * np.pi) + logdet + w @ np.linalg.solve(cov, w))


def simulate(phi, theta, n, rng, sigma=1.0):
    e = rng.normal(0, sigma, n + 100)
    w = np.zeros(n + 100)
    for t in range(1, n + 100):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    return w[100:]


def test_filter_likelihood_equals_direct_gaussian():
    rng = np.random.default_rng(7)
    w = simulate(0.5, -0.3, 40, rng)
    for phi, theta in [(0.5, -0.3), (-0.7, 0.6), (0.0, 0.0), (0.9, -0.95)]:
        ll = concentrated_loglike(w, np.array([phi]), np.array([theta]))[0]
        # The concentrated likelihood is the direct one at the variance's MLE.
        from ledgerlens.operators.arima import _filter

        ssq, *_ = _filter(w, np.array([phi]), np.array([theta]))
        sigma2 = ssq[0] / len(w)
        assert abs(ll - direct_loglike(w, phi, theta, sigma2)) < 1e-6


def test_recovers_parameters_of_long_simulated_series():
    rng = np.random.default_rng(11)
    w = simulate(0.6, 0.3, 3000, rng, sigma=2.0)
    fit = fit_arma11(w)
    assert abs(fit.phi - 0.6) < 0.06 and abs(fit.theta - 0.3) < 0.08
    assert abs(fit.sigma2 - 4.0) < 0.3


def test_forecast_interval_is_ordered_and_clipped():
    rng = np.random.default_rng(3)
    y = np.cumsum(simulate(0.3, -0.5, 36, rng)) + 50
    point, lower, upper = arima_111_forecast(y, 3)
    assert np.all(lower <= point) and np.all(point <= upper) and np.all(lower >= 0)


def test_constant_series_fit_fails():
    assert arima_111_forecast(np.full(12, 5.0), 3) is None
