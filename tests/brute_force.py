"""Single-process, dense-matrix reference implementations of the statistics, used to verify the Spark jobs."""

import math

import numpy as np
import pandas as pd

from tablestats.functions import tails


def design(df: pd.DataFrame, terms, categorical_terms=()) -> pd.DataFrame:
    columns = {"intercept": np.ones(len(df))}
    for term in terms:
        if term not in categorical_terms:
            columns[term] = df[term].to_numpy(float)
            continue
        for level in sorted(df[term].unique())[1:]:
            columns[f"{term}={level if isinstance(level, str) else int(level)}"] = (
                df[term] == level
            ).to_numpy(float)
    return pd.DataFrame(columns)


class ReferenceFit:
    def __init__(self, x, y):
        self.names = list(getattr(x, "columns", ()))
        self.x = np.asarray(x, float)
        self.y = np.asarray(y, float)
        scale = np.linalg.norm(self.x, axis=0).clip(1e-300)
        self.solver = np.linalg.pinv(self.x / scale, rcond=1e-9) / scale[:, None]
        self.beta = self.solver @ self.y
        self.fitted = self.x @ self.beta
        self.e = self.y - self.fitted
        self.leverage = np.einsum("ij,ji->i", self.x, self.solver)
        self.n, self.k = len(self.y), round(self.leverage.sum())
        self.singular = self.k < self.x.shape[1]
        self.rss, self.tss = self.e @ self.e, np.sum((self.y - self.y.mean()) ** 2)
        self.bread = self.solver @ self.solver.T

    @property
    def r_squared(self):
        return 1 - self.rss / self.tss

    @property
    def adj_r_squared(self):
        return 1 - (1 - self.r_squared) * (self.n - 1) / (self.n - self.k)

    def criterion(self, name):
        penalty = 2 if name == "aic" else math.log(self.n)
        return self.n * (math.log(2 * math.pi * self.rss / self.n) + 1) + penalty * (
            self.k + 1
        )

    def errors(self, covariance=None):
        covariance = (
            self.bread * self.rss / (self.n - self.k)
            if covariance is None
            else covariance
        )
        return [
            math.sqrt(variance) if variance > 0 else None
            for variance in np.diag(covariance)
        ]

    def table(self, covariance=None):
        """Return the name, estimate, standard error, t-statistic and p-value of each coefficient."""
        return [
            (
                name,
                beta,
                std_error,
                beta / std_error,
                tails.t_two_sided(beta / std_error, self.n - self.k),
            )
            for name, beta, std_error in zip(
                self.names, self.beta, self.errors(covariance)
            )
        ]

    def wald(self, names, covariance):
        indices = [self.names.index(name) for name in names]
        statistic = (
            self.beta[indices]
            @ np.linalg.solve(covariance[np.ix_(indices, indices)], self.beta[indices])
            / len(indices)
        )
        return statistic, tails.f_upper(statistic, len(indices), self.n - self.k)


def f_test(reduced: ReferenceFit, full: ReferenceFit):
    statistic = (
        (reduced.rss - full.rss) / (full.k - reduced.k) / (full.rss / (full.n - full.k))
    )
    return statistic, tails.f_upper(statistic, full.k - reduced.k, full.n - full.k)


def aliased(x: pd.DataFrame) -> dict[str, bool]:
    return {
        name: bool(
            ReferenceFit(x.iloc[:, :j], x[name]).rss <= 1e-10 * (x[name] @ x[name])
        )
        for j, name in enumerate(x)
        if j
    }


def normal_cdf(z):
    return 0.5 * math.erfc(-z / math.sqrt(2))


def normal_tails(z):
    return normal_cdf(z), normal_cdf(-z), 2 * normal_cdf(-abs(z))


def autocorrelation(values, lag):
    centred = values - values.mean()
    return centred[lag:] @ centred[:-lag] / (centred @ centred)


def runs_test(residuals):
    n = len(residuals)
    is_positive = residuals > 1e-9 * residuals.std()
    runs = 1 + int(np.sum(is_positive[1:] != is_positive[:-1]))
    mean = 1 + 2 * is_positive.sum() * (~is_positive).sum() / n
    z = (runs - mean) / math.sqrt((mean - 1) * (mean - 2) / (n - 1))
    return runs, z, *normal_tails(z)


def durbin_watson(fit: ReferenceFit):
    statistic = np.sum(np.diff(fit.e) ** 2) / fit.rss
    dof = fit.n - fit.k
    differenced = np.diff(np.diff(np.eye(fit.n) - fit.x @ fit.solver, axis=0), axis=1)
    mean = np.trace(differenced) / dof
    variance = 2 * (np.sum(differenced**2) - dof * mean**2) / (dof * (dof + 2))
    return statistic, *normal_tails((statistic - mean) / math.sqrt(variance))


def diagnostics(fit: ReferenceFit, order=1) -> dict[str, tuple[float, float]]:
    lagged = [
        np.concatenate([np.zeros(lag), fit.e[:-lag]]) for lag in range(1, order + 1)
    ]
    chi_squares = {
        "breusch_pagan": (fit.n * ReferenceFit(fit.x, fit.e**2).r_squared, fit.k - 1),
        "breusch_godfrey": (
            fit.n * ReferenceFit(np.column_stack([fit.x, *lagged]), fit.e).r_squared,
            order,
        ),
        "box_pierce": (fit.n * autocorrelation(fit.e, 1) ** 2, 1),
    }
    tests = {
        name: (value, tails.chi_square_upper(value, dof))
        for name, (value, dof) in chi_squares.items()
    }
    _, z, _, _, p_two_sided = runs_test(fit.e)
    return tests | {"runs": (z, p_two_sided), "durbin_watson": durbin_watson(fit)[:2]}


def _sandwich_covariance(bread, scores, kernel):
    lags = np.abs(np.subtract.outer(np.arange(len(scores)), np.arange(len(scores))))
    return bread @ scores.T @ kernel(lags) @ scores @ bread.T


def _prewhiten_scores(fit: ReferenceFit, prewhite):
    scores = fit.x * fit.e[:, None]
    if not prewhite:
        return fit.bread, scores
    transition = np.linalg.lstsq(scores[:-1], scores[1:])[0].T
    return (
        fit.bread @ np.linalg.inv(np.eye(fit.k) - transition),
        scores[1:] - scores[:-1] @ transition.T,
    )


def fixed_lag(fit: ReferenceFit, lag=None):
    lag = math.floor(4 * (fit.n / 100) ** (2 / 9)) if lag is None else lag
    return lag, _sandwich_covariance(
        fit.bread, fit.x * fit.e[:, None], lambda d: np.maximum(0, 1 - d / (lag + 1))
    )


def newey_west(fit: ReferenceFit, lag=None, prewhite=True):
    bread, scores = _prewhiten_scores(fit, prewhite)
    score_sums = scores[:, 1:].sum(axis=1)
    autocov = {
        j: score_sums[j:] @ score_sums[:-j]
        for j in range(1, math.floor((4 - prewhite) * (fit.n / 100) ** (2 / 9)) + 1)
    }
    ratio = (
        2
        * sum(j * value for j, value in autocov.items())
        / (score_sums @ score_sums + 2 * sum(autocov.values()))
    )
    lag = lag or math.floor(1.1447 * (fit.n * ratio**2) ** (1 / 3))
    return lag, _sandwich_covariance(
        bread, scores, lambda d: np.maximum(0, 1 - d / (lag + 1))
    )


def andrews(fit: ReferenceFit, bandwidth=None, prewhite=True):
    bread, scores = _prewhiten_scores(fit, prewhite)
    ar1_fits = [
        ReferenceFit(
            np.column_stack([np.ones(len(scores) - 1), series[:-1]]), series[1:]
        )
        for series in scores.T[1:]
    ]
    rho = np.array([ar1.beta[1] for ar1 in ar1_fits])
    sigma2 = np.array([ar1.rss / ar1.n for ar1 in ar1_fits])
    curvature = np.sum(4 * rho**2 * sigma2**2 / (1 - rho) ** 8) / np.sum(
        sigma2**2 / (1 - rho) ** 4
    )
    bandwidth = bandwidth or 1.3221 * (len(scores) * curvature) ** 0.2

    def quadratic_spectral_kernel(lags):
        z = 6 * np.pi * np.maximum(lags, 1) / (5 * bandwidth)
        return np.where(lags == 0, 1, 3 * (np.sin(z) / z - np.cos(z)) / z**2)

    return bandwidth, _sandwich_covariance(
        bread, scores, quadratic_spectral_kernel
    ) * fit.n / (fit.n - fit.k)


def lumley_heagerty(fit: ReferenceFit):
    pools = []
    for value in [*(fit.e[j:] @ fit.e[:-j] / fit.rss for j in range(1, fit.n - 1)), 0]:
        pools.append([value])
        while len(pools) > 1 and np.mean(pools[-2]) < np.mean(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    lag = sum(len(pool) for pool in pools if np.mean(pool) > 2 / math.sqrt(fit.n))
    return lag, _sandwich_covariance(
        fit.bread, fit.x * fit.e[:, None], lambda d: 1.0 * (d <= lag)
    )


AUTOMATIC = {
    "newey_west": newey_west,
    "andrews": andrews,
    "lumley_heagerty": lumley_heagerty,
}


def smoothing_spline(x, y, dof):
    """Fit a cubic smoothing spline in Reinsch form and return a function that evaluates it at new x values."""
    knots, knot_indices, weights = np.unique(x, return_inverse=True, return_counts=True)
    means = np.bincount(knot_indices, y) / weights
    h = np.diff(knots)
    m = len(knots)
    if dof == 2:
        return np.poly1d(np.polyfit(x, y, 1))
    q = np.zeros((m, m - 2))
    r = np.zeros((m - 2, m - 2))
    for j in range(m - 2):
        q[j : j + 3, j] = 1 / h[j], -1 / h[j] - 1 / h[j + 1], 1 / h[j + 1]
        r[j, j] = (h[j] + h[j + 1]) / 3
        if j:
            r[j, j - 1] = r[j - 1, j] = h[j] / 6
    scaled_q = q / weights[:, None]
    low = -20.0
    high = 40.0
    roughness = (
        np.linalg.svdvals(
            np.linalg.solve(np.linalg.cholesky(r), q.T / np.sqrt(weights))
        )
        ** 2
    )
    for _ in range(40):
        penalty = math.exp((low + high) / 2)
        exceeds_dof = 2 + np.sum(1 / (1 + penalty * roughness)) > dof
        low, high = (
            (math.log(penalty), high) if exceeds_dof else (low, math.log(penalty))
        )
    second_deriv_matrix = np.linalg.solve(r + penalty * q.T @ scaled_q, q.T)
    values = means - penalty * scaled_q @ second_deriv_matrix @ means
    second_derivs = np.pad(second_deriv_matrix @ means, 1)

    def evaluate_spline(x_new):
        x_new = np.asarray(x_new, float)
        x_clipped = np.clip(x_new, knots[0], knots[-1])
        i = np.clip(np.searchsorted(knots, x_clipped) - 1, 0, m - 2)
        left = x_clipped - knots[i]
        right = knots[i + 1] - x_clipped
        linear_term = (left * values[i + 1] + right * values[i]) / h[i]
        cubic_term = (
            left
            * right
            / 6
            * (
                (1 + left / h[i]) * second_derivs[i + 1]
                + (1 + right / h[i]) * second_derivs[i]
            )
        )
        end_slope = (values[i + 1] - values[i]) / h[i] + h[i] * (
            second_derivs[i] - second_derivs[i + 1]
        ) / 6
        return linear_term - cubic_term + (x_new - x_clipped) * end_slope

    return evaluate_spline


def local_smooth(x, y, span=0.75, points=80):
    for point, x0 in enumerate(np.linspace(x.min(), x.max(), points), 1):
        distance = np.abs(x - x0)
        radius = np.sort(distance)[math.floor(span * len(x)) - 1]
        in_window, fitted = distance < radius, None
        if len(set(x[in_window])) >= 3:
            fitted = np.polyfit(
                x[in_window] - x0,
                y[in_window],
                2,
                w=np.sqrt((1 - (distance[in_window] / radius) ** 3) ** 3),
            )[-1]
        yield point, x0, radius, fitted


def kernel_density(values, points, adjust=1.0):
    """Return the grid, bandwidth and exact Gaussian kernel density estimate."""
    sd = values.std(ddof=1)
    iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
    bandwidth = (
        adjust * 0.9 * (min(sd, iqr / 1.34) if iqr else sd) * len(values) ** -0.2
    )
    grid = np.linspace(values.min(), values.max(), points)
    kernel_values = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return (
        grid,
        bandwidth,
        kernel_values.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi)),
    )


def roc_area(is_positive, scores):
    is_positive = np.asarray(is_positive, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positive = is_positive.sum()
    return (ranks[is_positive].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * (~is_positive).sum()
    )


def lag_polynomial(nonseasonal_coeffs, seasonal_coeffs, sign, period=12):
    seasonal_poly = np.zeros(period * len(seasonal_coeffs) + 1)
    seasonal_poly[::period] = [1, *(sign * c for c in seasonal_coeffs)]
    return np.convolve([1, *(sign * c for c in nonseasonal_coeffs)], seasonal_poly)


class DenseArma:
    """A fitted ARMA model represented as a multivariate normal, with autocovariances computed from its spectrum."""

    def __init__(self, model, values, horizon, period=12):
        ar = lag_polynomial(model.ar, model.sar, -1, period)
        ma = lag_polynomial(model.ma, model.sma, 1, period)
        transfer = np.fft.rfft(ma, 2**20) / np.fft.rfft(ar, 2**20)
        n = len(values)
        times = np.arange(n + horizon)
        covariance = np.fft.irfft(np.abs(transfer) ** 2)[np.abs(times[:, None] - times)]
        weights = np.linalg.solve(covariance[:n, :n], values - model.mean)
        self.variance = (values - model.mean) @ weights / n
        log_determinant = np.linalg.slogdet(
            2 * np.pi * self.variance * covariance[:n, :n]
        )[1]
        self.log_likelihood = -(log_determinant + n) / 2
        self.forecasts = model.mean + covariance[n:, :n] @ weights
        self.std_errors = np.sqrt(
            self.variance * np.cumsum(np.fft.irfft(transfer)[:horizon] ** 2)
        )
