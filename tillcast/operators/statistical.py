"""Classical per-series time-series models: ADF test, ARIMA order search and backtest,
and Holt's additive-trend smoothing.

Each runs as one grouped Pandas function over the series key: Spark shuffles the daily
series by key (a group is one series, at most one row per day) and every task fits the
series it holds with NumPy least squares.  Degenerate series (too short, constant)
return a ``status`` row instead of failing the job.

Methods (published, re-derived here with NumPy only):
* ADF: Said and Dickey (1984) regression with a constant, lag length by AIC up to
  12 (n/100)^(1/4); p-values from MacKinnon's (1994) response surface and critical
  values from MacKinnon (2010), both for the constant-only case.
* ARIMA: differencing order by repeated ADF tests, then a stepwise search over (p, q)
  in the style of Hyndman and Khandakar (2008), each candidate fitted by the
  Hannan-Rissanen (1982) two-stage regression and compared by AIC.
* Holt: additive level and trend, smoothing weights chosen on a grid by the one-step
  squared error over the whole series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillcast.operators.series import SERIES_KEYS
from tillcast.session import group_partitions, ship_with_functions

# MacKinnon (1994) p-value surface for the ADF statistic, constant-only regression,
# one variable: bounds, switch point, and polynomial coefficients (ascending powers)
# for the small-p and large-p regions.
ADF_TAU_MIN, ADF_TAU_MAX, ADF_TAU_STAR = -18.83, 2.74, -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010) critical values, constant-only: b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRITICAL = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}
MIN_ADF_ROWS = 10
MAX_ORDER, MAX_D = 10, 3
# Rows that every candidate fit needs.
MIN_FITTED = 10


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _normal_cdf(sum(c * stat**i for i, c in enumerate(coefs)))


def adf_critical_values(nobs: int) -> dict[str, float]:
    return {k: b[0] + b[1] / nobs + b[2] / nobs**2 + b[3] / nobs**3 for k, b in ADF_CRITICAL.items()}


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, resid


def _adf_design(y: np.ndarray, lag: int, start: int):
    dy = np.diff(y)
    idx = np.arange(start, len(dy))
    cols = [np.ones(len(idx)), y[idx]]
    cols += [dy[idx - i] for i in range(1, lag + 1)]
    return np.column_stack(cols), dy[idx]


def adf_test(y: np.ndarray) -> dict:
    """ADF statistic, p-value, lag used, observations and critical values, or a status."""
    y = np.asarray(y, dtype=np.float64)
    y = y[np.isfinite(y)]
    n = len(y)
    if n < MIN_ADF_ROWS:
        return {"status": "short_series"}
    if np.ptp(y) == 0:
        return {"status": "constant_series"}
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(n // 2 - 2, maxlag))
    best = None
    for lag in range(maxlag + 1):
        X, target = _adf_design(y, lag, maxlag)
        _, resid = _ols(X, target)
        m = len(target)
        aic = m * math.log(max(float(resid @ resid) / m, 1e-300)) + 2 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lag)
    lag = best[1]
    X, target = _adf_design(y, lag, lag)
    beta, resid = _ols(X, target)
    m, k = X.shape
    sigma2 = float(resid @ resid) / max(m - k, 1)
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    se = math.sqrt(max(cov[1, 1], 1e-300))
    stat = float(beta[1] / se)
    p = adf_pvalue(stat)
    crit = adf_critical_values(m)
    return {"status": "ok", "adf_stat": stat, "p_value": p, "used_lag": lag, "n_obs": m, "critical_values": crit, "is_stationary": p < 0.05}


def _series_apply(series: DataFrame, x: str, keys: Sequence[str], fields: list[T.StructField], fn) -> DataFrame:
    keys = list(keys)
    schema = T.StructType([series.schema[k] for k in keys] + fields)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable")
        row = {f.name: None for f in schema.fields}
        row.update({k: pdf[k].iloc[0] for k in keys})
        values = pdf[x].to_numpy(dtype=np.float64)
        values = values[np.isfinite(values)]
        try:
            row.update(fn(values))
        except (np.linalg.LinAlgError, ValueError, FloatingPointError) as err:
            row["status"] = f"failed: {type(err).__name__}"
        return pd.DataFrame([row], columns=[f.name for f in schema.fields], dtype=object)

    ship_with_functions()
    staged = series.select(*keys, "date", x).repartition(group_partitions(series), *keys)
    return staged.groupBy(*keys).applyInPandas(run, schema)


ADF_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("adf_stat", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("used_lag", T.IntegerType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("critical_values", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("is_stationary", T.BooleanType()),
]


def adf_stationarity(series: DataFrame, x: str = "daily_revenue", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """ADF unit-root test per series; stationary when the p-value is below 5%."""
    return _series_apply(series, x, keys, ADF_FIELDS, adf_test)


# ---------------------------------------------------------------- ARIMA


def difference(y: np.ndarray, d: int) -> np.ndarray:
    for _ in range(d):
        y = np.diff(y)
    return y


def choose_d(y: np.ndarray) -> int:
    """Smallest number of differences (up to 3) after which ADF rejects a unit root."""
    for d in range(MAX_D + 1):
        z = difference(y, d)
        res = adf_test(z)
        if res["status"] != "ok":
            return d
        if res["p_value"] < 0.05:
            return d
    return MAX_D


def _long_ar_residuals(z: np.ndarray, m: int) -> np.ndarray:
    """Stage one of Hannan-Rissanen: residuals of a long AR(m) fit (zeros before m)."""
    e = np.zeros(len(z))
    if m == 0 or len(z) <= m + 1:
        return e
    X = np.column_stack([np.ones(len(z) - m)] + [z[m - i : len(z) - i] for i in range(1, m + 1)])
    _, resid = _ols(X, z[m:])
    e[m:] = resid
    return e


def fit_arma(z: np.ndarray, p: int, q: int, e: np.ndarray, start: int):
    """Stage two: regress z_t on a constant, p lags of z and q lagged stage-one residuals."""
    idx = np.arange(start, len(z))
    cols = [np.ones(len(idx))] + [z[idx - i] for i in range(1, p + 1)] + [e[idx - j] for j in range(1, q + 1)]
    X = np.column_stack(cols)
    beta, resid = _ols(X, z[idx])
    nobs = len(idx)
    aic = nobs * math.log(max(float(resid @ resid) / nobs, 1e-300)) + 2 * (p + q + 1)
    return beta, aic


def _long_order(n: int) -> int:
    return max(1, min(int(10 * math.log10(max(n, 2))), n // 4))


def search_order(y: np.ndarray, max_order: int = MAX_ORDER) -> dict:
    """Stepwise (p, d, q) search; AIC-comparable because every fit uses one sample.

    p and q go up to ``max_order``.  In a series too short for that, up to what leaves enough
    rows to fit; the limit used is part of the result.
    """
    y = np.asarray(y, dtype=np.float64)
    none = {"p": 1, "d": 1, "q": 1, "aic": None, "max_order": None}
    if len(y) < 20 or np.ptp(y) == 0:
        return {"status": "short_series" if len(y) < 20 else "constant_series", **none}
    d = choose_d(y)
    z = difference(y, d)
    m = _long_order(len(z))
    limit = min(max_order, len(z) - m - MIN_FITTED)
    if limit < 0:
        return {"status": "short_series", **none}
    max_p = max_q = limit
    start = m + limit
    e = _long_ar_residuals(z, m)
    cache: dict[tuple[int, int], float] = {}

    def aic(p, q):
        if (p, q) not in cache:
            cache[(p, q)] = fit_arma(z, p, q, e, start)[1]
        return cache[(p, q)]

    candidates = [(2, 2), (0, 0), (1, 0), (0, 1)]
    candidates = [(p, q) for p, q in candidates if p <= max_p and q <= max_q]
    best = min(candidates, key=lambda pq: aic(*pq))
    improved = True
    while improved:
        improved = False
        p0, q0 = best
        for dp, dq in ((1, 0), (-1, 0), (0, 1), (0, -1), (1, 1), (-1, -1), (1, -1), (-1, 1)):
            p, q = p0 + dp, q0 + dq
            if 0 <= p <= max_p and 0 <= q <= max_q and aic(p, q) < aic(*best) - 1e-9:
                best, improved = (p, q), True
    return {"status": "ok", "p": best[0], "d": d, "q": best[1], "aic": aic(*best), "max_order": limit}


ORDER_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("max_order", T.IntegerType()),
]


def arima_order(
    series: DataFrame, x: str = "daily_revenue", keys: Sequence[str] = SERIES_KEYS, max_order: int = MAX_ORDER
) -> DataFrame:
    """Non-seasonal ARIMA order per series (p, q up to ``max_order``, d up to 3); (1,1,1) on failure."""
    return _series_apply(series, x, keys, ORDER_FIELDS, lambda y: search_order(y, max_order))


def _undifference_coefs(d: int) -> list[float]:
    """y_t = z_t + sum_k c_k y_{t-k}: c_k = -(-1)^k C(d, k)."""
    return [-((-1) ** k) * math.comb(d, k) for k in range(1, d + 1)]


def _scores(actual: np.ndarray, pred: np.ndarray) -> tuple:
    ok = np.isfinite(pred)
    a, p = actual[ok], pred[ok]
    if len(a) == 0:
        return None, None, None
    sst = float(((a - a.mean()) ** 2).sum())
    r2 = 1.0 - float(((a - p) ** 2).sum()) / sst if sst > 0 else None
    mae = float(np.abs(a - p).mean())
    nz = a != 0
    mape = float(np.abs((a[nz] - p[nz]) / a[nz]).mean()) if nz.any() else None
    return r2, mae, mape


def backtest(y: np.ndarray, test_size: float = 0.2) -> dict:
    """Order search and fit on the first part, multi-step forecast of the rest, scores."""
    y = np.asarray(y, dtype=np.float64)
    n_train = int(math.floor(len(y) * (1.0 - test_size)))
    train, test = y[:n_train], y[n_train:]
    order = search_order(train)
    out = {"status": order["status"], "p": order["p"], "d": order["d"], "q": order["q"], "n_train": n_train, "n_test": len(test)}
    if order["status"] != "ok" or len(test) == 0:
        return {**out, "train_r2": None, "test_r2": None, "test_mae": None, "test_mape": None}
    p, d, q = order["p"], order["d"], order["q"]
    z = difference(train, d)
    m = _long_order(len(z))
    e = _long_ar_residuals(z, m)
    start = m + max(p, q)
    beta, _ = fit_arma(z, p, q, e, start)
    c, phi, theta = beta[0], beta[1 : 1 + p], beta[1 + p :]
    # One-step fitted values on the training part.
    zhat = np.full(len(z), np.nan)
    for t in range(start, len(z)):
        zhat[t] = c + sum(phi[i] * z[t - 1 - i] for i in range(p)) + sum(theta[j] * e[t - 1 - j] for j in range(q))
    coefs = _undifference_coefs(d)
    fitted = np.full(len(train), np.nan)
    for t in range(len(z)):
        ty = t + d
        fitted[ty] = zhat[t] + sum(coefs[k - 1] * train[ty - k] for k in range(1, d + 1))
    train_r2, _, _ = _scores(train, fitted)
    # Multi-step forecast: future shocks are 0, future values are forecasts.
    zs = list(z)
    es = list(e)
    ys = list(train)
    preds = []
    for _ in range(len(test)):
        t = len(zs)
        zt = c + sum(phi[i] * zs[t - 1 - i] for i in range(p)) + sum(theta[j] * es[t - 1 - j] for j in range(q))
        yt = zt + sum(coefs[k - 1] * ys[len(ys) - k] for k in range(1, d + 1))
        zs.append(zt)
        es.append(0.0)
        ys.append(yt)
        preds.append(yt)
    test_r2, test_mae, test_mape = _scores(test, np.array(preds))
    return {**out, "train_r2": train_r2, "test_r2": test_r2, "test_mae": test_mae, "test_mape": test_mape}


BACKTEST_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("n_train", T.IntegerType()),
    T.StructField("n_test", T.IntegerType()),
    T.StructField("train_r2", T.DoubleType()),
    T.StructField("test_r2", T.DoubleType()),
    T.StructField("test_mae", T.DoubleType()),
    T.StructField("test_mape", T.DoubleType()),
]


def arima_backtest(series: DataFrame, x: str = "daily_revenue", test_size: float = 0.2, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return _series_apply(series, x, keys, BACKTEST_FIELDS, lambda y: backtest(y, test_size))


# ---------------------------------------------------------------- Holt

HOLT_GRID = np.round(np.arange(0.05, 1.0, 0.05), 2)


def holt_fit(y: np.ndarray, test_size: float = 0.2) -> dict:
    """Additive-trend smoothing; (alpha, beta) minimising one-step SSE over the grid.

    Level starts at y0 and trend at y1 - y0; the fitted value at t is l(t-1) + b(t-1).
    Scores cover the fitted values of the last ``test_size`` share of the series.
    """
    y = np.asarray(y, dtype=np.float64)
    n = len(y)
    if n < 4:
        return {"status": "short_series", "alpha": None, "beta": None, "sse": None, "test_r2": None, "test_mae": None, "test_mape": None}
    a, b = np.meshgrid(HOLT_GRID, HOLT_GRID, indexing="ij")
    a, b = a.ravel(), b.ravel()
    level = np.full(a.shape, y[0])
    trend = np.full(a.shape, y[1] - y[0])
    fitted = np.empty((n, a.size))
    fitted[0] = y[0]
    for t in range(1, n):
        f = level + trend
        fitted[t] = f
        new_level = a * y[t] + (1 - a) * f
        trend = b * (new_level - level) + (1 - b) * trend
        level = new_level
    sse = ((fitted[1:] - y[1:, None]) ** 2).sum(axis=0)
    best = int(np.argmin(sse))
    cut = int(math.floor(n * (1.0 - test_size)))
    r2, mae, mape = _scores(y[cut:], fitted[cut:, best])
    return {"status": "ok", "alpha": float(a[best]), "beta": float(b[best]), "sse": float(sse[best]), "test_r2": r2, "test_mae": mae, "test_mape": mape}


HOLT_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("test_r2", T.DoubleType()),
    T.StructField("test_mae", T.DoubleType()),
    T.StructField("test_mape", T.DoubleType()),
]


def holt_smoothing(series: DataFrame, x: str = "daily_revenue", test_size: float = 0.2, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return _series_apply(series, x, keys, HOLT_FIELDS, lambda y: holt_fit(y, test_size))
