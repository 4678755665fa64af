"""Per-series additive forecasts: piecewise-linear trend plus daily and
weekly Fourier seasonality (the decomposition of Taylor and Letham,
"Forecasting at Scale", 2018), fitted by ridge regression.

Fitting runs per series with ``groupBy(...).applyInPandas``: a series is
the 15-minute history of one machine and metric over a bounded lookback,
so a group holds at most lookback_days * 96 rows however large the plant
grows; scale comes from the number of series, which Spark spreads over
tasks. Forecast steps are generated per model row with ``mapInPandas``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_ORDER = 4
WEEKLY_ORDER = 3
N_CHANGEPOINTS = 10
CHANGEPOINT_RANGE = 0.8
RIDGE = 1e-3
INTERVAL = 0.95
STEP_MINUTES = 15

MODEL_SCHEMA = (
    "machine_code string, metric_name string, status string, n_points bigint, first_ds timestamp_ntz, "
    "last_ds timestamp_ntz, model array<double>, trained_at timestamp"
)
FORECAST_SCHEMA = (
    "machine_code string, metric_name string, ds timestamp_ntz, yhat double, yhat_lower double, yhat_upper double"
)


def _design(t_days: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t_days), t_days]
    cols += [np.maximum(0.0, t_days - c) for c in changepoints]
    for k in range(1, DAILY_ORDER + 1):
        cols += [np.sin(2 * np.pi * k * t_days), np.cos(2 * np.pi * k * t_days)]
    for k in range(1, WEEKLY_ORDER + 1):
        cols += [np.sin(2 * np.pi * k * t_days / 7), np.cos(2 * np.pi * k * t_days / 7)]
    return np.column_stack(cols)


def _epoch_days(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds) - pd.Timestamp("1970-01-01")).dt.total_seconds().to_numpy() / 86400.0


def fit_series(y: np.ndarray, t_days: np.ndarray) -> list[float]:
    """Fit one series; returns the flattened model parameters.

    Layout: [n_cp, changepoints..., n_coef, coef..., y_mean, y_scale,
    q_low, q_high, y_min, y_max]. Trend changepoints are evenly placed
    over the first 80% of the history; intervals are empirical residual
    quantiles, so about 95% of training points fall inside. When the fit
    does no better than the series mean in absolute error, the model
    falls back to the mean.
    """
    span = t_days.max() - t_days.min()
    cps = t_days.min() + np.linspace(0, CHANGEPOINT_RANGE * span, N_CHANGEPOINTS + 2)[1:-1] if span > 0 else np.array([])
    mu, scale = float(np.mean(y)), float(np.std(y)) or 1.0
    z = (y - mu) / scale
    X = _design(t_days, cps)
    penalty = RIDGE * len(y) * np.eye(X.shape[1])
    penalty[0, 0] = 0.0
    coef = np.linalg.solve(X.T @ X + penalty, X.T @ z)
    fitted = mu + scale * (X @ coef)
    if np.mean(np.abs(y - fitted)) > np.mean(np.abs(y - mu)):
        coef = np.zeros_like(coef)
        fitted = np.full_like(y, mu)
    resid = y - fitted
    alpha = (1 - INTERVAL) / 2
    q_lo, q_hi = (float(np.quantile(resid, alpha)), float(np.quantile(resid, 1 - alpha))) if len(resid) else (0.0, 0.0)
    # Rare dips or peaks shift the residuals so far that both quantiles can lie on one side.
    q_lo, q_hi = min(q_lo, 0.0), max(q_hi, 0.0)
    return ([float(len(cps))] + [float(c) for c in cps] + [float(len(coef))] + [float(c) for c in coef]
            + [mu, scale, q_lo, q_hi, float(np.min(y)), float(np.max(y))])


def unpack(model: list[float]):
    m = np.asarray(model, dtype=float)
    n_cp = int(m[0]); cps = m[1:1 + n_cp]
    n_coef = int(m[1 + n_cp]); coef = m[2 + n_cp:2 + n_cp + n_coef]
    mu, scale, q_lo, q_hi, y_min, y_max = m[2 + n_cp + n_coef:8 + n_cp + n_coef]
    return cps, coef, mu, scale, q_lo, q_hi, y_min, y_max


def predict(model: list[float], t_days: np.ndarray):
    cps, coef, mu, scale, q_lo, q_hi, y_min, y_max = unpack(model)
    yhat = mu + scale * (_design(t_days, cps) @ coef)
    width = y_max - y_min
    yhat = np.clip(yhat, y_min - width, y_max + width)
    return yhat, yhat + q_lo, yhat + q_hi


def fit_forecasts(history: DataFrame, min_points: int = 30) -> DataFrame:
    """One model row per (machine_code, metric_name) series of ``history``
    (columns ds, y). Series with fewer than ``min_points`` are refused."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        n = len(pdf)
        row = {"machine_code": pdf["machine_code"].iloc[0], "metric_name": pdf["metric_name"].iloc[0],
               "n_points": n, "first_ds": pdf["ds"].iloc[0], "last_ds": pdf["ds"].iloc[-1],
               "trained_at": pd.Timestamp.now(tz="UTC")}
        if n < min_points:
            row.update(status="refused", model=None)
        else:
            y = pdf["y"].to_numpy(dtype=float)
            row.update(status="ready", model=fit_series(y, _epoch_days(pdf["ds"])))
        return pd.DataFrame([row])[["machine_code", "metric_name", "status", "n_points", "first_ds", "last_ds",
                                    "model", "trained_at"]]

    return history.select("machine_code", "metric_name", "ds", "y").groupBy(
        "machine_code", "metric_name").applyInPandas(fit, MODEL_SCHEMA)


BACKTEST_SCHEMA = ("machine_code string, metric_name string, n_train bigint, n_test bigint, mae double, "
                   "baseline_mae double, coverage double")


def backtest(history: DataFrame, first_test: dt.datetime, min_points: int = 30) -> DataFrame:
    """Errors of each series' model on the points from ``first_test`` on, which it hasn't seen.

    ``baseline_mae`` is the error of the mean of the training points, and
    ``coverage`` the share of test points within the model's interval.
    Series with fewer than ``min_points`` before ``first_test``, or none
    after it, have no row.
    """
    def judge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        t, y = _epoch_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float)
        seen = (pdf["ds"] < pd.Timestamp(first_test)).to_numpy()
        columns = [f.split()[0] for f in BACKTEST_SCHEMA.split(", ")]
        if seen.sum() < min_points or seen.all():
            return pd.DataFrame(columns=columns)
        yhat, low, high = predict(fit_series(y[seen], t[seen]), t[~seen])
        real = y[~seen]
        row = (*pdf[["machine_code", "metric_name"]].iloc[0], seen.sum(), len(real), np.mean(np.abs(real - yhat)),
               np.mean(np.abs(real - y[seen].mean())), np.mean((low <= real) & (real <= high)))
        return pd.DataFrame([row], columns=columns)

    return history.select("machine_code", "metric_name", "ds", "y").groupBy(
        "machine_code", "metric_name").applyInPandas(judge, BACKTEST_SCHEMA)


def forecast(models: DataFrame, hours: int = 6) -> DataFrame:
    """``hours * 4`` steps of 15 minutes after each ready series' last point."""
    steps = hours * 60 // STEP_MINUTES

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                ds = pd.Timestamp(r.last_ds) + pd.to_timedelta(np.arange(1, steps + 1) * STEP_MINUTES, unit="min")
                yhat, lo, hi = predict(list(r.model), _epoch_days(pd.Series(ds)))
                out.append(pd.DataFrame({"machine_code": r.machine_code, "metric_name": r.metric_name,
                                         "ds": ds, "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi}))
            if out:
                yield pd.concat(out, ignore_index=True)

    ready = models.filter(F.col("status") == "ready").select("machine_code", "metric_name", "last_ds", "model")
    return ready.mapInPandas(run, FORECAST_SCHEMA)


def model_status(series: DataFrame, models: DataFrame, min_points: int = 30) -> DataFrame:
    m = models.select("machine_code", "metric_name", F.col("status").alias("__st"), "trained_at")
    j = series.join(m, ["machine_code", "metric_name"], "left")
    status = (F.when(F.col("__st") == "ready", "ready").when(F.col("__st").isNull(), "not_trained")
              .otherwise("error"))
    return j.select("machine_code", "metric_name", status.alias("status"),
                    F.when(F.col("__st") == "ready", F.col("trained_at")).alias("trained_at"),
                    F.when(F.col("__st").isNotNull() & (F.col("__st") != "ready"),
                           F.lit(f"fewer than {min_points} points")).alias("message"))


def with_limits(history: DataFrame, forecasts: DataFrame, dim_metric: DataFrame) -> DataFrame:
    h = history.select("machine_code", "metric_name", F.lit("history").alias("kind"), "ds",
                       F.col("y").alias("value"), F.lit(None).cast("double").alias("lower"),
                       F.lit(None).cast("double").alias("upper"))
    f = forecasts.select("machine_code", "metric_name", F.lit("forecast").alias("kind"), "ds",
                         F.col("yhat").alias("value"), F.col("yhat_lower").alias("lower"),
                         F.col("yhat_upper").alias("upper"))
    t = dim_metric.select("metric_name", "critical_threshold")
    j = h.unionByName(f).join(t, "metric_name", "left")
    return j.select("machine_code", "metric_name", "kind", "ds", "value", "lower", "upper", "critical_threshold",
                    F.coalesce(F.col("value") > F.col("critical_threshold").cast("double"), F.lit(False))
                    .alias("exceeds"))
