"""Forecast jobs: fit per-series models, forecast ahead, report status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.jobs.analytics import DEFAULT_AS_OF, sensor_history
from plantline.jobs.warehouse import _wh
from plantline.plans import forecast as FC
from plantline.plans.dimensions import seed_dim_metric


def _fit(spark, source_dir, wh, as_of, lookback_days, min_points):
    # The history feeds a fit, a status join and a union; materialise it once.
    history = wh.materialize(sensor_history(spark, source_dir, as_of, lookback_days), "sensor_history")
    models = wh.overwrite(FC.fit_forecasts(history, min_points), "forecast_model")
    return history, models


def fit_forecasts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30,
                  min_points: int = 30, warehouse=None) -> DataFrame:
    return _fit(spark, source_dir, _wh(spark, warehouse), as_of, lookback_days, min_points)[1]


def forecast_sensor(spark: SparkSession, source_dir: str, hours: int = 6, as_of=DEFAULT_AS_OF,
                    lookback_days: int = 30, min_points: int = 30, warehouse=None) -> DataFrame:
    wh = _wh(spark, warehouse)
    _, models = _fit(spark, source_dir, wh, as_of, lookback_days, min_points)
    return wh.overwrite(FC.forecast(models, hours), "forecast")


def forecast_model_status(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30,
                          min_points: int = 30, warehouse=None) -> DataFrame:
    wh = _wh(spark, warehouse)
    history, models = _fit(spark, source_dir, wh, as_of, lookback_days, min_points)
    series = history.select("machine_code", "metric_name").distinct()
    return FC.model_status(series, models, min_points)


def forecast_with_limits(spark: SparkSession, source_dir: str, hours: int = 6, as_of=DEFAULT_AS_OF,
                         lookback_days: int = 30, min_points: int = 30, warehouse=None) -> DataFrame:
    wh = _wh(spark, warehouse)
    history, models = _fit(spark, source_dir, wh, as_of, lookback_days, min_points)
    fc = wh.overwrite(FC.forecast(models, hours), "forecast")
    return FC.with_limits(history, fc, seed_dim_metric(spark))


def refresh_all_forecasts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30,
                          hours: int = 6, min_points: int = 30, warehouse=None) -> DataFrame:
    """Fit or refuse every series, forecast the ready ones, report per series.
    Rerunning replaces the model and forecast tables."""
    wh = _wh(spark, warehouse)
    _, models = _fit(spark, source_dir, wh, as_of, lookback_days, min_points)
    fc = wh.overwrite(FC.forecast(models, hours), "forecast")
    counts = fc.groupBy("machine_code", "metric_name").agg(F.count(F.lit(1)).alias("n_forecast_rows"))
    return models.join(counts, ["machine_code", "metric_name"], "left").select(
        "machine_code", "metric_name", "status", "n_points",
        F.coalesce(F.col("n_forecast_rows"), F.lit(0)).cast("bigint").alias("n_forecast_rows"))


def backtest_forecasts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30,
                       min_points: int = 30, warehouse=None) -> DataFrame:
    """How well each series' forecast does on the date ``as_of``, fitted to the dates before it only."""
    history = sensor_history(spark, source_dir, as_of, lookback_days, warehouse=warehouse)
    return FC.backtest(history, dt.datetime.fromisoformat(str(as_of)[:10]), min_points)
