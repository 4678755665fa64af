"""Dashboard query jobs: read the sources under ``source_dir``, derive the
star schema lazily and return the query's DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plantline.plans import analytics as A
from plantline.plans import features as X
from plantline.plans import losses
from plantline.plans.dimensions import METRIC_NAMES
from plantline.plans.star import SENSOR_LOAD_END, SENSOR_LOAD_START, LoadedStar, Star
from plantline.sources.tables import Sources

# Reporting date the forecast pages use unless told otherwise: the last
# full day of the current telemetry season.
DEFAULT_AS_OF = "2026-04-26"


def star(spark: SparkSession, source_dir: str, warehouse=None, start=SENSOR_LOAD_START, end=SENSOR_LOAD_END):
    """Facts derived from the sources, or read from a loaded warehouse.

    ``start`` and ``end`` bound the telemetry read from the sources; a
    warehouse gives all that was loaded into it.
    """
    if warehouse is None:
        return Star(spark, source_dir, start, end)
    from plantline.sources.warehouse import Warehouse
    return LoadedStar(Warehouse(spark, warehouse) if isinstance(warehouse, str) else warehouse)


def oee_daily(spark: SparkSession, source_dir: str, period=None, as_of=None, warehouse=None) -> DataFrame:
    s = star(spark, source_dir, warehouse)
    return A.oee_daily(s.fact_production, s.fact_quality, s.fact_downtime, period, as_of)


def oee_summary(spark: SparkSession, source_dir: str, period=None, as_of=None, warehouse=None) -> DataFrame:
    return A.oee_summary(oee_daily(spark, source_dir, period, as_of, warehouse))


def oee_trend(spark: SparkSession, source_dir: str, period=None, as_of=None, warehouse=None) -> DataFrame:
    return A.oee_trend(oee_daily(spark, source_dir, period, as_of, warehouse))


def filter_oee_daily(spark: SparkSession, source_dir: str, period=None, as_of=None,
                     line=None, shift=None, model=None, warehouse=None) -> DataFrame:
    return A.filter_oee_daily(oee_daily(spark, source_dir, period, as_of, warehouse), line, shift, model)


def defect_pareto(spark: SparkSession, source_dir: str, period=None, as_of=None, warehouse=None) -> DataFrame:
    s = star(spark, source_dir, warehouse)
    return A.defect_pareto(s.fact_defect, s.dim_defect_type, period, as_of)


def top_defects(spark: SparkSession, source_dir: str, period=None, as_of=None, k: int = 10,
                warehouse=None) -> DataFrame:
    return A.top_defects(defect_pareto(spark, source_dir, period, as_of, warehouse), k)


def schedule_adherence(spark: SparkSession, source_dir: str, period=None, as_of=None,
                       warehouse=None) -> DataFrame:
    s = star(spark, source_dir, warehouse)
    return A.schedule_adherence(s.fact_production, s.dim_model, s.dim_line, s.dim_shift, period, as_of)


def filter_adherence(spark: SparkSession, source_dir: str, period=None, as_of=None,
                     status=None, line=None, shift=None, model=None, warehouse=None) -> DataFrame:
    rows = schedule_adherence(spark, source_dir, period, as_of, warehouse)
    return A.filter_adherence(rows, status, line, shift, model)


def adherence_summary(spark: SparkSession, source_dir: str, **selectors) -> DataFrame:
    return A.adherence_summary(filter_adherence(spark, source_dir, **selectors))


def slippage_histogram(spark: SparkSession, source_dir: str, bins: int = 20, **selectors) -> DataFrame:
    return A.slippage_histogram(filter_adherence(spark, source_dir, **selectors), bins)


def slippage_trend(spark: SparkSession, source_dir: str, **selectors) -> DataFrame:
    return A.slippage_trend(filter_adherence(spark, source_dir, **selectors))


def worst_batches(spark: SparkSession, source_dir: str, k: int = 50, **selectors) -> DataFrame:
    return A.worst_batches(filter_adherence(spark, source_dir, **selectors), k)


def batch_timeline(spark: SparkSession, source_dir: str, order_id=None, warehouse=None) -> DataFrame:
    return A.batch_timeline(star(spark, source_dir, warehouse).fact_production, order_id)


def timeline_segments(spark: SparkSession, source_dir: str, order_id=None, warehouse=None) -> DataFrame:
    return A.timeline_segments(batch_timeline(spark, source_dir, order_id, warehouse))


def _days(last, n: int = 1) -> tuple[dt.date, dt.date]:
    """The range of the ``n`` dates ending with ``last``, as ``[start, end)``."""
    end = dt.date.fromisoformat(str(last)[:10]) + dt.timedelta(days=1)
    return end - dt.timedelta(days=n), end


def sensor_by_machine(spark: SparkSession, source_dir: str, date=None, metric=None, warehouse=None,
                      start=SENSOR_LOAD_START, end=SENSOR_LOAD_END) -> DataFrame:
    if date is not None:
        start, end = _days(date)
    return A.sensor_by_machine(star(spark, source_dir, warehouse, start, end).fact_sensor_named(), date, metric)


def sensor_history(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30,
                   machine_code=None, metric_name=None, warehouse=None) -> DataFrame:
    s = star(spark, source_dir, warehouse, *_days(as_of, lookback_days))
    return A.sensor_history(s.fact_sensor_named(), as_of, lookback_days,
                            machine_code, metric_name)


def metrics_for_machine(spark: SparkSession, source_dir: str, machine_code=None) -> DataFrame:
    s = Star(spark, source_dir)
    machines = Sources(spark, source_dir).machine
    if machine_code is not None:
        machines = machines.filter(machines.machine_code == machine_code)
    return A.metrics_for_machine(machines, s.dim_metric)


def filter_values(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    s = star(spark, source_dir, warehouse)
    return A.filter_values(s.fact_production, s.dim_machine)


def batch_features(spark: SparkSession, source_dir: str, warehouse=None, start=SENSOR_LOAD_START,
                   end=SENSOR_LOAD_END) -> DataFrame:
    s = star(spark, source_dir, warehouse, start, end)
    return X.batch_features(s.fact_production, s.fact_quality, s.fact_sensor_named())


def defect_rate_by_model(spark: SparkSession, source_dir: str, warehouse=None, start=SENSOR_LOAD_START,
                         end=SENSOR_LOAD_END) -> DataFrame:
    return X.defect_rate_by_model(batch_features(spark, source_dir, warehouse, start, end))


def batch_sensor_overlap(spark: SparkSession, source_dir: str, warehouse=None, start=SENSOR_LOAD_START,
                         end=SENSOR_LOAD_END) -> DataFrame:
    s = star(spark, source_dir, warehouse, start, end)
    return X.batch_sensor_overlap(s.fact_production, s.fact_sensor_named(), METRIC_NAMES)


def sensor_threshold_breaches(spark: SparkSession, source_dir: str, warehouse=None, start=SENSOR_LOAD_START,
                              end=SENSOR_LOAD_END) -> DataFrame:
    s = star(spark, source_dir, warehouse, start, end)
    return X.sensor_threshold_breaches(s.fact_sensor_named(), s.dim_metric)


def sample_completeness(spark: SparkSession, source_dir: str, expected: int = 900, warehouse=None,
                        start=SENSOR_LOAD_START, end=SENSOR_LOAD_END) -> DataFrame:
    return X.sample_completeness(star(spark, source_dir, warehouse, start, end).fact_sensor_named(), expected)


def downtime_pareto(spark: SparkSession, source_dir: str, period=None, as_of=None, warehouse=None) -> DataFrame:
    s = star(spark, source_dir, warehouse)
    return A.downtime_pareto(s.fact_downtime, s.dim_machine, s.dim_line, period, as_of)


def sensor_daily_profile(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30,
                         machine_code=None, metric_name=None, warehouse=None) -> DataFrame:
    return A.sensor_daily_profile(
        sensor_history(spark, source_dir, as_of, lookback_days, machine_code, metric_name, warehouse))


def explain_slippage(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Why batches run late: paused, held or slow, with the main reason."""
    return losses.explain_slippage(star(spark, source_dir, warehouse).fact_production, Sources(spark, source_dir).batch_status_event)


def find_unlogged_stops(spark: SparkSession, source_dir: str, start=SENSOR_LOAD_START, end=SENSOR_LOAD_END) -> DataFrame:
    """Machine stops that telemetry shows, with the part that the downtime log misses."""
    src = Sources(spark, source_dir)
    return losses.find_unlogged_stops(src.sensor_points, src.machine, src.downtime_event, start, end)
