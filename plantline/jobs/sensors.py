"""Telemetry jobs: live last values, coverage, the wide rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.jobs.analytics import DEFAULT_AS_OF, star
from plantline.operators import sensors as O
from plantline.plans.dimensions import METRIC_NAMES
from plantline.sources.tables import Sources

# Defaults of the live views: start of the current season and the day
# after its last full telemetry day.
LIVE_SINCE = "2026-03-01 00:00:00"
COVERAGE_AS_OF = "2026-04-27 00:00:00"


def latest_readings(spark: SparkSession, source_dir: str, since=LIVE_SINCE) -> DataFrame:
    return O.latest_readings(Sources(spark, source_dir).sensor_points, since)


class NoTelemetry(ValueError):
    """No reading falls in the coverage range."""


def time_coverage(spark: SparkSession, source_dir: str, as_of=COVERAGE_AS_OF, days: int = 90) -> DataFrame:
    """Earliest and latest reading of the last ``days`` days; fails when none."""
    out = O.time_coverage(Sources(spark, source_dir).sensor_points, as_of, days)
    row = out.first()
    if not row or not row["n_readings"]:
        raise NoTelemetry(f"no telemetry between {as_of} minus {days} days and {as_of}")
    return spark.createDataFrame([tuple(row)], out.schema)


def sensor_rollup_wide(spark: SparkSession, source_dir: str, hours: int = 8) -> DataFrame:
    out = O.sensor_rollup_wide(Sources(spark, source_dir).sensor_points, METRIC_NAMES, hours)
    return out.select(
        "machine_code", "window_start", "window_end", "avg_temperature_c", "avg_machine_state_num",
        "avg_vibration_g", "avg_current_a", "avg_voltage_v", "total_cycles", "sample_count")


def sensor_gaps(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 30, min_gap_minutes: int = 15) -> DataFrame:
    """Silent stretches of every known sensor over a lookback."""
    s = star(spark, source_dir)
    return O.sensor_gaps(s.src.sensor_points, s.dim_machine, s.dim_metric, as_of, lookback_days, min_gap_minutes)
