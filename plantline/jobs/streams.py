"""Streaming jobs: run each stream over everything available, then return
its result table. Passing the same warehouse again resumes from the
stream's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.jobs.warehouse import LOAD_START, _wh, sync_dim_machine_into
from plantline.plans.dimensions import seed_dim_metric
from plantline.sources.tables import Sources
from plantline.streaming import batch_status, fact_loads, latest_readings, sensor_alarms, sensor_windows


def stream_sensor_windows(spark: SparkSession, source_dir: str, lateness: str = "1 hour",
                          warehouse=None, max_files: int | None = None) -> DataFrame:
    wh = _wh(spark, warehouse)
    src = Sources(spark, source_dir)
    dim_machine = wh.read("dim_machine") if wh.exists("dim_machine") else sync_dim_machine_into(spark, src, wh)[0]
    facts = sensor_windows.run(spark, source_dir, wh, dim_machine, lateness, max_files)
    m = dim_machine.select("machine_id", "machine_code")
    k = seed_dim_metric(spark).select("metric_id", "metric_name")
    return facts.join(m, "machine_id").join(k, "metric_id").select(
        "machine_code", "metric_name", "window_start", "window_end", "avg_value", "min_value", "max_value",
        "sample_count")


def stream_batch_status(spark: SparkSession, source_dir: str, warehouse=None, max_files: int | None = None) -> DataFrame:
    wh = _wh(spark, warehouse)
    return batch_status.run(spark, source_dir, wh, Sources(spark, source_dir).production_batch, max_files)


def stream_latest_readings(spark: SparkSession, source_dir: str, warehouse=None, max_files: int | None = None) -> DataFrame:
    return latest_readings.run(spark, source_dir, _wh(spark, warehouse), max_files)


def stream_fact_loads(spark: SparkSession, source_dir: str, warehouse=None, max_files: int | None = None) -> DataFrame:
    return fact_loads.run(spark, source_dir, _wh(spark, warehouse), max_files)


def stream_sensor_alarms(spark: SparkSession, source_dir: str, start=LOAD_START, warehouse=None, max_files: int | None = None) -> DataFrame:
    """When each metric rose above its critical threshold, when it came back, and how high it went."""
    wh = _wh(spark, warehouse)
    dim_machine = wh.read("dim_machine") if wh.exists("dim_machine") else sync_dim_machine_into(spark, Sources(spark, source_dir), wh)[0]
    dim_metric = wh.read("dim_metric") if wh.exists("dim_metric") else seed_dim_metric(spark)
    return sensor_alarms.run(spark, source_dir, wh, dim_machine, dim_metric, start, max_files)
