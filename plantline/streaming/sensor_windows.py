"""Continuous 15-minute sensor windowing with late-reading correction.

Each micro-batch lands its readings (partitioned by reading date and
batch id, overwritten on replay, so a replayed batch changes nothing) and
recomputes exactly the windows its readings touch from everything landed,
replacing them in the sensor fact by key. Readings later than ``lateness``
behind the newest time seen are not applied in the micro-batch; their
windows are queued and recomputed by a backfill after the stream stops.
Either way a window is always recomputed from all its landed readings, so
the result does not depend on arrival order or on where the stream was
stopped and restarted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.sensors import LINE_MEASUREMENT, window_start_of
from plantline.plans import facts as P
from plantline.plans.dimensions import seed_dim_metric
from plantline.sources.warehouse import Warehouse, with_part
from plantline.streaming.common import read_stream, run_available

KEYS = ["machine_code", "metric_name", "window_start"]


def _windows_from_landing(wh: Warehouse, touched: DataFrame, dates: list) -> DataFrame:
    landed = wh.read("landing_sensor_points").filter(F.col("land_date").isin(dates))
    pts = landed.join(touched, KEYS, "left_semi").drop("land_date", "batch_id")
    from plantline.operators.sensors import sensor_windows
    w = sensor_windows(pts.withColumn("measurement", F.lit(LINE_MEASUREMENT)))
    return w.selectExpr(
        "machine_code", "metric_name", "window_start", "window_end",
        "CAST(avg_value AS DECIMAL(12,4)) AS avg_value", "CAST(min_value AS DECIMAL(12,4)) AS min_value",
        "CAST(max_value AS DECIMAL(12,4)) AS max_value", "sample_count")


def _apply(spark, wh: Warehouse, touched: DataFrame, dim_machine: DataFrame) -> None:
    dates = [r[0] for r in touched.select(F.to_date("window_start")).distinct().collect()]
    if not dates:
        return
    windows = _windows_from_landing(wh, touched, dates)
    dim_metric = wh.read("dim_metric") if wh.exists("dim_metric") else seed_dim_metric(spark)
    known, unknown = P.split_known_names(windows, dim_machine, dim_metric)
    if wh.exists("rej_stream_sensor") or unknown.limit(1).count():
        wh.replace_by_key("rej_stream_sensor", with_part(unknown, "machine_code", "metric_name"), KEYS,
                          partition_by="part", place=lambda k: with_part(k, "machine_code", "metric_name"))
    facts = P.build_fact_sensor(known, dim_machine, dim_metric).select(*P.SENSOR_COLUMNS)
    wh.replace_by_key("fact_sensor", facts, P.SENSOR_KEYS, place=P.date_of_window)


def process_batch(spark: SparkSession, wh: Warehouse, dim_machine: DataFrame, lateness: dt.timedelta,
                  batch: DataFrame, batch_id: int) -> None:
    pts = batch.filter((F.col("measurement") == LINE_MEASUREMENT) & F.col("machine_code").isNotNull()
                       & F.col("metric_name").isNotNull()).select(
        "ts", "machine_code", "metric_name", "value", window_start_of("ts", 15).alias("window_start"))
    (pts.withColumns({"land_date": F.to_date("window_start"), "batch_id": F.lit(batch_id)})
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("land_date", "batch_id").parquet(wh.path("landing_sensor_points")))
    seen = wh.read("stream_sensor_clock").first()[0] if wh.exists("stream_sensor_clock") else None
    newest = pts.agg(F.max("ts")).first()[0]
    clock = max([t for t in (seen, newest) if t is not None], default=None)
    if clock is None:
        return
    wh.overwrite(spark.createDataFrame([(clock,)], "max_ts timestamp_ntz"), "stream_sensor_clock")
    cutoff = F.lit(clock - lateness).cast("timestamp_ntz")
    on_time = pts.filter(F.col("ts") >= cutoff).select(*KEYS).distinct()
    late = pts.filter(F.col("ts") < cutoff).select(*KEYS).distinct()
    wh.append(late.withColumn("batch_id", F.lit(batch_id)), "stream_sensor_backfill")
    _apply(spark, wh, on_time, dim_machine)


def backfill(spark: SparkSession, wh: Warehouse, dim_machine: DataFrame) -> None:
    """Recompute the windows that late readings queued since the last backfill.

    The newest micro-batch covered is noted after the windows are written,
    so a backfill that stops in between starts over.
    """
    if not wh.exists("stream_sensor_backfill"):
        return
    done = wh.read("stream_sensor_backfilled").first()[0] if wh.exists("stream_sensor_backfilled") else -1
    queue = wh.read("stream_sensor_backfill").filter(F.col("batch_id") > done)
    newest = queue.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return
    _apply(spark, wh, queue.select(*KEYS).distinct(), dim_machine)
    wh.overwrite(spark.createDataFrame([(newest,)], "batch_id int"), "stream_sensor_backfilled")


def run(spark: SparkSession, source_dir: str, wh: Warehouse, dim_machine: DataFrame,
        lateness: str = "1 hour", max_files: int | None = None) -> DataFrame:
    hours, unit = lateness.split()
    delta = dt.timedelta(**{unit if unit.endswith("s") else unit + "s": float(hours)})
    stream = read_stream(spark, source_dir, "sensor_points", max_files)
    builder = stream.writeStream.foreachBatch(
        lambda df, bid: process_batch(spark, wh, dim_machine, delta, df, bid))
    run_available(builder, wh.path("_checkpoints/stream_sensor_windows"))
    backfill(spark, wh, dim_machine)
    return wh.read("fact_sensor")
