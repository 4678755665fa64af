"""Alarm log kept current from arriving telemetry.

An alarm is a run of readings above the critical threshold of their
metric. Each micro-batch lands its readings and rebuilds the stretches of
the days that they touch; the alarms of a touched series are then put
together anew from its stretches, of which a day has few. So a late reading
lengthens, splits or joins alarms as if it had come in time, and replays
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.runs import daily_stretches, join_stretches
from plantline.operators.sensors import line_points
from plantline.sources.tables import read_window
from plantline.sources.warehouse import Warehouse, with_part
from plantline.streaming.common import dealt_by_time, read_stream, run_available

SERIES = ["machine_code", "metric_name"]
LANDING = "landing_alarm_readings"
STRETCHES = "alarm_stretches"
ALARMS = "sensor_alarms"


def readings_with_limit(points: DataFrame, dim_machine: DataFrame, dim_metric: DataFrame, start) -> DataFrame:
    """Readings of known machines and of metrics with a critical threshold, with ``met`` true above it.

    Both dimensions are sent to the readings: a few metrics share them all, so
    dealing readings by name would fill single tasks.
    """
    limits = dim_metric.filter("critical_threshold IS NOT NULL").select("metric_name", F.col("critical_threshold").cast("double").alias("most"))
    return (read_window(line_points(points), "ts", start).filter(~F.isnan("value"))
            .join(F.broadcast(dim_machine.select("machine_code")), "machine_code", "left_semi").join(F.broadcast(limits), "metric_name")
            .select(*SERIES, "ts", "value", (F.col("value") > F.col("most")).alias("met")))


def alarms_of(stretches: DataFrame) -> DataFrame:
    return join_stretches(stretches, SERIES).select(*SERIES, F.col("first_ts").alias("raised_at"), F.col("after").alias("cleared_at"), "peak_value", "n_readings")


def process_batch(wh: Warehouse, dim_machine: DataFrame, dim_metric: DataFrame, start, batch: DataFrame, batch_id: int) -> None:
    fresh = readings_with_limit(batch, dim_machine, dim_metric, start).withColumns({"day": F.to_date("ts"), "batch_id": F.lit(batch_id)})
    (dealt_by_time(fresh, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(wh.path(LANDING)))
    if not wh.exists(LANDING):
        return
    landed = wh.read(LANDING)
    touched = wh.materialize(landed.filter(F.col("batch_id") == batch_id).select(*SERIES, "day").distinct(), STRETCHES)
    days = [r[0] for r in touched.select("day").distinct().collect()]
    if not days:
        return
    again = landed.filter(F.col("day").isin(days)).join(touched, [*SERIES, "day"], "left_semi")
    wh.replace_by_key(STRETCHES, with_part(daily_stretches(again, SERIES), *SERIES), [*SERIES, "day"], partition_by="part",
                      place=lambda k: with_part(k, *SERIES))
    series = touched.select(*SERIES).distinct()
    alarms = alarms_of(wh.read(STRETCHES).join(series, SERIES, "left_semi"))
    wh.replace_by_key(ALARMS, with_part(alarms, *SERIES), SERIES, delete_keys=series, partition_by="part",
                      place=lambda k: with_part(k, *SERIES))


def run(spark: SparkSession, source_dir: str, wh: Warehouse, dim_machine: DataFrame, dim_metric: DataFrame, start,
        max_files: int | None = None) -> DataFrame:
    stream = read_stream(spark, source_dir, "sensor_points", max_files)
    builder = stream.writeStream.foreachBatch(lambda df, bid: process_batch(wh, dim_machine, dim_metric, start, df, bid))
    run_available(builder, wh.path("_checkpoints/stream_sensor_alarms"))
    if not wh.exists(ALARMS):
        return alarms_of(daily_stretches(readings_with_limit(spark.createDataFrame([], stream.schema), dim_machine, dim_metric, start), SERIES))
    return wh.read(ALARMS).drop("part")
