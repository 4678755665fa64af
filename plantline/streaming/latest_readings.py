"""Live last-value table per machine and metric.

Each micro-batch lands the readings that are new, compared with those
landed before for the same dates, and adds them to the row of their series:
the last value is a max over (ts, value), so a late reading never replaces
a newer one, and only new readings raise the count. The work of a
micro-batch therefore follows its own dates, not the history. A row also
keeps its count from before the latest micro-batch, so that a replayed one
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.sensors import latest_readings, line_points
from plantline.sources.warehouse import Warehouse, with_part
from plantline.streaming.common import dealt_by_time, read_stream, run_available

SERIES = ["machine_code", "metric_name"]
LANDING = "landing_readings"
STATE = "latest_readings"


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    new = line_points(batch).select("measurement", *SERIES, "ts", "value", F.to_date("ts").alias("land_date")).dropDuplicates()
    if wh.exists(LANDING):
        dates = [r[0] for r in new.select("land_date").distinct().collect()]
        landed = wh.read(LANDING).filter(F.col("land_date").isin(dates) & (F.col("batch_id") < batch_id))
        new = new.join(landed, [*SERIES, "ts", "value", "land_date"], "left_anti")
    new = wh.materialize(new, LANDING)
    (dealt_by_time(new.withColumn("batch_id", F.lit(batch_id)), "land_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("land_date", "batch_id").parquet(wh.path(LANDING)))
    rows = latest_readings(new).withColumn("n_before", F.lit(0).cast("bigint"))
    if wh.exists(STATE):
        before = F.when(F.col("old.batch_id") == batch_id, F.col("old.n_before")).otherwise(F.col("old.n_readings"))
        last = F.greatest(F.struct("new.last_ts", "new.last_value"), F.struct("old.last_ts", "old.last_value"))
        rows = (rows.alias("new").join(wh.read(STATE).alias("old"), SERIES, "left")
                .select(*SERIES, last.alias("last"), F.col("new.n_readings"), F.coalesce(before, F.lit(0)).alias("n_before"))
                .select(*SERIES, "last.last_ts", "last.last_value", (F.col("n_readings") + F.col("n_before")).alias("n_readings"), "n_before"))
    wh.replace_by_key(STATE, with_part(rows.withColumn("batch_id", F.lit(batch_id)), *SERIES), SERIES, partition_by="part",
                      place=lambda k: with_part(k, *SERIES))


def run(spark: SparkSession, source_dir: str, wh: Warehouse, max_files: int | None = None) -> DataFrame:
    stream = read_stream(spark, source_dir, "sensor_points", max_files)
    builder = stream.writeStream.foreachBatch(lambda df, bid: process_batch(wh, df, bid))
    run_available(builder, wh.path("_checkpoints/stream_latest_readings"))
    return wh.read(STATE).drop("part", "batch_id", "n_before")
