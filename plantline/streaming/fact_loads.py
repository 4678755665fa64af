"""Incremental, replay-safe fact loading from arriving operational rows.

One stream per operational table; each micro-batch reloads only the facts
its rows touch: every closed batch of a touched order (an order's plan
split depends on all its batches), the inspections of batches that have
just become loadable, the defect groups of touched inspections and the
closed downtime events. All writes replace by business key, so replaying a
micro-batch or restarting from a checkpoint changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.lookup import shuffled
from plantline.sources.tables import Sources
from plantline.sources.warehouse import Warehouse
from plantline.streaming.common import read_stream, run_available


def _reload_orders(spark, src: Sources, wh: Warehouse, order_ids: DataFrame) -> None:
    from plantline.jobs import warehouse as W
    if order_ids.limit(1).count() == 0:
        return
    prod = W.load_production(spark, src, wh, order_ids)
    reloaded = prod.join(shuffled(order_ids.select(F.col("order_id").alias("order_src_id")).distinct()),
                         "order_src_id", "left_semi")
    empty_qc = src.qc_record.limit(0)
    quality = W.load_quality(spark, src, wh, empty_qc, reloaded)
    _reload_defects(spark, src, wh, quality.join(
        shuffled(src.qc_record.join(shuffled(reloaded.select(F.col("batch_src_id").alias("batch_id"))), "batch_id", "left_semi")
                 .select(F.col("qc_id").alias("qc_src_id"))), "qc_src_id", "left_semi"))


def _reload_defects(spark, src: Sources, wh: Warehouse, loaded_quality: DataFrame) -> None:
    from plantline.jobs import warehouse as W
    W.load_defects(spark, src, wh, loaded_quality)


def on_batches(spark, src, wh, batch: DataFrame, batch_id: int) -> None:
    _reload_orders(spark, src, wh, batch.select("order_id").distinct())


def on_events(spark, src, wh, batch: DataFrame, batch_id: int) -> None:
    orders = src.production_batch.join(shuffled(batch.select("batch_id").distinct()), "batch_id", "left_semi")
    _reload_orders(spark, src, wh, orders.select("order_id").distinct())


def on_inspections(spark, src, wh, batch: DataFrame, batch_id: int) -> None:
    from plantline.jobs import warehouse as W
    if batch.limit(1).count() == 0:
        return
    empty = spark.createDataFrame([], "batch_src_id bigint")
    quality = W.load_quality(spark, src, wh, batch.select(*src.qc_record.columns), empty)
    touched = batch.select(F.col("qc_id").alias("qc_src_id")).distinct()
    _reload_defects(spark, src, wh, quality.join(shuffled(touched), "qc_src_id", "left_semi"))


def on_defects(spark, src, wh, batch: DataFrame, batch_id: int) -> None:
    if batch.limit(1).count() == 0 or not wh.exists("fact_quality"):
        return
    touched = batch.select(F.col("qc_id").alias("qc_src_id")).distinct()
    _reload_defects(spark, src, wh, wh.read("fact_quality").join(shuffled(touched), "qc_src_id", "left_semi"))


def on_downtime(spark, src, wh, batch: DataFrame, batch_id: int) -> None:
    from plantline.jobs import warehouse as W
    closed = batch.filter(F.col("end_ts").isNotNull()).select("event_id")
    if closed.limit(1).count() == 0:
        return
    W.load_downtime(spark, src, wh, closed)


HANDLERS = [
    ("production_batch", on_batches),
    ("batch_status_event", on_events),
    ("qc_record", on_inspections),
    ("qc_defect", on_defects),
    ("downtime_event", on_downtime),
]


def run(spark: SparkSession, source_dir: str, wh: Warehouse, max_files: int | None = None) -> DataFrame:
    src = Sources(spark, source_dir)
    for table, handler in HANDLERS:
        stream = read_stream(spark, source_dir, table, max_files)
        builder = stream.writeStream.foreachBatch(
            lambda df, bid, h=handler: h(spark, src, wh, df, bid))
        run_available(builder, wh.path(f"_checkpoints/stream_fact_loads_{table}"))
    rows = [(n, wh.read(n).count() if wh.exists(n) else 0)
            for n in ("fact_production", "fact_quality", "fact_defect", "fact_downtime")]
    return spark.createDataFrame(rows, "fact_name string, row_count bigint")
