"""Delivered changes of batches: the current batch table and the facts they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.jobs.warehouse import _dims, _wh
from plantline.plans import facts as P
from plantline.plans import updates as U
from plantline.sources.tables import Sources
from plantline.sources.warehouse import Warehouse, with_part

CURRENT = "current_batch"
APPLIED = "applied_batch_files"
UNREADABLE = "rej_batch_update"
ORDERS_PER_BLOCK = 1_000_000


def _with_block(batches: DataFrame) -> DataFrame:
    """Batches are stored by blocks of orders, since changes mostly come for recent ones."""
    return batches.withColumn("block", F.expr(f"CAST(order_id div {ORDERS_PER_BLOCK} AS INT)"))


def _apply(src: Sources, wh: Warehouse, updates: DataFrame) -> None:
    """Bring the batch table and its facts up to date with some delivered files."""
    first = not wh.exists(CURRENT)
    versions = wh.materialize(U.read_versions(updates).dropDuplicates(["update_id"]), "batch_versions")
    unreadable = updates.join(versions.filter("reason IS NOT NULL").select("update_id", "reason"), "update_id").dropDuplicates(["update_id"])
    wh.replace_by_key(UNREADABLE, with_part(unreadable, "update_id"), ["update_id"], partition_by="part", place=lambda k: with_part(k, "update_id"))

    held = src.production_batch.withColumn("update_id", F.lit(None).cast("bigint")) if first else wh.read(CURRENT).drop("block")
    fresh = wh.materialize(U.newer_versions(U.latest_versions(versions), held), "newer_versions")
    new = fresh.drop("old_order_id")
    current = held.join(new.select("batch_id"), "batch_id", "left_anti").unionByName(new)
    orders = None if first else fresh.select(F.explode(F.array("order_id", "old_order_id")).alias("order_id")).filter("order_id IS NOT NULL").distinct()
    touched = current if first else current.join(orders, "order_id", "left_semi")
    rows = wh.materialize(P.batches_of_orders(current.drop("update_id"), src.batch_status_event, src.production_order, orders), "touched_batches")
    d = _dims(src.spark, src, wh)
    P.check_production_keys(rows, d["dim_line"], d["dim_battery_model"])
    facts, rejects = P.build_fact_production(rows, d["dim_line"], d["dim_battery_model"])
    # A batch that is open again has no fact, so the keys are those of all touched batches.
    keys = wh.materialize(touched.select(F.col("batch_id").alias("batch_src_id")), "touched_keys")

    if first:
        wh.overwrite(_with_block(current), CURRENT, "block")
    else:
        wh.replace_by_key(CURRENT, _with_block(new), ["batch_id"], partition_by="block")
    wh.replace_by_key("rej_fact_production", with_part(rejects, "batch_id"), ["batch_id"], keys.select(F.col("batch_src_id").alias("batch_id")),
                      partition_by="part", place=lambda k: with_part(k, "batch_id"))
    wh.replace_by_key("fact_production", facts.select(*P.PRODUCTION_COLUMNS), ["batch_src_id"], keys)


def apply_batch_updates(spark: SparkSession, source_dir: str, warehouse=None, files_per_step: int | None = None) -> DataFrame:
    """Apply every delivered file that hasn't been yet, and return the production facts.

    Files are taken in order, ``files_per_step`` at a time (all at once by
    default). A file is noted as applied after its facts are written. A run
    that stops before that applies it again, which changes nothing further.
    Of several versions of a batch the last made one counts, whichever file
    brings it. Rows that can't be read wait in ``rej_batch_update`` with the
    reason.
    """
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    files = src.batch_update.select("file_no").distinct()
    if wh.exists(APPLIED):
        files = files.join(wh.read(APPLIED), "file_no", "left_anti")
    pending = sorted(r.file_no for r in files.collect())  # one number for each delivery
    if not pending and not wh.exists(CURRENT):
        _apply(src, wh, src.batch_update)
    step = files_per_step or max(1, len(pending))
    for i in range(0, len(pending), step):
        some = pending[i:i + step]
        _apply(src, wh, src.batch_update.filter(F.col("file_no").isin(some)))
        wh.append(spark.createDataFrame([(n,) for n in some], "file_no bigint").coalesce(1), APPLIED)
    return wh.read("fact_production").select(*P.PRODUCTION_COLUMNS)
