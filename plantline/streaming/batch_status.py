"""Batch status kept current from the arriving event log.

The state table holds, per batch, the fold's mergeable partials (highest
event id and its status, lowest-id STARTED event, highest-id finishing
event). Each micro-batch folds its own events, merges them with the state
rows of the batches it touches and replaces those rows. Merging is a
max/min by event id, so replays, duplicates and out-of-order arrival all
converge to the fold of the whole log; open batches never expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.operators.fold import apply_partials, event_partials, merge_partials
from plantline.sources.warehouse import Warehouse, with_part
from plantline.streaming.common import read_stream, run_available

STATE = "batch_status_state"


def process_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    fresh = event_partials(batch)
    if wh.exists(STATE):
        old = wh.read(STATE).drop("part").join(fresh.select("batch_id"), "batch_id", "left_semi")
        fresh = merge_partials(old, fresh)
    wh.replace_by_key(STATE, with_part(fresh, "batch_id"), ["batch_id"], partition_by="part",
                      place=lambda k: with_part(k, "batch_id"))


def run(spark: SparkSession, source_dir: str, wh: Warehouse, batches: DataFrame,
        max_files: int | None = None) -> DataFrame:
    stream = read_stream(spark, source_dir, "batch_status_event", max_files)
    builder = stream.writeStream.foreachBatch(lambda df, bid: process_batch(wh, df, bid))
    run_available(builder, wh.path("_checkpoints/stream_batch_status"))
    if not wh.exists(STATE):
        return batches
    return apply_partials(batches, wh.read(STATE).drop("part"))
