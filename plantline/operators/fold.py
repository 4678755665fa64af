"""Folding the append-only batch status event log into batch state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.operators.lookup import shuffled

STARTED = "STARTED"
# Statuses that close a batch; ABORTED closes it just as COMPLETED does.
FINISHED_STATUSES = ("COMPLETED", "ABORTED")

BATCH_COLUMNS = (
    "batch_id", "order_id", "line_id", "status_code", "qty_planned", "qty_out",
    "start_time", "end_time",
)


def event_partials(events: DataFrame, finished=FINISHED_STATUSES, started: str = STARTED) -> DataFrame:
    """Per batch: the fold's partial state, mergeable with other partials.

    Columns: batch_id, last_id/last_status (highest event id and its
    status), start_id/start_ts (lowest-id STARTED event), end_id/end_ts
    (highest-id finishing event). Events are ordered by ``event_id``, the
    insertion order, never by ``event_ts``. Exported copies of an event
    carry the same id and so cannot change any of these extremes, which
    makes a de-duplication shuffle unnecessary.
    """
    is_start = F.col("status_code") == started
    is_end = F.col("status_code").isin(*finished)
    start_id = F.when(is_start, F.col("event_id"))
    end_id = F.when(is_end, F.col("event_id"))
    return events.groupBy("batch_id").agg(
        F.max("event_id").alias("last_id"),
        F.max_by("status_code", "event_id").alias("last_status"),
        F.min(start_id).alias("start_id"),
        F.min_by("event_ts", start_id).alias("start_ts"),
        F.max(end_id).alias("end_id"),
        F.max_by("event_ts", end_id).alias("end_ts"),
    )


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial states per batch (either side may lack a batch)."""
    both = a.unionByName(b)
    return both.groupBy("batch_id").agg(
        F.max("last_id").alias("last_id"),
        F.max_by("last_status", "last_id").alias("last_status"),
        F.min("start_id").alias("start_id"),
        F.min_by("start_ts", "start_id").alias("start_ts"),
        F.max("end_id").alias("end_id"),
        F.max_by("end_ts", "end_id").alias("end_ts"),
    )


def apply_partials(batches: DataFrame, partials: DataFrame) -> DataFrame:
    """Batch rows with the folded status, start and end applied.

    Status is the last event's. A stored start time wins over the first
    STARTED event. The last finishing event sets the end time, and a later
    non-finishing event never clears it. Batches without events are
    returned unchanged; events of unknown batches are ignored.
    """
    p = partials.select("batch_id", "last_status", "start_ts", "end_ts")
    return batches.join(shuffled(p), "batch_id", "left").select(
        "batch_id", "order_id", "line_id",
        F.coalesce("last_status", "status_code").alias("status_code"),
        "qty_planned", "qty_out",
        F.coalesce("start_time", "start_ts").alias("start_time"),
        F.coalesce("end_ts", "end_time").alias("end_time"),
    )


def fold_batch_status(batches: DataFrame, events: DataFrame,
                      finished=FINISHED_STATUSES, started: str = STARTED) -> DataFrame:
    """Current status, start and end of every batch from its event log.

    One aggregation shuffle on ``batch_id`` for the events, and the batch
    table is shuffled once to meet it.
    """
    return apply_partials(batches.select(*BATCH_COLUMNS), event_partials(events, finished, started))
