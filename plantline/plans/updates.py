"""Typed reading of delivered batch versions, and the batch table they lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.sources.schemas import SOURCE_SCHEMAS

BATCH_COLUMNS = SOURCE_SCHEMAS["production_batch"].names
NUMBER = "^[0-9]+$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?$"


def read_versions(updates: DataFrame) -> DataFrame:
    """Delivered versions with typed columns and ``reason``, which is NULL for readable rows.

    Quantities hold digits only; times are ISO text to the second, with an
    optional fraction and an ignored Z. Blanks around a value don't matter,
    and blank text is NULL. A row is unreadable if a text is anything else,
    names no real number or time, or if the planned quantity is missing.
    """
    texts = {"qty_planned": (NUMBER, "bigint"), "qty_out": (NUMBER, "bigint"),
             "start_time": (TIME, "timestamp_ntz"), "end_time": (TIME, "timestamp_ntz")}
    trimmed = {c: F.expr(f"nullif(regexp_replace({c}, '^\\\\s+|\\\\s+$', ''), '')") for c in texts}
    rows = updates.withColumns({f"{c}_text": t for c, t in trimmed.items()})
    typed = {c: F.when(F.col(f"{c}_text").rlike(form), F.expr(f"try_cast(rtrim('Z', {c}_text) AS {kind})")) for c, (form, kind) in texts.items()}
    rows = rows.withColumns(typed)
    faults = [F.when(F.col(f"{c}_text").isNotNull() & F.col(c).isNull(), F.concat(F.lit(f"{c} is unreadable: "), F.col(f"{c}_text"))) for c in texts]
    missing = F.when(F.col("qty_planned_text").isNull(), "qty_planned is missing")
    reason = F.nullif(F.concat_ws("; ", missing, *faults), F.lit(""))
    return rows.select("update_id", "file_no", *BATCH_COLUMNS, reason.alias("reason"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The readable version of each batch with the highest ``update_id``."""
    whole = F.struct("update_id", *[c for c in BATCH_COLUMNS if c != "batch_id"])
    latest = versions.filter(F.col("reason").isNull()).groupBy("batch_id").agg(F.max_by(whole, "update_id").alias("v"))
    return latest.select("batch_id", "v.*").select(*BATCH_COLUMNS, "update_id")


def newer_versions(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Versions that the current batch table doesn't supersede, with ``old_order_id``, the order that held the batch.

    A version that is already in the table is among them: a run that
    stopped may have left its facts undone.
    """
    held = current.select("batch_id", F.col("order_id").alias("old_order_id"), F.col("update_id").alias("held_id"))
    return latest.join(held, "batch_id", "left").filter("held_id IS NULL OR update_id >= held_id").drop("held_id")
