"""Upserts, insert-only merges, key assignment and replace-by-key on DataFrames.

All are pure: they take the current table and the incoming rows and return
the new table, which the caller writes. Dimension merges work on master
data, whose size is fixed by the plant, not by production volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_keys(new_rows: DataFrame, start_after: int, key: str, order_by: list[str]) -> DataFrame:
    """Number ``new_rows`` from ``start_after + 1`` in ``order_by`` order."""
    w = Window.orderBy(*order_by)
    return new_rows.withColumn(key, (F.lit(start_after) + F.row_number().over(w)).cast("bigint"))


def max_key(df: DataFrame, key: str) -> int:
    row = df.agg(F.max(key)).first()
    return int(row[0]) if row and row[0] is not None else 0


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``target`` with the rows of ``rows`` whose key it lacks; existing rows stay as they are.

    Columns that ``rows`` doesn't have become NULL. ``rows`` holds each new
    key once.
    """
    new = rows.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*[c for c in target.columns if c in rows.columns]), allowMissingColumns=True)


def merge_dimension(
    target: DataFrame | None,
    source: DataFrame,
    surrogate_key: str,
    source_key: str,
    update_cols: list[str],
    insert_only_cols: list[str],
    columns: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert keeping surrogate keys and never deleting.

    ``source`` holds ``source_key`` and every value column. Matched rows
    take ``update_cols`` from the source (NULLs included: the choice is made
    on the match flag, not with ``coalesce``) and keep ``insert_only_cols``
    and the surrogate key. Unmatched source rows get new keys above the
    current maximum in ``source_key`` order. Target rows missing from the
    source stay as they are.

    Returns ``(merged, stats)`` where stats has one row: inserted, updated.
    A ``target`` of None is an empty dimension: every source row is new.
    """
    if target is None:
        fresh = assign_keys(source, 0, surrogate_key, [source_key]).select(*columns)
        stats = source.agg(F.count(F.lit(1)).cast("bigint").alias("inserted"),
                           F.lit(0).cast("bigint").alias("updated"))
        return fresh, stats
    t = target.select(*columns).withColumn("__in_t", F.lit(True)).alias("t")
    s = source.withColumn("__in_s", F.lit(True)).alias("s")
    j = t.join(s, F.col(f"t.{source_key}") == F.col(f"s.{source_key}"), "full_outer")
    in_t = F.col("t.__in_t").isNotNull()
    in_s = F.col("s.__in_s").isNotNull()
    out = []
    for c in columns:
        if c == surrogate_key:
            out.append(F.col(f"t.{c}").alias(c))
        elif c == source_key:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in insert_only_cols:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    flagged = j.select(*out, in_t.alias("__matched_t"), in_s.alias("__matched_s"))
    existing = flagged.filter("__matched_t")
    inserted = flagged.filter(~F.col("__matched_t"))
    start = max_key(target, surrogate_key)
    inserted = assign_keys(inserted.drop(surrogate_key), start, surrogate_key, [source_key])
    merged = existing.select(*columns).unionByName(inserted.select(*columns))
    stats = flagged.agg(
        F.count_if(~F.col("__matched_t")).cast("bigint").alias("inserted"),
        F.count_if(F.col("__matched_t") & F.col("__matched_s")).cast("bigint").alias("updated"),
    )
    return merged, stats
