"""Business-key to surrogate-key lookups against dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnknownKeyError(ValueError):
    """A fact row references a business key the dimension lacks."""


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a join side that grows with the plant's history, such as batches or inspections.

    Parquet packs keys so well that the planner takes millions of them for a
    small table and sends them through the driver to every executor. A marked
    side is shuffled instead, whatever its size.
    """
    return df.hint("merge")


def missing_keys(df: DataFrame, dim: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Distinct non-NULL keys of ``df`` that ``dim`` does not hold."""
    keys = dim.select(F.col(right_on).alias(left_on))
    return df.select(left_on).filter(F.col(left_on).isNotNull()).join(keys, left_on, "left_anti").distinct()


def require_keys(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, what: str) -> None:
    """Raise before anything is written when a key has no dimension row."""
    bad = [r[0] for r in missing_keys(df, dim, left_on, right_on).collect()]
    if bad:
        raise UnknownKeyError(f"unknown {what}: {bad}")


def lookup(df: DataFrame, dim: DataFrame, left_on: str, right_on: str,
           take: dict[str, str], how: str = "inner") -> DataFrame:
    """Attach dimension columns by business key.

    ``take`` maps a dimension column to its output name; an output name
    that already exists in ``df`` replaces that column. ``how='inner'``
    drops rows without a match (the silent lookups); callers that must fail
    on a miss call :func:`require_keys` first. The dimension side is small
    master data, so the planner broadcasts it by its size estimate and
    falls back to a shuffle join if it ever grows past the threshold.
    """
    tmp = {v: f"__lk_{v}" for v in take.values()}
    d = dim.select(F.col(right_on).alias("__lk_key"), *[F.col(k).alias(tmp[v]) for k, v in take.items()])
    joined = df.join(d, F.col(left_on) == F.col("__lk_key"), how)
    keep = [c for c in df.columns if c not in tmp]
    return joined.select(*keep, *[F.col(t).alias(v) for v, t in tmp.items()])
