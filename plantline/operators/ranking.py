"""Ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id: partition id above, row below


def row_positions(df: DataFrame, order_cols: list, out: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order without a single-task window.

    Rows are range-partitioned and sorted within partitions; each row's
    local index comes from ``monotonically_increasing_id`` and partition
    offsets from a per-partition count (one row per partition, so the
    collected table is bounded by the partition count, not the data).
    """
    from plantline.sources.warehouse import ensure_checkpoint_dir

    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ided = ranged.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ided = ided.withColumns({
        "__pid": F.shiftright("__mid", _LOCAL_BITS),
        "__loc": F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1),
    })
    counts = sorted((r[0], r[1]) for r in ided.groupBy("__pid").count().collect())
    offsets, acc = [], 0
    for pid, c in counts:
        offsets.append((pid, acc))
        acc += c
    off_df = spark.createDataFrame(offsets, "__pid long, __off long")
    return (ided.join(F.broadcast(off_df), "__pid")
            .withColumn(out, (F.col("__off") + F.col("__loc") + 1).cast("bigint"))
            .drop("__mid", "__pid", "__loc", "__off"))
