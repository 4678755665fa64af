"""Runs of consecutive readings of a series that meet a condition.

A series is cut into days first, so a busy one spreads over as many tasks
as it has days. Only the first and last stretch of a day can go on in
another day; those few are put together in a second step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_stretches(readings: DataFrame, series: list[str]) -> DataFrame:
    """Longest stretches of equal ``met`` within each day of each series.

    ``readings`` has the series columns, ts, value and the boolean met.
    Readings that share a ts count as one, with the largest value, which
    meets the condition if any of them does. ``before`` and ``after`` are the
    times of the neighbouring readings, NULL where they lie in another day.
    """
    day = [*series, "day"]
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = (readings.select(*series, F.to_date("ts").alias("day"), "ts", "value", "met").repartition(tasks, *day)
               .groupBy(*day, "ts").agg(F.max("value").alias("value"), F.max("met").alias("met")))
    in_order = Window.partitionBy(*day).orderBy("ts")
    turns = moments.select("*", F.lag("ts").over(in_order).alias("before"), F.lead("ts").over(in_order).alias("after"),
                           F.coalesce(F.lag("met").over(in_order) != F.col("met"), F.lit(True)).cast("int").alias("turn"))
    return (turns.withColumn("stretch", F.sum("turn").over(in_order)).groupBy(*day, "stretch", "met").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("value").alias("peak_value"), F.count("*").alias("n_readings"),
        F.min_by("before", "ts").alias("before"), F.max_by("after", "ts").alias("after")))


def join_stretches(stretches: DataFrame, series: list[str]) -> DataFrame:
    """Runs that meet the condition, across days.

    Columns: the series, first_ts, last_ts, peak_value, n_readings, and the
    times of the readings before and after the run, NULL where there is none.
    """
    # A stretch inside a day is complete, and so alone in its group.
    at_edge = F.col("before").isNull() | F.col("after").isNull()
    alone = F.when(~at_edge, F.struct("day", "stretch"))
    in_order = Window.partitionBy(*series, "alone").orderBy("first_ts")
    goes_on = (F.lag("day").over(in_order) != F.col("day")) & (F.lag("met").over(in_order) == F.col("met"))
    linked = stretches.withColumn("alone", alone).select(
        *series, "alone", "met", "first_ts", "last_ts", "peak_value", "n_readings",
        F.coalesce("before", F.lag("last_ts").over(in_order)).alias("before"),
        F.coalesce("after", F.lead("first_ts").over(in_order)).alias("after"),
        (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("begins"))
    runs = linked.withColumn("run", F.sum("begins").over(in_order)).filter("met").groupBy(*series, "alone", "run").agg(
        F.min_by("before", "first_ts").alias("before"), F.max_by("after", "first_ts").alias("after"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max("peak_value").alias("peak_value"), F.sum("n_readings").alias("n_readings"))
    return runs.select(*series, "first_ts", "last_ts", "peak_value", "n_readings", "before", "after")
