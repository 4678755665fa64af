"""Telemetry windowing and per-series summaries.

Points are long-form rows (ts, measurement, machine_code, metric_name,
value). Windows are aligned to the Unix epoch, so a reading belongs to the
same window whatever range a job loads. Identical exported rows count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.calendar import epoch_micros_sql, micros_between_sql, micros_to_ts_sql
from plantline.functions.numeric import floor_div_long_sql, floor_multiple_long_sql, round_half_away_sql
from plantline.sources.tables import ts_literal

LINE_MEASUREMENT = "line_telemetry"
WINDOW_MINUTES = 15
SLOTS_IN_BLOCK = 96


def line_points(points: DataFrame, measurement: str = LINE_MEASUREMENT, named: bool = True) -> DataFrame:
    """Readings of one measurement, optionally only those with both names."""
    p = points.filter(F.col("measurement") == measurement)
    if named:
        p = p.filter(F.col("machine_code").isNotNull() & F.col("metric_name").isNotNull())
    return p


def window_start_of(ts: str, minutes: int):
    """Start of the epoch-aligned window of ``minutes`` holding column ``ts``."""
    w = minutes * 60_000_000
    return F.expr(micros_to_ts_sql(floor_multiple_long_sql(epoch_micros_sql(ts), str(w))))


def sensor_windows(points: DataFrame, minutes: int = WINDOW_MINUTES,
                   measurement: str = LINE_MEASUREMENT) -> DataFrame:
    """Mean, min, max and count per machine, metric and tumbling window.

    One shuffle: rows are hash-partitioned on (machine, metric, window);
    de-duplication and the aggregate both run inside that partitioning,
    because a clustering on a subset of their keys satisfies them. A hot
    machine is spread over its many windows, and one window holds a
    bounded number of readings.
    """
    p = line_points(points, measurement).select(
        "machine_code", "metric_name", "ts", "value",
        window_start_of("ts", minutes).alias("window_start"),
    )
    keys = ["machine_code", "metric_name", "window_start"]
    p = p.repartition(*keys).dropDuplicates(keys + ["ts", "value"])
    return p.groupBy(*keys).agg(
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("sample_count"),
    ).select(
        "machine_code", "metric_name", "window_start",
        F.timestamp_add("MINUTE", F.lit(minutes), F.col("window_start")).alias("window_end"),
        "avg_value", "min_value", "max_value", "sample_count",
    )


def widen_to_windows(start, end, minutes: int = WINDOW_MINUTES):
    """Widen ``[start, end)`` outward to whole epoch-aligned windows."""
    def floor(t):
        if t is None:
            return None
        t = dt.datetime.fromisoformat(t) if isinstance(t, str) else t
        if isinstance(t, dt.date) and not isinstance(t, dt.datetime):
            t = dt.datetime.combine(t, dt.time())
        epoch = dt.datetime(1970, 1, 1)
        w = dt.timedelta(minutes=minutes)
        return epoch + ((t - epoch) // w) * w

    s = floor(start)
    e = floor(end)
    if end is not None:
        e_raw = dt.datetime.fromisoformat(end) if isinstance(end, str) else end
        if isinstance(e_raw, dt.date) and not isinstance(e_raw, dt.datetime):
            e_raw = dt.datetime.combine(e_raw, dt.time())
        if e != e_raw:
            e = e + dt.timedelta(minutes=minutes)
    return s, e


def latest_readings(points: DataFrame, since=None, measurement: str = LINE_MEASUREMENT) -> DataFrame:
    """Last reading per machine and metric at or after ``since``.

    The last value is the one at the greatest time, the largest value on a
    tie (a max over (ts, value) structs). ``n_readings`` counts distinct
    readings: rows are de-duplicated on a shuffle keyed by the reading
    itself, so a hot series spreads over all partitions, and the per-series
    aggregate is combined map-side.
    """
    p = line_points(points, measurement)
    if since is not None:
        p = p.filter(F.col("ts") >= ts_literal(since))
    p = p.select("machine_code", "metric_name", "ts", "value").dropDuplicates()
    return p.groupBy("machine_code", "metric_name").agg(
        F.max(F.struct("ts", "value")).alias("__last"),
        F.count(F.lit(1)).alias("n_readings"),
    ).select(
        "machine_code", "metric_name",
        F.col("__last.ts").alias("last_ts"), F.col("__last.value").alias("last_value"),
        "n_readings",
    )


def time_coverage(points: DataFrame, as_of, days: int = 90, measurement: str = LINE_MEASUREMENT) -> DataFrame:
    """Earliest and latest reading within ``[as_of - days, as_of]``; one row."""
    a = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    lo = a - dt.timedelta(days=days)
    p = line_points(points, measurement, named=False).filter(
        (F.col("ts") >= ts_literal(lo)) & (F.col("ts") <= ts_literal(a)))
    return p.agg(
        F.min("ts").alias("earliest_ts"), F.max("ts").alias("latest_ts"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def sensor_gaps(points: DataFrame, dim_machine: DataFrame, dim_metric: DataFrame, as_of, lookback_days: int = 30,
                min_gap_minutes: int = 15, measurement: str = LINE_MEASUREMENT) -> DataFrame:
    """Stretches of ``min_gap_minutes`` or more without a reading, longest first.

    The period is the ``lookback_days`` dates ending with ``as_of``; its
    start and end bound the first and last stretch of a series. Every known
    machine and metric that ever sent a reading is a series, also one that
    is silent in the period. Only the first and last reading of each slot as
    wide as the shortest gap are kept, since no such gap fits within a
    slot. A series is searched in blocks of slots, dealt over all tasks; only
    the ends of its blocks, a few rows, are put in order as a whole.
    """
    end = dt.datetime.combine(dt.date.fromisoformat(str(as_of)[:10]), dt.time()) + dt.timedelta(days=1)
    start = end - dt.timedelta(days=lookback_days)
    series, width = ["machine_code", "metric_name"], min_gap_minutes * 60_000_000
    # Names are looked up once per block or series: few metrics share all readings, which a join by name would pile up.
    known = lambda rows: (rows.join(dim_machine.select("machine_code"), "machine_code", "left_semi")
                          .join(dim_metric.select("metric_name"), "metric_name", "left_semi"))
    readings = line_points(points, measurement)
    within = readings.filter((F.col("ts") >= ts_literal(start)) & (F.col("ts") < ts_literal(end)))
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = lambda us: F.expr(floor_div_long_sql(epoch_micros_sql("ts"), str(us)))
    slots = (within.select(*series, "ts", part(width).alias("slot"), part(width * SLOTS_IN_BLOCK).alias("block")).repartition(tasks, *series, "block")
             .groupBy(*series, "block", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    before = F.lag("last").over(Window.partitionBy(*series, "block").orderBy("slot"))
    silent = F.expr(f"CASE WHEN {micros_between_sql('before', 'first')} >= {width} THEN struct(before AS gap_start, first AS gap_end) END")
    blocks = slots.withColumn("before", before).groupBy(*series, "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(silent).alias("gaps")).drop("block")
    bounds = readings.select(*series).distinct().withColumn("first", F.explode(F.array(ts_literal(start), ts_literal(end))))
    ends = known(blocks.unionByName(bounds.withColumn("last", F.col("first")), allowMissingColumns=True))
    between = F.struct(F.lag("last").over(Window.partitionBy(*series).orderBy("first", "last")).alias("gap_start"), F.col("first").alias("gap_end"))
    gaps = ends.withColumn("between", between).select(
        *series, F.inline(F.concat(F.array("between"), F.coalesce("gaps", F.array().cast("array<struct<gap_start:timestamp_ntz,gap_end:timestamp_ntz>>")))))
    gaps = gaps.filter("gap_start IS NOT NULL").withColumn("__us", F.expr(micros_between_sql("gap_start", "gap_end")))
    return gaps.filter(F.col("__us") >= width).orderBy(F.desc("__us"), *series, "gap_start").select(
        *series, "gap_start", "gap_end", F.expr(round_half_away_sql("__us", "60000000", 2, 12)).alias("gap_min"),
        (F.col("gap_end") == ts_literal(end)).alias("is_open"))


def sensor_rollup_wide(points: DataFrame, metrics: list[str], hours: int = 8,
                       counter_metric: str = "cycle_count",
                       measurement: str = LINE_MEASUREMENT) -> DataFrame:
    """Per machine and epoch-aligned window: one mean column per metric.

    ``total_cycles`` is the counter's advance (largest minus smallest value
    in the window; a reset inside the window is not corrected) and
    ``sample_count`` counts readings of all listed metrics together.
    """
    p = line_points(points, measurement).filter(F.col("metric_name").isin(*metrics))
    p = p.select("machine_code", "metric_name", "ts", "value",
                 window_start_of("ts", hours * 60).alias("window_start"))
    keys = ["machine_code", "window_start"]
    p = p.repartition(*keys).dropDuplicates(keys + ["metric_name", "ts", "value"])
    aggs = [F.avg(F.when(F.col("metric_name") == m, F.col("value"))).alias(f"avg_{m}")
            for m in metrics if m != counter_metric]
    counter = F.when(F.col("metric_name") == counter_metric, F.col("value"))
    aggs.append((F.max(counter) - F.min(counter)).alias("total_cycles"))
    aggs.append(F.count(F.lit(1)).alias("sample_count"))
    out = p.groupBy(*keys).agg(*aggs)
    return out.withColumn("window_end", F.timestamp_add("HOUR", F.lit(hours), F.col("window_start")))


def flatten_payload(messages: DataFrame, payload_col: str = "payload", ts_col: str = "ts",
                    measurement_col: str = "measurement") -> DataFrame:
    """Telemetry messages ``[fields, tags]`` (JSON text) to long rows.

    Each message carries a map of numeric fields and a map of tags; every
    field becomes one row ``(ts, measurement, machine_code, metric_name,
    value)`` with the machine taken from the ``machine_id`` tag. Field
    values are coerced to double; non-numeric ones become NULL and are
    dropped.
    """
    parsed = messages.select(
        ts_col, measurement_col,
        F.from_json(F.col(payload_col), "array<map<string,string>>").alias("__msg"))
    fields = F.col("__msg")[0]
    tags = F.col("__msg")[1]
    long = parsed.select(
        F.col(ts_col).alias("ts"), F.col(measurement_col).alias("measurement"),
        tags["machine_id"].alias("machine_code"), F.explode(fields).alias("metric_name", "__raw"))
    return long.select("ts", "measurement", "machine_code", "metric_name",
                       F.expr("try_cast(__raw AS DOUBLE)").alias("value")).filter(F.col("value").isNotNull())
