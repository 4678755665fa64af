"""Where production time goes: pauses and holds of late batches, and machine stops that nobody logged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.calendar import micros_between_sql
from plantline.functions.numeric import round_half_away_sql
from plantline.operators.intervals import overlapping_slots
from plantline.operators.runs import daily_stretches, join_stretches
from plantline.operators.sensors import line_points
from plantline.sources.tables import read_window, ts_literal

DAY_US = 86_400_000_000


def explain_slippage(fact_production: DataFrame, events: DataFrame) -> DataFrame:
    """Slippage of each batch, split into pauses, holds and slow running.

    A batch has the status of its latest event by ``event_ts``, then
    ``event_id``, until the next event. A repeated row of the log lasts no
    time, as its copy follows at once, so copies need no removal. Time
    counts within the batch's run; the main reason is the one with the most
    paused or held time.
    """
    following = F.lead("event_ts").over(Window.partitionBy("batch_id").orderBy("event_ts", "event_id"))
    idle = events.select("batch_id", "status_code", "reason_code", "event_ts", following.alias("until")).filter("status_code IN ('PAUSED', 'HELD')")
    runs = fact_production.select("prod_id", F.col("batch_src_id").alias("batch_id"), "start_time", "end_time").filter("end_time > start_time")
    spent = idle.join(runs, "batch_id").select(
        "prod_id", "status_code", "reason_code", F.greatest("event_ts", "start_time").alias("a"),
        F.least("until", "end_time").alias("b")).filter("b > a").withColumn("us", F.expr(micros_between_sql("a", "b")))
    by_reason = spent.groupBy("prod_id", "reason_code").agg(
        F.sum(F.when(F.col("status_code") == "PAUSED", F.col("us"))).alias("paused"),
        F.sum(F.when(F.col("status_code") == "HELD", F.col("us"))).alias("held"), F.sum("us").alias("us"))
    most = F.min(F.when(F.col("reason_code").isNotNull(), F.struct((-F.col("us")).alias("order"), "reason_code")))
    totals = by_reason.groupBy("prod_id").agg(F.sum("paused").alias("paused"), F.sum("held").alias("held"), most.alias("most"))
    minutes = lambda us: F.expr(round_half_away_sql(f"coalesce({us}, 0)", "60000000", 2, 10))
    out = fact_production.select("prod_id", "slippage_min").join(totals, "prod_id", "left").select(
        "prod_id", "slippage_min", minutes("paused").alias("paused_min"), minutes("held").alias("held_min"), F.col("most.reason_code").alias("main_reason"))
    return out.select("prod_id", "slippage_min", F.col("paused_min").cast("decimal(8,2)"), F.col("held_min").cast("decimal(8,2)"),
                      (F.col("slippage_min") - F.col("paused_min") - F.col("held_min")).cast("decimal(10,2)").alias("slow_min"), "main_reason")


def machine_stops(points: DataFrame, machine: DataFrame, start, end) -> DataFrame:
    """Stops that telemetry shows: machine_code, stop_start, stop_end, and before, the last running reading ahead of the stop.

    A stop lasts to the next running reading or, without one, to the last reading.
    """
    states = read_window(line_points(points).filter("metric_name = 'machine_state_num'"), "ts", start, end).join(
        machine.select("machine_code").distinct(), "machine_code", "left_semi")
    stopped = states.select("machine_code", "ts", "value", (F.col("value") == 0).alias("met"))
    runs = join_stretches(daily_stretches(stopped, ["machine_code"]), ["machine_code"])
    return runs.select("machine_code", F.col("first_ts").alias("stop_start"), F.coalesce("after", "last_ts").alias("stop_end"), "before")


def logged_time(events: DataFrame, machine: DataFrame, stops: DataFrame, start) -> DataFrame:
    """Time in which a downtime event runs, by machine and day, without overlaps: machine_code, slot, a, b.

    An open event lasts to the first running reading after its start. Only
    the stop that it lies in, or that follows with no running reading in
    between, can be covered by it, so it ends with that stop.
    """
    named = events.join(machine.select("machine_id", "machine_code"), "machine_id").select("machine_code", "start_ts", "end_ts")
    begin = ts_literal(dt.datetime.fromisoformat(str(start)) - dt.timedelta(microseconds=1))
    reach = overlapping_slots(stops.select("machine_code", F.coalesce("before", begin).alias("from"), F.col("stop_end").alias("to")), "from", "to", DAY_US)
    still_open = named.filter("end_ts IS NULL").select("machine_code", F.greatest("start_ts", begin).alias("start_ts"))
    still_open = overlapping_slots(still_open.withColumn("next", F.expr("start_ts + INTERVAL '0.000001' SECOND")), "start_ts", "next", DAY_US)
    ended = still_open.join(reach, ["machine_code", "slot"]).filter("start_ts >= from AND start_ts < to").select("machine_code", "start_ts", F.col("to").alias("end_ts"))
    spans = overlapping_slots(named.filter("end_ts > start_ts").unionByName(ended), "start_ts", "end_ts", DAY_US)
    earlier = Window.partitionBy("machine_code", "slot").orderBy("start_ts", "end_ts").rowsBetween(Window.unboundedPreceding, -1)
    return spans.select("machine_code", "slot", F.greatest("start_ts", F.max("end_ts").over(earlier)).alias("a"), F.col("end_ts").alias("b")).filter("b > a")


def find_unlogged_stops(points: DataFrame, machine: DataFrame, events: DataFrame, start, end) -> DataFrame:
    """Machine stops in telemetry of ``[start, end)``, and how much of each no downtime event covers; least covered first."""
    stops = machine_stops(points, machine, start, end)
    day_start = F.expr(f"timestampadd(MICROSECOND, slot * {DAY_US}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    day_end = F.expr(f"timestampadd(MICROSECOND, (slot + 1) * {DAY_US}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    shared = overlapping_slots(stops, "stop_start", "stop_end", DAY_US).join(logged_time(events, machine, stops, start), ["machine_code", "slot"]).select(
        "machine_code", "stop_start", F.greatest("a", "stop_start", day_start).alias("a"), F.least("b", "stop_end", day_end).alias("b"))
    logged = shared.filter("b > a").groupBy("machine_code", "stop_start").agg(F.sum(F.expr(micros_between_sql("a", "b"))).alias("logged"))
    out = stops.join(logged, ["machine_code", "stop_start"], "left").withColumn("us", F.expr(micros_between_sql("stop_start", "stop_end")))
    return out.withColumn("left", F.expr("us - coalesce(logged, 0)")).select(
        "machine_code", "stop_start", "stop_end", F.expr(round_half_away_sql("us", "60000000", 2, 12)).alias("stop_min"),
        F.expr(round_half_away_sql("left", "60000000", 2, 12)).alias("unlogged_min")).orderBy(F.desc("unlogged_min"), "machine_code", "stop_start")
