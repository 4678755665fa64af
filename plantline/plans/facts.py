"""Staging extracts and fact builds.

Everything here is a pure DataFrame transformation; the jobs decide what is
written where. Facts take surrogate keys from the dimensions and derive
their ids from business keys, so a reload replaces rows instead of adding
new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.calendar import (
    MICROS_PER_MINUTE, add_micros_sql, date_key_sql, micros_between_sql, seconds_between_truncated_sql,
    shift_id_sql,
)
from plantline.functions.numeric import round_half_away_sql, round_half_up_sql
from plantline.operators.fold import FINISHED_STATUSES, fold_batch_status
from plantline.operators.lookup import lookup, require_keys, shuffled
from plantline.operators.sensors import sensor_windows, widen_to_windows
from plantline.sources.tables import read_window


# --------------------------------------------------------------------------- batches

def order_quantities(batches: DataFrame) -> DataFrame:
    """Per batch: the order's total planned quantity and the quantity before it.

    ``order_total_qty`` sums every batch of the order, open ones included;
    ``cum_qty_before`` sums those with a lower ``batch_id`` (0 if none).
    Both windows share one partitioning and one sort on (order, batch).
    """
    whole = Window.partitionBy("order_id")
    before = whole.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return batches.select("batch_id", "order_id", "qty_planned").select(
        "batch_id", "order_id", "qty_planned",
        F.sum("qty_planned").over(whole).alias("order_total_qty"),
        F.coalesce(F.sum("qty_planned").over(before), F.lit(0)).cast("bigint").alias("cum_qty_before"),
    )


def plan_split(df: DataFrame) -> DataFrame:
    """Add the batch's share of its order's planned window.

    Needs order_planned_start/end, order_total_qty (T), cum_qty_before (C)
    and qty_planned. With S the order span in microseconds, the batch runs
    from ``start + S*C/T`` to ``start + S*(C+q)/T`` (nearest microsecond)
    and is estimated at ``S*q/T`` (2 decimals). T = 0 gives NULLs. Batches
    in id order tile the order's window exactly. Products are taken on
    38-digit decimals, so they cannot overflow.
    """
    d = "DECIMAL(38,0)"
    s_us = f"CAST({micros_between_sql('order_planned_start', 'order_planned_end')} AS {d})"
    staged = df.withColumns({
        "__sc": F.expr(f"{s_us} * CAST(cum_qty_before AS {d})"),
        "__scq": F.expr(f"{s_us} * CAST(cum_qty_before + qty_planned AS {d})"),
        "__sq": F.expr(f"{s_us} * CAST(qty_planned AS {d})"),
        "__tmin": F.expr(f"CAST(order_total_qty AS {d}) * {MICROS_PER_MINUTE}"),
    })
    out = staged.withColumns({
        "batch_planned_start": F.expr(add_micros_sql(
            "order_planned_start", round_half_up_sql("__sc", "order_total_qty"))),
        "batch_planned_end": F.expr(add_micros_sql(
            "order_planned_start", round_half_up_sql("__scq", "order_total_qty"))),
        "batch_est_duration_min": F.expr(round_half_away_sql("__sq", "__tmin", 2, 8)),
    })
    return out.drop("__sc", "__scq", "__sq", "__tmin")


def planned_batch_windows(batches: DataFrame, orders: DataFrame) -> DataFrame:
    """Planned start, end and estimate of every batch whose order exists."""
    o = orders.select("order_id", F.col("planned_start").alias("order_planned_start"),
                      F.col("planned_end").alias("order_planned_end"))
    return plan_split(order_quantities(batches).join(shuffled(o), "order_id", "inner")).select(
        "batch_id", "order_id", "order_total_qty", "cum_qty_before",
        "batch_planned_start", "batch_planned_end", "batch_est_duration_min",
    )


STAGED_BATCH_COLUMNS = [
    "batch_id", "order_id", "line_id", "model_id", "qty_planned", "qty_out", "start_time", "end_time",
    "order_planned_start", "order_planned_end", "order_total_qty", "cum_qty_before",
]


def _with_order(folded: DataFrame, all_batches: DataFrame, orders: DataFrame,
                narrow: bool = True) -> DataFrame:
    if narrow:
        # A time filter cannot pass the order windows, so narrow the batch
        # table to the touched orders before computing them.
        touched = folded.select("order_id").distinct()
        all_batches = all_batches.join(shuffled(touched), "order_id", "left_semi")
    qty = order_quantities(all_batches).select("batch_id", "order_total_qty", "cum_qty_before")
    o = orders.select("order_id", "model_id", F.col("planned_start").alias("order_planned_start"),
                      F.col("planned_end").alias("order_planned_end"))
    return folded.join(shuffled(o), "order_id", "inner").join(shuffled(qty), "batch_id", "inner").select(*STAGED_BATCH_COLUMNS)


def closing_candidates(batches: DataFrame, events: DataFrame, start, end) -> DataFrame:
    """Batch ids that may have closed in ``[start, end)``: a finishing event
    stamped in the window, or a stored end time in it. A superset of the
    batches whose folded end time lies in the window."""
    ev = read_window(events.filter(F.col("status_code").isin(*FINISHED_STATUSES)), "event_ts", start, end)
    own = read_window(batches, "end_time", start, end)
    return ev.select("batch_id").union(own.select("batch_id")).distinct()


def extract_production_batches(batches: DataFrame, events: DataFrame, orders: DataFrame,
                               start=None, end=None) -> DataFrame:
    """Folded batches whose end time lies in ``[start, end)``, with the
    order's model, plan window and order-wide quantities."""
    if start is None and end is None:
        return _with_order(fold_batch_status(batches, events).filter(F.col("end_time").isNotNull()),
                           batches, orders, narrow=False)
    else:
        cand = shuffled(closing_candidates(batches, events, start, end))
        folded = fold_batch_status(batches.join(cand, "batch_id", "left_semi"),
                                   events.join(cand, "batch_id", "left_semi"))
    folded = read_window(folded, "end_time", start, end)
    return _with_order(folded, batches, orders)


def batches_of_orders(batches: DataFrame, events: DataFrame, orders: DataFrame,
                      order_ids: DataFrame | None = None) -> DataFrame:
    """Every closed batch (folded) of the given orders, or of all orders."""
    if order_ids is not None:
        batches_in = batches.join(shuffled(order_ids.select("order_id").distinct()), "order_id", "left_semi")
        events = events.join(shuffled(batches_in.select("batch_id")), "batch_id", "left_semi")
    else:
        batches_in = batches
    folded = fold_batch_status(batches_in, events).filter(F.col("end_time").isNotNull())
    return _with_order(folded, batches, orders)


PRODUCTION_COLUMNS = [
    "prod_id", "date_id", "line_id", "shift_id", "model_id", "batch_src_id", "order_src_id",
    "qty_planned", "qty_out", "duration_min", "yield_rate", "order_planned_start", "order_planned_end",
    "batch_planned_start", "batch_planned_end", "batch_est_duration_min", "slippage_min",
    "start_time", "end_time", "loaded_at",
]


def check_production_keys(staged: DataFrame, dim_line: DataFrame, dim_model: DataFrame) -> None:
    """Fail before writing when a batch's line or model has no dimension row."""
    require_keys(staged, dim_line, "line_id", "line_src_id", "line")
    require_keys(staged, dim_model, "model_id", "model_src_id", "model")


def build_fact_production(staged: DataFrame, dim_line: DataFrame, dim_model: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """Production facts of closed batches, and the closed ones lacking a start.

    Duration counts whole seconds between the start and end (each truncated
    to the second); slippage is duration minus the estimate, both unrounded,
    then rounded once; yield is output over plan. All rounding is half away
    from zero in exact integer arithmetic.
    """
    closed = staged.filter(F.col("end_time").isNotNull())
    rejects = closed.filter(F.col("start_time").isNull())
    ok = plan_split(closed.filter(F.col("start_time").isNotNull()))
    ok = lookup(ok, dim_line, "line_id", "line_src_id", {"line_id": "dim_line_id"})
    ok = lookup(ok, dim_model, "model_id", "model_src_id", {"model_id": "dim_model_id"})
    d = "DECIMAL(38,0)"
    ok = ok.withColumn("__secs", F.expr(seconds_between_truncated_sql("start_time", "end_time")))
    ok = ok.withColumns({
        "__slip_num": F.expr(
            f"CAST(__secs AS {d}) * 1000000 * CAST(order_total_qty AS {d}) - "
            f"CAST({micros_between_sql('order_planned_start', 'order_planned_end')} AS {d})"
            f" * CAST(qty_planned AS {d})"),
        "__tmin": F.expr(f"CAST(order_total_qty AS {d}) * {MICROS_PER_MINUTE}"),
    })
    facts = ok.selectExpr(
        "batch_id AS prod_id",
        f"{date_key_sql('end_time')} AS date_id",
        "dim_line_id AS line_id",
        f"{shift_id_sql('start_time')} AS shift_id",
        "dim_model_id AS model_id",
        "batch_id AS batch_src_id",
        "order_id AS order_src_id",
        "qty_planned", "qty_out",
        f"{round_half_away_sql('__secs', '60', 2, 8)} AS duration_min",
        f"{round_half_away_sql('qty_out', 'qty_planned', 4, 5)} AS yield_rate",
        "order_planned_start", "order_planned_end", "batch_planned_start", "batch_planned_end",
        "batch_est_duration_min",
        f"{round_half_away_sql('__slip_num', '__tmin', 2, 8)} AS slippage_min",
        "start_time", "end_time",
        "current_timestamp() AS loaded_at",
    )
    return facts, rejects


# --------------------------------------------------------------------------- quality

def extract_qc_records(qc: DataFrame, start=None, end=None) -> DataFrame:
    return read_window(qc, "inspected_at", start, end).select(
        "qc_id", "batch_id", "qty_inspected", "qty_passed", "qty_failed", "inspected_at")


def extract_qc_defects(defects: DataFrame, qc: DataFrame, start=None, end=None) -> DataFrame:
    """Defects of inspections in the window; defects carry no time of their own."""
    window_qc = extract_qc_records(qc, start, end).select("qc_id")
    return defects.join(shuffled(window_qc), "qc_id", "left_semi").select("qc_id", "defect_code", "qty_affected")


def loadable_batches(batches: DataFrame, events: DataFrame, dim_line: DataFrame,
                     dim_model: DataFrame, orders: DataFrame) -> DataFrame:
    """Batches a production load accepts (closed, started) with their keys."""
    folded = fold_batch_status(batches, events).filter(
        F.col("end_time").isNotNull() & F.col("start_time").isNotNull())
    o = orders.select("order_id", "model_id")
    b = folded.join(shuffled(o), "order_id", "inner")
    b = lookup(b, dim_line, "line_id", "line_src_id", {"line_id": "dim_line_id"})
    b = lookup(b, dim_model, "model_id", "model_src_id", {"model_id": "dim_model_id"})
    return b.selectExpr("batch_id", "dim_line_id AS line_id", "dim_model_id AS model_id",
                        f"{shift_id_sql('start_time')} AS shift_id")


QUALITY_COLUMNS = [
    "quality_id", "date_id", "line_id", "shift_id", "model_id", "qc_src_id", "batch_src_id",
    "qty_inspected", "qty_passed", "qty_failed", "defect_rate_pct", "inspected_at", "loaded_at",
]


def loadable_from_facts(fact_production: DataFrame) -> DataFrame:
    """The same keys as :func:`loadable_batches`, read off production facts
    built over all batches (every loadable batch has exactly one fact)."""
    return fact_production.select(F.col("batch_src_id").alias("batch_id"), "line_id", "model_id", "shift_id")


def build_fact_quality(qc: DataFrame, loadable: DataFrame) -> DataFrame:
    """One fact per inspection of a loadable batch, looked up in the whole
    batch table; other inspections wait for a later run."""
    j = qc.join(shuffled(loadable), "batch_id", "inner").withColumn(
        "__failed_x100", F.expr("CAST(qty_failed AS DECIMAL(38,0)) * 100"))
    return j.selectExpr(
        "qc_id AS quality_id", f"{date_key_sql('inspected_at')} AS date_id",
        "line_id", "shift_id", "model_id", "qc_id AS qc_src_id", "batch_id AS batch_src_id",
        "qty_inspected", "qty_passed", "qty_failed",
        f"{round_half_away_sql('__failed_x100', 'qty_inspected', 2, 5)} AS defect_rate_pct",
        "inspected_at", "current_timestamp() AS loaded_at",
    )


def pending_inspections(qc: DataFrame, folded: DataFrame) -> DataFrame:
    """Inspections a quality load skips, with the reason."""
    b = folded.select("batch_id", "start_time", "end_time", F.lit(True).alias("__known"))
    j = qc.select("qc_id", "batch_id", "inspected_at").join(shuffled(b), "batch_id", "left")
    reason = (F.when(F.col("__known").isNull(), "BATCH_UNKNOWN")
              .when(F.col("end_time").isNull(), "BATCH_OPEN")
              .when(F.col("start_time").isNull(), "BATCH_NO_START"))
    return j.select("qc_id", "batch_id", "inspected_at", reason.alias("reason")).filter(
        F.col("reason").isNotNull())


DEFECT_COLUMNS = [
    "defect_fact_id", "date_id", "line_id", "model_id", "defect_id", "qc_src_id", "batch_src_id",
    "qty_affected", "loaded_at",
]


def build_fact_defect(defects: DataFrame, fact_quality: DataFrame, dim_defect_type: DataFrame) -> DataFrame:
    """Defect quantities per loaded inspection and leaf code; root, middle
    and unknown codes are dropped silently (codes compare exactly)."""
    leaves = dim_defect_type.filter(F.col("is_leaf") == "Y").select("defect_code", "defect_id")
    fq = fact_quality.select(F.col("qc_src_id").alias("qc_id"), "date_id", "line_id", "model_id",
                             "batch_src_id")
    j = defects.join(shuffled(fq), "qc_id", "inner").join(leaves, "defect_code", "inner")
    return j.selectExpr(
        "xxhash64(qc_id, defect_id) AS defect_fact_id", "date_id", "line_id", "model_id", "defect_id",
        "qc_id AS qc_src_id", "batch_src_id", "qty_affected", "current_timestamp() AS loaded_at",
    )


# --------------------------------------------------------------------------- downtime

def downtime_durations(events: DataFrame) -> DataFrame:
    """Minutes from start to end (2 decimals) for closed events; open events
    keep their stored value."""
    e = events.withColumn("__us", F.expr(micros_between_sql("start_ts", "end_ts")))
    dur = round_half_away_sql("__us", str(MICROS_PER_MINUTE), 2, 8)
    return e.withColumn(
        "duration_min", F.expr(f"CASE WHEN end_ts IS NOT NULL THEN {dur} ELSE duration_min END")).drop("__us")


def extract_downtime_events(events: DataFrame, machines: DataFrame, reasons: DataFrame,
                            start=None, end=None) -> DataFrame:
    """Closed events by end time with machine code, line and planned flag."""
    e = downtime_durations(read_window(events, "end_ts", start, end))
    e = lookup(e, machines, "machine_id", "machine_id", {"machine_code": "machine_code", "line_id": "line_id"})
    e = lookup(e, reasons, "reason_code", "reason_code", {"is_planned": "is_planned"})
    return e.select("event_id", "machine_id", "machine_code", "line_id", "batch_id", "reason_code",
                    "is_planned", "start_ts", "end_ts", "duration_min")


DOWNTIME_COLUMNS = [
    "downtime_id", "date_id", "line_id", "shift_id", "machine_id", "event_src_id", "batch_src_id",
    "reason_code", "is_planned", "duration_min", "start_ts", "end_ts", "loaded_at",
]


def check_downtime_keys(events: DataFrame, dim_machine: DataFrame, reasons: DataFrame) -> None:
    closed = events.filter(F.col("end_ts").isNotNull())
    require_keys(closed, dim_machine, "machine_id", "machine_src_id", "machine")
    require_keys(closed, reasons, "reason_code", "reason_code", "reason")


def build_fact_downtime(events: DataFrame, reasons: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Closed stops charged wholly to the date and shift in which they start."""
    e = downtime_durations(events.filter(F.col("end_ts").isNotNull()))
    e = lookup(e, dim_machine, "machine_id", "machine_src_id",
               {"machine_id": "dim_machine_id", "line_id": "dim_line_id"})
    e = lookup(e, reasons, "reason_code", "reason_code", {"is_planned": "is_planned"})
    return e.selectExpr(
        "event_id AS downtime_id", f"{date_key_sql('start_ts')} AS date_id", "dim_line_id AS line_id",
        f"{shift_id_sql('start_ts')} AS shift_id", "dim_machine_id AS machine_id", "event_id AS event_src_id",
        "batch_id AS batch_src_id", "reason_code", "is_planned", "duration_min", "start_ts", "end_ts",
        "current_timestamp() AS loaded_at",
    )


# --------------------------------------------------------------------------- sensors

SENSOR_STAGE_COLUMNS = [
    "machine_code", "metric_name", "window_start", "window_end", "avg_value", "min_value", "max_value",
    "sample_count",
]


def staged_sensor_windows(points: DataFrame, start=None, end=None, minutes: int = 15) -> DataFrame:
    """Windows of the readings in ``[start, end)`` widened to whole windows,
    values rounded half away from zero to 4 decimals."""
    s, e = widen_to_windows(start, end, minutes)
    w = sensor_windows(read_window(points, "ts", s, e), minutes)
    return w.selectExpr(
        "machine_code", "metric_name", "window_start", "window_end",
        "CAST(avg_value AS DECIMAL(12,4)) AS avg_value", "CAST(min_value AS DECIMAL(12,4)) AS min_value",
        "CAST(max_value AS DECIMAL(12,4)) AS max_value", "sample_count",
    )


def split_known_names(windows: DataFrame, dim_machine: DataFrame, dim_metric: DataFrame
                      ) -> tuple[DataFrame, DataFrame]:
    """Windows whose machine and metric are both known, and the rest."""
    m = dim_machine.select("machine_code").distinct().withColumn("__km", F.lit(True))
    k = dim_metric.select("metric_name").distinct().withColumn("__kk", F.lit(True))
    j = windows.join(m, "machine_code", "left").join(k, "metric_name", "left")
    known = F.col("__km").isNotNull() & F.col("__kk").isNotNull()
    cols = windows.columns
    return j.filter(known).select(*cols), j.filter(~known).select(*cols)


SENSOR_COLUMNS = [
    "sensor_id", "date_id", "machine_id", "metric_id", "window_start", "window_end", "avg_value",
    "min_value", "max_value", "sample_count", "loaded_at",
]


SENSOR_KEYS = ["machine_id", "metric_id", "window_start"]


def date_of_window(keys: DataFrame) -> DataFrame:
    """Add the date that a window's start decides."""
    return keys.withColumn("date_id", F.expr(date_key_sql("window_start")))


def build_fact_sensor(windows: DataFrame, dim_machine: DataFrame, dim_metric: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Sensor facts: machine by code and metric by name, unknowns dropped.
    Window columns named in ``keep`` stay beside the fact's own."""
    w = lookup(windows, dim_machine, "machine_code", "machine_code", {"machine_id": "machine_id"})
    w = lookup(w, dim_metric, "metric_name", "metric_name", {"metric_id": "metric_id"})
    return w.selectExpr(
        "xxhash64(machine_id, metric_id, window_start) AS sensor_id", f"{date_key_sql('window_start')} AS date_id",
        "machine_id", "metric_id", "window_start", "window_end", "avg_value", "min_value", "max_value",
        "sample_count", "current_timestamp() AS loaded_at", *keep,
    )
