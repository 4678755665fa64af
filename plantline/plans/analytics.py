"""Dashboard analytics over the facts: OEE, defect Pareto, schedule
adherence and their summaries, timelines and selector values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.functions.calendar import in_period, key_date
from plantline.functions.numeric import int_div
from plantline.functions.rules import adherence_status

GROUP = ["date_id", "line_id", "shift_id"]


def _ratio(num, den) -> F.Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def oee_daily(fact_production: DataFrame, fact_quality: DataFrame, fact_downtime: DataFrame,
              period: str | None = None, as_of=None) -> DataFrame:
    """OEE per (date, line, shift): each fact is reduced to the group grain
    first, so the drill-across joins never fan out. The three aggregates
    are hash-partitioned on the same keys, so the joins add no shuffle.

    availability = (planned - unplanned downtime) / planned,
    performance = output / plan, quality = passed / inspected; each is 0
    without a positive denominator and OEE is their product only when all
    three denominators are positive. Nothing is clamped.
    """
    p = in_period(fact_production, period, as_of).groupBy(*GROUP).agg(
        F.sum("batch_est_duration_min").alias("planned"),
        F.sum("qty_out").alias("total_qty_out"),
        F.sum("qty_planned").alias("total_qty_planned"),
    )
    q = in_period(fact_quality, period, as_of).groupBy(*GROUP).agg(
        F.sum("qty_inspected").alias("total_inspected"),
        F.sum("qty_passed").alias("total_passed"),
    )
    d = in_period(fact_downtime, period, as_of).filter(F.col("is_planned") == "N").groupBy(*GROUP).agg(
        F.sum("duration_min").alias("down"))
    j = p.join(q, GROUP, "left").join(d, GROUP, "left")
    planned = F.col("planned")
    down = F.coalesce(F.col("down"), F.lit(0)).cast("decimal(18,2)")
    avail = F.when(planned > 0, (planned - down).cast("double") / planned.cast("double")).otherwise(F.lit(0.0))
    perf = _ratio(F.col("total_qty_out"), F.col("total_qty_planned"))
    qual = _ratio(F.col("total_passed"), F.col("total_inspected"))
    all_pos = (planned > 0) & (F.col("total_qty_planned") > 0) & (F.coalesce(F.col("total_inspected"), F.lit(0)) > 0)
    return j.select(
        F.col("date_id").cast("int").alias("date_id"), F.col("line_id").cast("bigint").alias("line_id"),
        F.col("shift_id").cast("bigint").alias("shift_id"),
        avail.alias("availability"), perf.alias("performance"), qual.alias("quality"),
        F.when(all_pos, avail * perf * qual).otherwise(F.lit(0.0)).alias("oee"),
        F.col("total_qty_out").cast("bigint").alias("total_qty_out"),
        F.col("total_qty_planned").cast("bigint").alias("total_qty_planned"),
        down.alias("downtime_min"),
        F.col("total_inspected").cast("bigint").alias("total_inspected"),
        F.col("total_passed").cast("bigint").alias("total_passed"),
    )


def _mean_pct(c: str) -> F.Column:
    return (F.coalesce(F.avg(c), F.lit(0.0)) * 100).alias(f"{c}_pct")


def oee_summary(oee: DataFrame) -> DataFrame:
    """Unweighted means of the four ratios as percentages; one row."""
    return oee.agg(
        _mean_pct("availability"), _mean_pct("performance"), _mean_pct("quality"), _mean_pct("oee"),
        F.count(F.lit(1)).alias("n_groups"),
    )


def oee_trend(oee: DataFrame) -> DataFrame:
    """The same means per calendar date."""
    return oee.groupBy("date_id").agg(
        _mean_pct("availability"), _mean_pct("performance"), _mean_pct("quality"), _mean_pct("oee"),
        F.count(F.lit(1)).alias("n_groups"),
    ).select(key_date("date_id").alias("full_date"), "availability_pct", "performance_pct",
             "quality_pct", "oee_pct", "n_groups").orderBy("full_date")


def filter_oee_daily(oee: DataFrame, line=None, shift=None, model=None) -> DataFrame:
    """Line and shift selectors; 'All' or None means no filter. OEE groups
    have no model, so a model selector is accepted and ignored."""
    if line is not None and line != "All":
        oee = oee.filter(F.col("line_id") == F.lit(int(line)))
    if shift is not None and shift != "All":
        oee = oee.filter(F.col("shift_id") == F.lit(int(shift)))
    return oee


def defect_pareto(fact_defect: DataFrame, dim_defect_type: DataFrame,
                  period: str | None = None, as_of=None) -> DataFrame:
    """Occurrences and affected quantity per leaf defect type with its share.

    The grand total is a window over the aggregated rows, whose number is
    bounded by the defect catalogue. Shares are rounded half to even on an
    18-digit decimal, so exact halves (1/32 -> 3.125) round as written.
    """
    agg = in_period(fact_defect, period, as_of).groupBy("defect_id").agg(
        F.count(F.lit(1)).alias("occurrence_count"), F.sum("qty_affected").alias("total_qty_affected"))
    d = dim_defect_type.filter(F.col("is_leaf") == "Y").select(
        "defect_id", F.col("parent_code").alias("category"), F.col("defect_code").alias("defect_type"),
        "severity")
    rows = agg.join(d, "defect_id", "inner")
    grand = F.sum("total_qty_affected").over(Window.partitionBy())
    pct = (F.col("total_qty_affected").cast("decimal(20,0)") * 100).cast("decimal(20,0)") / \
        F.col("grand_total_qty").cast("decimal(20,0)")
    return rows.withColumn("grand_total_qty", grand.cast("bigint")).select(
        "category", "defect_type", "severity",
        F.col("occurrence_count").cast("bigint").alias("occurrence_count"),
        F.col("total_qty_affected").cast("bigint").alias("total_qty_affected"),
        "grand_total_qty",
        F.when(F.col("grand_total_qty") > 0, F.bround(pct, 2).cast("double")).otherwise(F.lit(0.0))
        .alias("pct_of_total"),
    ).orderBy(F.desc("total_qty_affected"), "defect_type")


def top_defects(pareto: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest defect types with a running sum of rounded shares."""
    top = pareto.orderBy(F.desc("total_qty_affected"), F.asc("defect_type")).limit(k)
    w = Window.orderBy(F.desc("total_qty_affected"), F.asc("defect_type"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "category", "defect_type", "severity", "occurrence_count", "total_qty_affected", "pct_of_total",
        F.sum("pct_of_total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_pct"),
    )


ADHERENCE_COLUMNS = [
    "prod_id", "date_id", "batch_src_id", "order_src_id", "model_code", "line_name", "shift_name",
    "qty_planned", "qty_out", "batch_planned_start", "batch_planned_end", "actual_start", "actual_end",
    "planned_min", "actual_min", "slippage_min", "adherence_status", "yield_rate",
]


def schedule_adherence(fact_production: DataFrame, dim_model: DataFrame, dim_line: DataFrame,
                       dim_shift: DataFrame, period: str | None = None, as_of=None) -> DataFrame:
    """Per batch: planned against actual window, slippage class and yield."""
    f = in_period(fact_production, period, as_of)
    f = (f.join(dim_model.select("model_id", "model_code"), "model_id", "left")
          .join(dim_line.select("line_id", "line_name"), "line_id", "left")
          .join(dim_shift.select("shift_id", "shift_name"), "shift_id", "left"))
    return f.select(
        "prod_id", "date_id", "batch_src_id", "order_src_id", "model_code", "line_name", "shift_name",
        "qty_planned", "qty_out", "batch_planned_start", "batch_planned_end",
        F.col("start_time").alias("actual_start"), F.col("end_time").alias("actual_end"),
        F.col("batch_est_duration_min").alias("planned_min"), F.col("duration_min").alias("actual_min"),
        "slippage_min", adherence_status("slippage_min").alias("adherence_status"), "yield_rate",
    ).orderBy(F.col("actual_start").asc_nulls_last(), "prod_id")


def filter_adherence(adherence: DataFrame, status=None, line=None, shift=None, model=None) -> DataFrame:
    """Optional exact-match selectors; None or 'All' applies no filter."""
    for col, value in (("adherence_status", status), ("line_name", line), ("shift_name", shift),
                       ("model_code", model)):
        if value is not None and value != "All":
            adherence = adherence.filter(F.col(col) == F.lit(value))
    return adherence


def adherence_summary(adherence: DataFrame) -> DataFrame:
    """Total and count and share per class; one row, 0% when empty."""
    total = F.count(F.lit(1))

    def pct(n):
        return F.when(total > 0, n.cast("double") * 100 / total.cast("double")).otherwise(F.lit(0.0))

    on, minor, late = (F.count_if(F.col("adherence_status") == s) for s in ("ON_TIME", "MINOR_LATE", "LATE"))
    return adherence.agg(
        total.alias("total"), on.alias("on_time"), minor.alias("minor_late"), late.alias("late"),
        pct(on).alias("on_time_pct"), pct(minor).alias("minor_late_pct"), pct(late).alias("late_pct"),
    )


def slippage_bounds(adherence: DataFrame):
    """Smallest and largest non-NULL slippage (one tiny aggregate job)."""
    row = adherence.agg(F.min("slippage_min"), F.max("slippage_min")).first()
    return row[0], row[1]


def slippage_histogram(adherence: DataFrame, bins: int = 20) -> DataFrame:
    """Batch counts in ``bins`` equal-width bins from min to max slippage.

    Two passes: the bounds are computed first and enter the second plan as
    literals, so binning is a map-side expression followed by a partial
    aggregate. Bins are computed exactly in hundredths of a minute; the
    maximum goes to the last bin, and equal bounds put every row in bin 1.
    """
    from decimal import Decimal

    lo, hi = slippage_bounds(adherence)
    rows = adherence.filter(F.col("slippage_min").isNotNull())
    if lo is None:
        return rows.select(F.lit(1).cast("int").alias("bin"), F.lit(0.0).alias("bin_start"),
                           F.lit(0.0).alias("bin_end"), F.lit(0).cast("bigint").alias("batch_count")).limit(0)
    lo_u, hi_u = int(Decimal(lo) * 100), int(Decimal(hi) * 100)
    span = hi_u - lo_u
    x = f"(CAST(slippage_min * 100 AS BIGINT) - {lo_u})"
    if span == 0:
        b = F.lit(1)
    else:
        b = F.least(int_div(f"{x} * {bins}", str(span)) + 1, F.lit(bins))
    counted = rows.select(b.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("batch_count"))
    lo_f, width = float(Decimal(lo)), (float(Decimal(hi)) - float(Decimal(lo)))
    start = F.lit(lo_f) + (F.col("bin") - 1).cast("double") * F.lit(width) / F.lit(float(bins))
    end = F.lit(lo_f) + F.col("bin").cast("double") * F.lit(width) / F.lit(float(bins))
    return counted.select("bin", start.alias("bin_start"), end.alias("bin_end"),
                          F.col("batch_count").cast("bigint").alias("batch_count")).orderBy("bin")


def slippage_trend(adherence: DataFrame) -> DataFrame:
    """Mean slippage per date of the planned start."""
    return adherence.filter(F.col("batch_planned_start").isNotNull()).groupBy(
        F.to_date("batch_planned_start").alias("plan_date")).agg(
        F.avg("slippage_min").cast("double").alias("avg_slippage_min"),
        F.count(F.lit(1)).alias("n_batches"),
    ).orderBy("plan_date")


WORST_COLUMNS = [
    "batch_src_id", "order_src_id", "model_code", "line_name", "shift_name", "batch_planned_start",
    "actual_start", "planned_min", "actual_min", "slippage_min", "adherence_status", "yield_rate",
]


def worst_batches(adherence: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` largest slippages, NULLs last, ties by batch id."""
    order = [F.col("slippage_min").desc_nulls_last(), F.col("batch_src_id").asc()]
    top = adherence.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *WORST_COLUMNS)


def batch_timeline(fact_production: DataFrame, order_id=None) -> DataFrame:
    f = fact_production if order_id is None else fact_production.filter(F.col("order_src_id") == order_id)
    return f.select(
        "order_src_id", "batch_src_id", "batch_planned_start", "batch_planned_end",
        F.col("start_time").alias("actual_start"), F.col("end_time").alias("actual_end"), "slippage_min",
    ).orderBy(F.col("batch_planned_start").asc_nulls_last(), "batch_src_id")


def timeline_segments(timeline: DataFrame, late_above_min: int = 15) -> DataFrame:
    """A planned and an actual bar per batch when both ends are known."""
    late = F.coalesce(F.col("slippage_min"), F.lit(0)) > late_above_min
    segs = F.array(
        F.struct(F.lit("planned").alias("segment"), F.col("batch_planned_start").alias("seg_start"),
                 F.col("batch_planned_end").alias("seg_end"), F.lit(False).alias("is_late")),
        F.struct(F.lit("actual").alias("segment"), F.col("actual_start").alias("seg_start"),
                 F.col("actual_end").alias("seg_end"), late.alias("is_late")),
    )
    return (timeline.select("batch_src_id", F.inline(segs))
            .filter(F.col("seg_start").isNotNull() & F.col("seg_end").isNotNull()))


def sensor_by_machine(fact_sensor_named: DataFrame, date=None, metric=None) -> DataFrame:
    from plantline.functions.calendar import date_key
    f = fact_sensor_named
    if date is not None:
        import datetime as dt
        d = dt.date.fromisoformat(str(date)[:10])
        f = f.filter(F.col("date_id") == F.lit(d.year * 10000 + d.month * 100 + d.day))
    if metric is not None:
        f = f.filter(F.col("metric_name") == F.lit(metric))
    return f.select("date_id", "metric_name", "machine_code", "window_start", "window_end",
                    "avg_value", "min_value", "max_value").orderBy("window_start", "machine_code")


def sensor_history(fact_sensor_named: DataFrame, as_of, lookback_days: int = 30,
                   machine_code=None, metric_name=None) -> DataFrame:
    """(ds, y) per series over the ``lookback_days`` dates ending with ``as_of``."""
    import datetime as dt
    a = dt.date.fromisoformat(str(as_of)[:10])
    first = a - dt.timedelta(days=lookback_days - 1)
    f = fact_sensor_named.filter(
        (F.col("date_id") >= F.lit(first.year * 10000 + first.month * 100 + first.day))
        & (F.col("date_id") <= F.lit(a.year * 10000 + a.month * 100 + a.day)))
    if machine_code is not None:
        f = f.filter(F.col("machine_code") == machine_code)
    if metric_name is not None:
        f = f.filter(F.col("metric_name") == metric_name)
    return f.select("machine_code", "metric_name", F.col("window_start").alias("ds"),
                    F.col("avg_value").cast("double").alias("y")).orderBy("machine_code", "metric_name", "ds")


def metrics_for_machine(machines: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """Per machine: metrics assigned to it plus those shared by all machines.

    Each machine looks up its own code and NULL, the code of shared metrics,
    so one null-safe equi-join finds both.
    """
    codes = machines.select("machine_code").distinct().select(
        "machine_code", F.explode(F.array_distinct(F.array("machine_code", F.lit(None)))).alias("assigned_to"))
    metrics = dim_metric.select(F.col("machine_code").alias("metric_of"), "metric_id", "metric_name", "unit")
    return codes.join(metrics, F.col("assigned_to").eqNullSafe(F.col("metric_of"))).select(
        "machine_code", "metric_id", "metric_name", "unit")


def filter_values(fact_production: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Sorted selector choices: order ids (numerically) and machine codes."""
    from plantline.operators.ranking import row_positions
    orders = fact_production.select(F.col("order_src_id").alias("v")).filter("v IS NOT NULL").distinct()
    o = row_positions(orders, ["v"]).select(F.lit("order_id").alias("kind"),
                                           F.col("v").cast("string").alias("value"), "position")
    machines = dim_machine.select(F.col("machine_code").alias("v")).filter("v IS NOT NULL").distinct()
    m = row_positions(machines, ["v"]).select(F.lit("machine_code").alias("kind"),
                                             F.col("v").alias("value"), "position")
    return o.unionByName(m)


def available_metrics(dim_metric: DataFrame) -> DataFrame:
    """The metric catalogue as the sensor page lists it, by id."""
    return dim_metric.select("metric_id", "metric_name", "unit", "machine_code", "description").orderBy("metric_id")


def downtime_pareto(fact_downtime: DataFrame, dim_machine: DataFrame, dim_line: DataFrame,
                    period: str | None = None, as_of=None) -> DataFrame:
    """Unplanned stops and their minutes per reason, machine type and line, largest first.

    Shares are rounded half to even on whole hundredths of a minute. The
    total is a window over the groups, whose number the master data bound.
    """
    stops = in_period(fact_downtime, period, as_of).filter(F.col("is_planned") == "N")
    rows = (stops.join(dim_machine.select("machine_id", "machine_type"), "machine_id")
            .groupBy("reason_code", "machine_type", "line_id")
            .agg(F.count(F.lit(1)).alias("stop_count"), F.coalesce(F.sum("duration_min"), F.lit(0)).cast("decimal(18,2)").alias("downtime_min"))
            .join(dim_line.select("line_id", "line_name"), "line_id"))
    part = (F.col("downtime_min") * 100).cast("decimal(18,0)")
    total = F.sum(part).over(Window.partitionBy()).cast("decimal(18,0)")
    share = F.when(total > 0, F.bround(part * 100 / total, 2).cast("double")).otherwise(0.0)
    return rows.select("reason_code", "machine_type", "line_id", "line_name", "stop_count", "downtime_min",
                       share.alias("pct_of_total")).orderBy(F.desc("downtime_min"), "reason_code", "machine_type", "line_id")


def sensor_daily_profile(history: DataFrame) -> DataFrame:
    """Mean and spread of each series' windows by hour of day."""
    return history.groupBy("machine_code", "metric_name", F.hour("ds").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n_windows"), F.avg("y").alias("mean_value"),
        F.coalesce(F.stddev_samp("y"), F.lit(0.0)).alias("std_value")).orderBy("machine_code", "metric_name", "hour_of_day")
