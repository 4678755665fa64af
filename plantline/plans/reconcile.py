"""What became of each source row after a load, by comparison with the stored facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.sources.tables import ts_literal

OUTCOMES = ["LOADED", "OPEN", "OUT_OF_RANGE", "WAITING", "REJECTED", "LOST"]


def _outside(time: str, start, end) -> Column:
    t = F.col(time)
    bounds = [t < ts_literal(start)] if start is not None else []
    bounds += [t >= ts_literal(end)] if end is not None else []
    return bounds[0] | bounds[1] if len(bounds) == 2 else bounds[0] if bounds else F.lit(False)


def _judged(rows: DataFrame, fact: str, key: list[str], held: Column, **tests: Column) -> DataFrame:
    """fact_name, outcome and key of each row: the first outcome whose test holds, else LOST."""
    outcome = F.when(held, "LOADED")
    for name in OUTCOMES[1:-1]:
        outcome = outcome.when(tests.get(name.lower(), F.lit(False)), name)
    named = F.to_json(F.struct(*key))
    return rows.select(F.lit(fact).alias("fact_name"), outcome.otherwise("LOST").alias("outcome"), named.alias("source_key"))


def _held(keys: DataFrame, name: str) -> DataFrame:
    """Distinct keys with a flag column, so that a left join tells which rows have one."""
    return keys.distinct().withColumn(name, F.lit(True))


def production_outcomes(folded: DataFrame, fact_production: DataFrame, start, end) -> DataFrame:
    rows = folded.join(_held(fact_production.select(F.col("batch_src_id").alias("batch_id")), "held"), "batch_id", "left")
    return _judged(rows, "fact_production", ["batch_id"], F.col("held").isNotNull(), open=F.col("end_time").isNull(),
                   out_of_range=_outside("end_time", start, end), rejected=F.col("start_time").isNull())


def quality_outcomes(qc: DataFrame, fact_quality: DataFrame, fact_production: DataFrame, start, end) -> DataFrame:
    rows = (qc.join(_held(fact_quality.select(F.col("qc_src_id").alias("qc_id")), "held"), "qc_id", "left")
            .join(_held(fact_production.select(F.col("batch_src_id").alias("batch_id")), "has_batch"), "batch_id", "left"))
    return _judged(rows, "fact_quality", ["qc_id"], F.col("held").isNotNull(),
                   out_of_range=_outside("inspected_at", start, end), waiting=F.col("has_batch").isNull())


def defect_outcomes(defects: DataFrame, qc: DataFrame, fact_defect: DataFrame, fact_quality: DataFrame, dim_defect_type: DataFrame, start, end) -> DataFrame:
    leaves = dim_defect_type.filter("is_leaf = 'Y'").select("defect_code", "defect_id")
    rows = (defects.join(leaves, "defect_code", "left").join(qc.select("qc_id", "inspected_at"), "qc_id", "left")
            .join(_held(fact_defect.select(F.col("qc_src_id").alias("qc_id"), "defect_id"), "held"), ["qc_id", "defect_id"], "left")
            .join(_held(fact_quality.select(F.col("qc_src_id").alias("qc_id")), "has_inspection"), "qc_id", "left"))
    return _judged(rows, "fact_defect", ["qc_id", "defect_code"], F.col("held").isNotNull(), out_of_range=_outside("inspected_at", start, end),
                   waiting=F.col("has_inspection").isNull(), rejected=F.col("defect_id").isNull())


def downtime_outcomes(events: DataFrame, fact_downtime: DataFrame, start, end) -> DataFrame:
    rows = events.join(_held(fact_downtime.select(F.col("event_src_id").alias("event_id")), "held"), "event_id", "left")
    return _judged(rows, "fact_downtime", ["event_id"], F.col("held").isNotNull(), open=F.col("end_ts").isNull(),
                   out_of_range=_outside("end_ts", start, end))


def sensor_outcomes(windows: DataFrame, fact_sensor: DataFrame, dim_machine: DataFrame, dim_metric: DataFrame, start, end) -> DataFrame:
    keys = ["machine_id", "metric_id", "window_start"]
    rows = (windows.join(dim_machine.select("machine_code", "machine_id"), "machine_code", "left")
            .join(dim_metric.select("metric_name", "metric_id"), "metric_name", "left")
            .join(_held(fact_sensor.select(*keys), "held"), keys, "left"))
    return _judged(rows, "fact_sensor", ["machine_code", "metric_name", "window_start"], F.col("held").isNotNull(),
                   out_of_range=_outside("window_start", start, end), rejected=F.col("machine_id").isNull() | F.col("metric_id").isNull())
