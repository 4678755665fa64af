"""Data-quality checks: the source's NOT NULL, CHECK, key and reference
rules as Spark aggregations. Parquet enforces none of them, so they run
before facts are loaded.

Each check is one pass over its table: rule conditions become
``count_if`` aggregates, keys become grouped counts and references become
anti-joins. A rule whose condition is NULL passes, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (table, rule, condition that must hold). Rules over the folded batch
# table are marked with the table name "production_batch" and evaluated on
# the fold's output.
ROW_RULES = [
    ("production_order", "qty_ordered_pos", "qty_ordered > 0"),
    ("production_order", "plan_window", "planned_end > planned_start"),
    ("production_batch", "qty_planned_pos", "qty_planned > 0"),
    ("production_batch", "qty_out_nonneg", "qty_out >= 0"),
    ("production_batch", "time_order", "end_time > start_time"),
    ("qc_record", "qty_inspected_pos", "qty_inspected > 0"),
    ("qc_record", "counts_add_up", "qty_passed + qty_failed = qty_inspected"),
    ("qc_record", "counts_nonneg", "qty_passed >= 0 AND qty_failed >= 0"),
    ("qc_defect", "qty_affected_pos", "qty_affected > 0"),
    ("downtime_event", "time_order", "end_ts > start_ts"),
    ("defect_type", "severity_range", "severity BETWEEN 1 AND 5"),
    ("defect_type", "no_self_parent", "parent_code <> defect_code"),
    ("battery_model", "active_flag", "is_active IN ('Y', 'N')"),
    ("event_reason", "planned_flag", "is_planned IN ('Y', 'N')"),
]
FOLDED_RULES = [
    ("production_batch", "closed_has_start", "end_time IS NULL OR start_time IS NOT NULL"),
]

UNIQUE_KEYS = [
    ("production_line", ["line_id"]), ("machine", ["machine_id"]), ("machine", ["machine_code"]),
    ("battery_model", ["model_id"]), ("battery_model", ["model_code"]), ("defect_type", ["defect_code"]),
    ("event_reason", ["reason_code"]), ("production_order", ["order_id"]), ("production_batch", ["batch_id"]),
    ("batch_status_event", ["event_id"]), ("batch_status_event", ["batch_id", "event_ts"]),
    ("qc_record", ["qc_id"]), ("qc_defect", ["qc_id", "defect_code"]), ("downtime_event", ["event_id"]),
]

REFERENCES = [
    ("machine", "line_id", "production_line", "line_id"),
    ("production_order", "model_id", "battery_model", "model_id"),
    ("production_batch", "order_id", "production_order", "order_id"),
    ("production_batch", "line_id", "production_line", "line_id"),
    ("batch_status_event", "batch_id", "production_batch", "batch_id"),
    ("batch_status_event", "reason_code", "event_reason", "reason_code"),
    ("qc_record", "batch_id", "production_batch", "batch_id"),
    ("qc_defect", "qc_id", "qc_record", "qc_id"),
    ("qc_defect", "defect_code", "defect_type", "defect_code"),
    ("defect_type", "parent_code", "defect_type", "defect_code"),
    ("downtime_event", "machine_id", "machine", "machine_id"),
    ("downtime_event", "batch_id", "production_batch", "batch_id"),
    ("downtime_event", "reason_code", "event_reason", "reason_code"),
]


def _violated(cond: str):
    return F.expr(f"NOT ({cond})")


def rule_counts(tables: dict[str, DataFrame], rules) -> DataFrame:
    """One row per (table, rule) with the rows violating it; one scan per table."""
    parts = []
    by_table: dict[str, list] = {}
    for t, r, c in rules:
        by_table.setdefault(t, []).append((r, c))
    for t, rs in by_table.items():
        agg = tables[t].agg(*[F.count_if(F.coalesce(_violated(c), F.lit(False))).alias(r) for r, c in rs])
        stack = ", ".join(f"'{r}', `{r}`" for r, _ in rs)
        parts.append(agg.selectExpr(f"'{t}' AS table_name", f"stack({len(rs)}, {stack}) AS (rule, violations)"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


def rule_violations(tables: dict[str, DataFrame], rules) -> DataFrame:
    """Violating rows as (table_name, rule, row_json) for a quarantine output."""
    parts = []
    for t, r, c in rules:
        df = tables[t]
        parts.append(df.filter(F.coalesce(_violated(c), F.lit(False))).select(
            F.lit(t).alias("table_name"), F.lit(r).alias("rule"),
            F.to_json(F.struct(*df.columns)).alias("row_json")))
    return reduce(DataFrame.unionByName, parts)


def unique_key_counts(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Per key: values held by more than one row, and the rows beyond the first."""
    parts = []
    for t, cols in keys:
        df = tables[t].select(*cols).dropna()
        g = df.groupBy(*cols).count().filter(F.col("count") > 1)
        parts.append(g.agg(F.count(F.lit(1)).alias("duplicate_keys"),
                           F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("excess_rows"))
                     .select(F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                             F.col("duplicate_keys").cast("bigint"), F.col("excess_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def orphans(tables: dict[str, DataFrame], refs=REFERENCES):
    """(counts, rows): child rows whose non-NULL key matches no parent."""
    counts, rows = [], []
    for ct, ck, pt, pk in refs:
        child = tables[ct]
        parent = tables[pt].select(F.col(pk).alias("__k")).distinct()
        bad = child.filter(F.col(ck).isNotNull()).join(parent, F.col(ck) == F.col("__k"), "left_anti")
        name_c, name_p = f"{ct}.{ck}", f"{pt}.{pk}"
        counts.append(bad.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))
                      .select(F.lit(name_c).alias("child"), F.lit(name_p).alias("parent"), "orphan_rows"))
        rows.append(bad.select(F.lit(name_c).alias("child"), F.lit(name_p).alias("parent"),
                               F.to_json(F.struct(*child.columns)).alias("row_json")))
    return reduce(DataFrame.unionByName, counts), reduce(DataFrame.unionByName, rows)


def unknown_sensor_names(points: DataFrame, metric_names: DataFrame, machine_codes: DataFrame,
                         measurement: str = "line_telemetry") -> DataFrame:
    """Distinct metric names and machine codes the dimensions do not know,
    with the rows carrying each. Counting is a grouped aggregate on the
    name (map-side combined), then an anti-join with the small dimension."""
    p = points.filter(F.col("measurement") == measurement)
    metric = (p.filter(F.col("metric_name").isNotNull()).groupBy(F.col("metric_name").alias("name")).count()
              .join(metric_names.select(F.col("metric_name").alias("name")), "name", "left_anti")
              .select(F.lit("metric").alias("kind"), "name", F.col("count").alias("n_rows")))
    machine = (p.filter(F.col("machine_code").isNotNull()).groupBy(F.col("machine_code").alias("name")).count()
               .join(machine_codes.select(F.col("machine_code").alias("name")), "name", "left_anti")
               .select(F.lit("machine").alias("kind"), "name", F.col("count").alias("n_rows")))
    return metric.unionByName(machine)


def audit_tables(spark: SparkSession, readers: dict, expected: list[str]) -> DataFrame:
    """Which expected tables can be read, and their row counts (one job)."""
    parts, absent = [], []
    for name in expected:
        try:
            df = readers[name]()
            df.schema
        except Exception:
            absent.append(name)
            continue
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"))
    if absent:
        parts.append(spark.createDataFrame([(n, False, None) for n in absent],
                                           "table_name string, present boolean, row_count bigint"))
    return reduce(DataFrame.unionByName, parts)
