"""Dimension builds: seeded calendars and catalogues, the defect hierarchy,
and type-1 merges of lines, models and machines that keep surrogate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.functions import rules
from plantline.functions.calendar import date_key
from plantline.operators.merge import merge_dimension
from plantline.sources.warehouse import ensure_checkpoint_dir

DIM_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("line_src_id", T.LongType()),
    T.StructField("line_code", T.StringType()), T.StructField("line_name", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("process_type", T.StringType()),
    T.StructField("is_active", T.StringType()),
])

DIM_MODEL_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()), T.StructField("model_src_id", T.LongType()),
    T.StructField("model_code", T.StringType()), T.StructField("model_name", T.StringType()),
    T.StructField("spec_plate_count", T.LongType()), T.StructField("spec_weight_kg", T.DecimalType(5, 2)),
    T.StructField("spec_terminal_type", T.StringType()),
    T.StructField("dim_length_mm", T.DecimalType(6, 1)), T.StructField("dim_width_mm", T.DecimalType(6, 1)),
    T.StructField("dim_height_mm", T.DecimalType(6, 1)),
    T.StructField("capacity_class", T.StringType()), T.StructField("chemistry", T.StringType()),
    T.StructField("is_active", T.StringType()),
])

DIM_MACHINE_SCHEMA = T.StructType([
    T.StructField("machine_id", T.LongType()), T.StructField("machine_src_id", T.LongType()),
    T.StructField("machine_code", T.StringType()), T.StructField("machine_type", T.StringType()),
    T.StructField("sequence_position", T.LongType()), T.StructField("line_id", T.LongType()),
    T.StructField("line_name", T.StringType()), T.StructField("install_date", T.DateType()),
    T.StructField("is_active", T.StringType()),
])

DIM_METRIC_SCHEMA = T.StructType([
    T.StructField("metric_id", T.LongType()), T.StructField("metric_name", T.StringType()),
    T.StructField("unit", T.StringType()), T.StructField("machine_code", T.StringType()),
    T.StructField("normal_min", T.DecimalType(12, 4)), T.StructField("normal_max", T.DecimalType(12, 4)),
    T.StructField("critical_threshold", T.DecimalType(12, 4)), T.StructField("description", T.StringType()),
])

# The plant's sensor metric catalogue: id, name, unit, assigned machine code
# (None: reported by every machine), normal range, critical threshold and
# description. Names must equal the metric names in telemetry exactly.
METRIC_CATALOGUE = [
    (1, "temperature_c", "celsius", None, 25, 70, 80, "Temperature at the machine"),
    (2, "machine_state_num", "binary", None, 0, 1, None, "1 while the machine runs, else 0"),
    (3, "cycle_count", "count", None, 0, 900, None, "Running counter of work cycles"),
    (4, "vibration_g", "g-force", None, 0, 3, 5, "Strength of vibration, in multiples of gravity"),
    (5, "current_a", "ampere", None, 0, 50, 60, "Current drawn by the welder"),
    (6, "voltage_v", "volt", None, 220, 240, 250, "Voltage across the welder"),
]

METRIC_NAMES = [m[1] for m in METRIC_CATALOGUE]

# Shift calendar: id, code, name, start h:m, end h:m, crosses midnight.
SHIFTS = [
    (1, "DAY", "Day Shift", 7, 30, 16, 30, "N"),
    (2, "NIGHT", "Night Shift", 17, 30, 6, 30, "Y"),
]


def seed_dim_metric(spark: SparkSession, catalogue=None) -> DataFrame:
    """The metric dimension from a catalogue (default: the plant's six metrics)."""
    from decimal import Decimal

    def d(v):
        return None if v is None else Decimal(v)

    rows = [(i, n, u, m, d(lo), d(hi), d(c), desc) for i, n, u, m, lo, hi, c, desc in (catalogue or METRIC_CATALOGUE)]
    return spark.createDataFrame(rows, DIM_METRIC_SCHEMA)


def dim_shift(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SHIFTS, (
        "shift_id long, shift_code string, shift_name string, start_hour long, start_minute long, "
        "end_hour long, end_minute long, crosses_midnight string"))


def dim_date(spark: SparkSession, start: str = "2024-01-01", end: str = "2028-12-31") -> DataFrame:
    """One row per calendar day; weekend is ISO day 6 or 7; no holidays seeded."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end)))).alias("full_date"))
    iso_dow = F.dayofweek("full_date")  # 1 = Sunday
    iso_dow = F.when(iso_dow == 1, 7).otherwise(iso_dow - 1)
    return days.select(
        date_key("full_date").alias("date_id"), "full_date",
        F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month_number"), F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_number"), F.dayofmonth("full_date").alias("day_of_month"),
        iso_dow.alias("day_of_week"), F.date_format("full_date", "EEEE").alias("day_name"),
        F.when(iso_dow >= 6, "Y").otherwise("N").alias("is_weekend"), F.lit("N").alias("is_holiday"),
    )


def defect_levels(defect_types: DataFrame, steps_per_pass: int = 6) -> DataFrame:
    """Depth of every code in the defect tree, following parents upward.

    Each row walks its ancestor chain by joins with the code table,
    ``steps_per_pass`` steps per pass. A row ends at a root
    (level = steps + 1), at a parent that does not exist (NULL), or, after
    more steps than there are codes, inside a loop (NULL). One check job per
    pass decides whether another pass is needed; deeper trees checkpoint
    between passes to keep the plan short.
    """
    nodes = defect_types.select(F.col("defect_code").alias("__c"), F.col("parent_code").alias("__p"))
    state = defect_types.select(
        "defect_code", F.col("defect_code").alias("cur"), F.lit(0).alias("steps"),
        F.lit(None).cast("int").alias("hierarchy_level"), F.lit(False).alias("done"))
    while True:
        for _ in range(steps_per_pass):
            j = state.join(nodes, F.col("cur") == F.col("__c"), "left")
            state = j.selectExpr(
                "defect_code",
                "CASE WHEN NOT done AND __c IS NOT NULL AND __p IS NOT NULL THEN __p ELSE cur END AS cur",
                "CASE WHEN NOT done AND __c IS NOT NULL AND __p IS NOT NULL THEN steps + 1 ELSE steps END AS steps",
                "CAST(CASE WHEN NOT done AND __c IS NOT NULL AND __p IS NULL THEN steps + 1 "
                "ELSE hierarchy_level END AS INT) AS hierarchy_level",
                "done OR __c IS NULL OR __p IS NULL AS done",
            )
        row = state.agg(F.count_if(~F.col("done")), F.max("steps"), F.count(F.lit(1))).first()
        pending, max_steps, n_codes = row[0], row[1] or 0, row[2]
        if not pending or max_steps > n_codes:
            break
        ensure_checkpoint_dir(state.sparkSession)
        state = state.checkpoint(eager=True)
    return state.select("defect_code", F.when(F.col("done"), F.col("hierarchy_level")).alias("hierarchy_level"))


def build_dim_defect_type(spark: SparkSession, defect_types: DataFrame) -> DataFrame:
    """Defect hierarchy with parent keys, depth and leaf flags.

    Depth follows parents to any depth (see :func:`defect_levels`); rows
    whose parent chain never reaches a root (a missing parent or a loop)
    get NULL level and NULL parent key. Ids number rows by (level, code),
    NULL levels last. A leaf is a code no row names as parent. Codes
    compare exactly.
    """
    from pyspark.sql import Window

    src = defect_types.select("defect_code", "parent_code", "description", "severity", "category")
    levels = defect_levels(src)
    parents = (src.select(F.col("parent_code").alias("defect_code")).filter("defect_code IS NOT NULL")
               .distinct().withColumn("__is_parent", F.lit(True)))
    w = Window.orderBy(F.col("hierarchy_level").asc_nulls_last(), F.col("defect_code"))
    numbered = (src.join(levels, "defect_code", "left").join(parents, "defect_code", "left")
                .withColumn("defect_id", F.row_number().over(w).cast("bigint")))
    ids = numbered.filter(F.col("hierarchy_level").isNotNull()).select(
        F.col("defect_code").alias("__pcode"), F.col("defect_id").alias("__pid"))
    out = numbered.join(ids, F.col("parent_code") == F.col("__pcode"), "left")
    return out.select(
        "defect_id", "defect_code",
        F.when(F.col("hierarchy_level").isNotNull(), F.col("__pid")).alias("parent_defect_id"),
        "parent_code", "hierarchy_level",
        F.when(F.col("__is_parent").isNull(), "Y").otherwise("N").alias("is_leaf"),
        "description", "severity", "category",
    )


def line_source_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("line_id").alias("line_src_id"),
        rules.line_code("line_id").alias("line_code"),
        F.col("name").alias("line_name"), "area",
        rules.process_type("name").alias("process_type"),
        F.lit("Y").alias("is_active"),
    )


def sync_dim_line(lines: DataFrame, existing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Type-1 merge of lines; ``process_type`` is set on insert only."""
    return merge_dimension(
        existing, line_source_rows(lines), "line_id", "line_src_id",
        update_cols=["line_code", "line_name", "area", "is_active"],
        insert_only_cols=["process_type"], columns=DIM_LINE_SCHEMA.names,
    )


def model_source_rows(models: DataFrame) -> DataFrame:
    return models.select(
        F.col("model_id").alias("model_src_id"), "model_code", F.col("name").alias("model_name"),
        "spec_plate_count", "spec_weight_kg", "spec_terminal_type",
        "dim_length_mm", "dim_width_mm", "dim_height_mm",
        rules.capacity_class("model_code").alias("capacity_class"),
        F.lit(rules.CHEMISTRY).alias("chemistry"), "is_active",
    )


def sync_dim_battery_model(models: DataFrame, existing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    cols = DIM_MODEL_SCHEMA.names
    return merge_dimension(
        existing, model_source_rows(models), "model_id", "model_src_id",
        update_cols=[c for c in cols if c not in ("model_id", "model_src_id")],
        insert_only_cols=[], columns=cols,
    )


def machine_source_rows(machines: DataFrame, dim_line: DataFrame) -> DataFrame:
    """Machines with their line resolved; machines on unknown lines are skipped."""
    dl = dim_line.select(F.col("line_src_id").alias("__lsrc"), F.col("line_id").alias("__dim_line_id"),
                         F.col("line_name"))
    return machines.join(dl, F.col("line_id") == F.col("__lsrc"), "inner").select(
        F.col("machine_id").alias("machine_src_id"), "machine_code", "machine_type", "sequence_position",
        F.col("__dim_line_id").alias("line_id"), "line_name", "install_date", F.lit("Y").alias("is_active"),
    )


def sync_dim_machine(machines: DataFrame, dim_line: DataFrame, existing: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    cols = DIM_MACHINE_SCHEMA.names
    return merge_dimension(
        existing, machine_source_rows(machines, dim_line), "machine_id", "machine_src_id",
        update_cols=[c for c in cols if c not in ("machine_id", "machine_src_id")],
        insert_only_cols=[], columns=cols,
    )
