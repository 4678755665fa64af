"""Data-quality and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.jobs.analytics import schedule_adherence
from plantline.jobs.warehouse import _wh, sync_dim_machine_into
from plantline.operators.fold import fold_batch_status
from plantline.plans import quality as Q
from plantline.plans.dimensions import seed_dim_metric
from plantline.sources.schemas import SOURCE_TABLES
from plantline.sources.export import export_json_lines, json_objects
from plantline.sources.tables import Sources, source_path


def _tables(src: Sources, names) -> dict[str, DataFrame]:
    return {n: getattr(src, n) for n in names}


def check_source_rows(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Violations per table and rule; violating rows go to a quarantine table."""
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    names = {t for t, _, _ in Q.ROW_RULES}
    tables = _tables(src, names)
    folded = {"production_batch": fold_batch_status(src.production_batch, src.batch_status_event)}
    wh.overwrite(Q.rule_violations(tables, Q.ROW_RULES).unionByName(Q.rule_violations(folded, Q.FOLDED_RULES)),
                 "quarantine_source_rows")
    return Q.rule_counts(tables, Q.ROW_RULES).unionByName(Q.rule_counts(folded, Q.FOLDED_RULES))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return Q.unique_key_counts(_tables(src, {t for t, _ in Q.UNIQUE_KEYS}))


def check_references(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    names = {r[0] for r in Q.REFERENCES} | {r[2] for r in Q.REFERENCES}
    counts, rows = Q.orphans(_tables(src, names))
    wh.overwrite(rows, "quarantine_references")
    return counts


def check_sensor_names(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    dim_machine = sync_dim_machine_into(spark, src, wh)[0]
    return Q.unknown_sensor_names(src.sensor_points, seed_dim_metric(spark), dim_machine)


def audit_tables(spark: SparkSession, source_dir: str, expected=SOURCE_TABLES) -> DataFrame:
    """Presence and row count of each expected table; absent ones are reported."""
    def reader(name):
        return lambda: spark.read.parquet(source_path(source_dir, name))
    return Q.audit_tables(spark, {n: reader(n) for n in expected}, list(expected))


def export_adherence_json(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Schedule adherence rows as JSON objects, also written one per line."""
    wh = _wh(spark, warehouse)
    rows = schedule_adherence(spark, source_dir)
    out = json_objects(rows, key="batch_src_id")
    export_json_lines(out, wh.path("export/schedule_adherence"))
    return out
