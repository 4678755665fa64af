"""Warehouse jobs: staging extracts, dimension merges and fact loads.

Each job reads the operational tables under ``source_dir`` and writes into
a :class:`~plantline.sources.warehouse.Warehouse` (a fresh one in the
shared work folder unless one is passed). Jobs return the table they
wrote, read back, or a small report of row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators.fold import fold_batch_status as fold
from plantline.operators.intervals import point_in_interval
from plantline.operators.lookup import missing_keys, shuffled
from plantline.operators.sensors import sensor_windows as window_points
from plantline.plans import dimensions as D
from plantline.plans import facts as P
from plantline.sources.tables import Sources, with_lineage
from plantline.sources.warehouse import Warehouse, with_part

OPERATIONAL_SOURCE = "operational"
TELEMETRY_SOURCE = "telemetry"
DEFAULT_RUN_ID = "manual"

# Default load window: the plant's current reporting season.
LOAD_START = "2026-03-01"
LOAD_END = "2026-06-01"

FACTS = ("fact_production", "fact_quality", "fact_defect", "fact_downtime", "fact_sensor")


def _wh(spark: SparkSession, warehouse) -> Warehouse:
    if warehouse is None:
        return Warehouse.fresh(spark)
    if isinstance(warehouse, str):
        return Warehouse(spark, warehouse)
    return warehouse


def _report(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------- dimensions

def _existing(wh: Warehouse, table: str):
    return wh.read(table) if wh.exists(table) else None


def _merge_and_write(wh: Warehouse, table: str, merged: DataFrame, stats: DataFrame):
    st = stats.first()
    merged = wh.materialize(merged, table)
    out = wh.overwrite(merged, table)
    return out, int(st["inserted"]), int(st["updated"])


def sync_dim_line_into(spark, src: Sources, wh: Warehouse):
    merged, stats = D.sync_dim_line(src.production_line, _existing(wh, "dim_line"))
    return _merge_and_write(wh, "dim_line", merged, stats)


def sync_dim_model_into(spark, src: Sources, wh: Warehouse):
    merged, stats = D.sync_dim_battery_model(src.battery_model, _existing(wh, "dim_battery_model"))
    return _merge_and_write(wh, "dim_battery_model", merged, stats)


def sync_dim_machine_into(spark, src: Sources, wh: Warehouse):
    dim_line = wh.read("dim_line") if wh.exists("dim_line") else sync_dim_line_into(spark, src, wh)[0]
    merged, stats = D.sync_dim_machine(src.machine, dim_line, _existing(wh, "dim_machine"))
    return _merge_and_write(wh, "dim_machine", merged, stats)


def sync_dim_line(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Type-1 merge of production lines into ``dim_line``; keys survive resyncs."""
    return sync_dim_line_into(spark, Sources(spark, source_dir), _wh(spark, warehouse))[0]


def sync_dim_battery_model(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    return sync_dim_model_into(spark, Sources(spark, source_dir), _wh(spark, warehouse))[0]


def sync_dim_machine(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    return sync_dim_machine_into(spark, Sources(spark, source_dir), _wh(spark, warehouse))[0]


def sync_dimensions(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    """Nightly merge of lines, then models, then machines; row-count report."""
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    rows = []
    for name, fn in (("dim_line", sync_dim_line_into), ("dim_battery_model", sync_dim_model_into),
                     ("dim_machine", sync_dim_machine_into)):
        out, ins, upd = fn(spark, src, wh)
        rows.append((name, out.count(), ins, upd))
    return _report(spark, rows, "dim_name string, row_count bigint, inserted bigint, updated bigint")


def build_dim_defect_type(spark: SparkSession, source_dir: str, warehouse=None) -> DataFrame:
    wh = _wh(spark, warehouse)
    dim = D.build_dim_defect_type(spark, Sources(spark, source_dir).defect_type)
    return wh.overwrite(dim, "dim_defect_type")


def seed_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Write the seeded dimensions (calendar, shifts, metrics) if missing."""
    if not wh.exists("dim_date"):
        wh.overwrite(D.dim_date(spark), "dim_date")
    if not wh.exists("dim_shift"):
        wh.overwrite(D.dim_shift(spark), "dim_shift")
    if not wh.exists("dim_metric"):
        wh.overwrite(D.seed_dim_metric(spark), "dim_metric")


# --------------------------------------------------------------------------- derived views

def fold_batch_status(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return fold(src.production_batch, src.batch_status_event)


def downtime_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.downtime_durations(Sources(spark, source_dir).downtime_event)


def planned_batch_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return P.planned_batch_windows(src.production_batch, src.production_order)


def pending_inspections(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return P.pending_inspections(src.qc_record, fold(src.production_batch, src.batch_status_event))


def attach_downtime_batches(spark: SparkSession, source_dir: str, slot_minutes: int = 60) -> DataFrame:
    """Give each downtime event without a batch the lowest-id batch running
    on its machine's line when the stop began (both ends inclusive)."""
    src = Sources(spark, source_dir)
    ev = src.downtime_event.select("event_id", "machine_id", "start_ts", F.col("batch_id").alias("stored"))
    m = src.machine.select("machine_id", "line_id")
    ev = ev.join(m, "machine_id", "left")
    batches = fold(src.production_batch, src.batch_status_event).filter(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        F.col("batch_id").alias("cand"), "line_id", "start_time", "end_time")
    need = ev.filter(F.col("stored").isNull() & F.col("line_id").isNotNull())
    pairs = point_in_interval(need, batches, "start_ts", "start_time", "end_time", ["line_id"],
                              slot_minutes * 60_000_000)
    best = pairs.groupBy(need["event_id"]).agg(F.min("cand").alias("found"))
    out = ev.join(best, "event_id", "left")
    return out.select(
        "event_id", "machine_id", "start_ts",
        F.coalesce("stored", "found").alias("batch_id"),
        (F.col("stored").isNull() & F.col("found").isNotNull()).alias("attached"),
    )


# --------------------------------------------------------------------------- staging

def _stage(wh: Warehouse, table: str, df: DataFrame, src_system: str, run_id: str) -> DataFrame:
    """Replace a staging table; an empty extract leaves it empty."""
    return wh.overwrite(with_lineage(df, src_system, run_id), table)


def stage_batches(src: Sources, wh: Warehouse, start, end, src_system, run_id) -> DataFrame:
    rows = P.extract_production_batches(src.production_batch, src.batch_status_event, src.production_order,
                                        start, end)
    return _stage(wh, "stg_production_batch", rows, src_system, run_id)


def extract_production_batches(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                               src_system=OPERATIONAL_SOURCE, run_id=DEFAULT_RUN_ID, warehouse=None) -> DataFrame:
    return stage_batches(Sources(spark, source_dir), _wh(spark, warehouse), start, end, src_system, run_id)


def extract_qc_records(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                       src_system=OPERATIONAL_SOURCE, run_id=DEFAULT_RUN_ID, warehouse=None) -> DataFrame:
    src = Sources(spark, source_dir)
    return _stage(_wh(spark, warehouse), "stg_qc_record", P.extract_qc_records(src.qc_record, start, end),
                  src_system, run_id)


def extract_qc_defects(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                       src_system=OPERATIONAL_SOURCE, run_id=DEFAULT_RUN_ID, warehouse=None) -> DataFrame:
    src = Sources(spark, source_dir)
    rows = P.extract_qc_defects(src.qc_defect, src.qc_record, start, end)
    return _stage(_wh(spark, warehouse), "stg_qc_defect", rows, src_system, run_id)


def extract_downtime_events(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                            src_system=OPERATIONAL_SOURCE, run_id=DEFAULT_RUN_ID, warehouse=None) -> DataFrame:
    src = Sources(spark, source_dir)
    rows = P.extract_downtime_events(src.downtime_event, src.machine, src.event_reason, start, end)
    return _stage(_wh(spark, warehouse), "stg_downtime_event", rows, src_system, run_id)


def stage_operational_window(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                             src_system=OPERATIONAL_SOURCE, run_id=DEFAULT_RUN_ID, warehouse=None) -> DataFrame:
    """Run the four operational extracts for one window; staged row counts."""
    wh = _wh(spark, warehouse)
    kw = dict(start=start, end=end, src_system=src_system, run_id=run_id, warehouse=wh)
    rows = [
        ("stg_production_batch", extract_production_batches(spark, source_dir, **kw).count()),
        ("stg_qc_record", extract_qc_records(spark, source_dir, **kw).count()),
        ("stg_qc_defect", extract_qc_defects(spark, source_dir, **kw).count()),
        ("stg_downtime_event", extract_downtime_events(spark, source_dir, **kw).count()),
    ]
    return _report(spark, rows, "table_name string, row_count bigint")


def stage_master_data(spark: SparkSession, source_dir: str, src_system=OPERATIONAL_SOURCE,
                      run_id=DEFAULT_RUN_ID, warehouse=None) -> DataFrame:
    """Snapshot lines, models and machines into staging with lineage."""
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    model_cols = [c for c in src.battery_model.columns if c not in ("casing_part_no", "cover_part_no")]
    staged = {
        "stg_line": src.production_line,
        "stg_battery_model": src.battery_model.select(*model_cols),
        "stg_machine": src.machine.withColumn("is_active", F.lit("Y")),
    }
    rows = [(name, _stage(wh, name, df, src_system, run_id).count()) for name, df in staged.items()]
    return _report(spark, rows, "table_name string, row_count bigint")


def sensor_windows(spark: SparkSession, source_dir: str, minutes: int = 15) -> DataFrame:
    """15-minute windows over all telemetry of the line measurement."""
    return window_points(Sources(spark, source_dir).sensor_points, minutes)


class UnknownSensorNames(ValueError):
    """Telemetry carries machine codes or metric names the dimensions lack."""


def require_known_names(src: Sources, wh: Warehouse, dim_metric: DataFrame, start, end) -> None:
    """Raise, before anything is written, when telemetry of the range has a
    name that the dimensions lack; the error lists every such name."""
    dim_machine = _existing(wh, "dim_machine")
    if dim_machine is None:
        dim_line = _existing(wh, "dim_line")
        dim_line = D.sync_dim_line(src.production_line, None)[0] if dim_line is None else dim_line
        dim_machine = D.sync_dim_machine(src.machine, dim_line, None)[0]
    names = P.staged_sensor_windows(src.sensor_points, start, end).select("machine_code", "metric_name").distinct()
    bad_m = missing_keys(names, dim_machine, "machine_code", "machine_code").orderBy("machine_code").collect()
    bad_k = missing_keys(names, dim_metric, "metric_name", "metric_name").orderBy("metric_name").collect()
    if bad_m or bad_k:
        raise UnknownSensorNames(f"unknown machine codes {[r[0] for r in bad_m]}; "
                                 f"unknown metric names {[r[0] for r in bad_k]}")


def stage_sensor_windows(spark, src: Sources, wh: Warehouse, start, end, on_unknown, src_system, run_id):
    dim_metric = wh.read("dim_metric") if wh.exists("dim_metric") else D.seed_dim_metric(spark)
    if on_unknown == "fail":
        require_known_names(src, wh, dim_metric, start, end)
    dim_machine = wh.read("dim_machine") if wh.exists("dim_machine") else sync_dim_machine_into(spark, src, wh)[0]
    windows = wh.materialize(P.staged_sensor_windows(src.sensor_points, start, end), "sensor_windows")
    known, unknown = P.split_known_names(windows, dim_machine, dim_metric)
    if on_unknown != "fail":
        keys = ["machine_code", "metric_name", "window_start"]
        wh.replace_by_key("rej_sensor_agg", with_part(with_lineage(unknown, src_system, run_id), *keys), keys,
                          delete_keys=windows, partition_by="part", place=lambda k: with_part(k, *keys))
    return _stage(wh, "stg_sensor_agg", known, src_system, run_id)


def extract_sensor_windows(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                           on_unknown: str = "fail", src_system=TELEMETRY_SOURCE, run_id=DEFAULT_RUN_ID,
                           warehouse=None) -> DataFrame:
    """Window a telemetry range, check names, and stage the aggregates."""
    return stage_sensor_windows(spark, Sources(spark, source_dir), _wh(spark, warehouse), start, end,
                                on_unknown, src_system, run_id)


def extract_known_sensor_windows(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                                 warehouse=None) -> DataFrame:
    """Stage the windows of known names and set those of unknown names aside in ``rej_sensor_agg``."""
    return extract_sensor_windows(spark, source_dir, start, end, "quarantine", warehouse=warehouse)


# --------------------------------------------------------------------------- fact loads

def _dims(spark, src: Sources, wh: Warehouse):
    if not wh.exists("dim_line"):
        sync_dim_line_into(spark, src, wh)
    if not wh.exists("dim_battery_model"):
        sync_dim_model_into(spark, src, wh)
    if not wh.exists("dim_machine"):
        sync_dim_machine_into(spark, src, wh)
    if not wh.exists("dim_defect_type"):
        wh.overwrite(D.build_dim_defect_type(spark, src.defect_type), "dim_defect_type")
    seed_dimensions(spark, wh)
    return {n: wh.read(n) for n in ("dim_line", "dim_battery_model", "dim_machine", "dim_defect_type", "dim_metric",
                                    "dim_shift")}


def load_production(spark, src: Sources, wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Reload every closed batch of the orders the staged batches touch."""
    d = _dims(spark, src, wh)
    # Stored, since the checks, the rejects and the facts all read it.
    rows = wh.materialize(P.batches_of_orders(src.production_batch, src.batch_status_event, src.production_order,
                                              staged.select("order_id")), "closed_batches")
    P.check_production_keys(rows, d["dim_line"], d["dim_battery_model"])
    facts, rejects = P.build_fact_production(rows, d["dim_line"], d["dim_battery_model"])
    wh.replace_by_key("rej_fact_production", with_part(rejects, "batch_id"), ["batch_id"],
                      delete_keys=rows.select("batch_id"), partition_by="part", place=lambda k: with_part(k, "batch_id"))
    return wh.replace_by_key("fact_production", facts.select(*P.PRODUCTION_COLUMNS), ["batch_src_id"])


def load_quality(spark, src: Sources, wh: Warehouse, staged_qc: DataFrame, reloaded_batches: DataFrame):
    """Load staged inspections plus those of batches reloaded now (an
    inspection can land in an earlier window than its batch closes)."""
    d = _dims(spark, src, wh)
    retry = src.qc_record.join(shuffled(reloaded_batches.select(F.col("batch_src_id").alias("batch_id"))), "batch_id",
                               "left_semi")
    qc = staged_qc.select(*src.qc_record.columns).unionByName(retry).dropDuplicates(["qc_id"])
    inspected = shuffled(qc.select("batch_id").distinct())
    loadable = P.loadable_batches(src.production_batch.join(inspected, "batch_id", "left_semi"),
                                  src.batch_status_event.join(inspected, "batch_id", "left_semi"),
                                  d["dim_line"], d["dim_battery_model"], src.production_order)
    facts = P.build_fact_quality(qc, loadable).select(*P.QUALITY_COLUMNS)
    return wh.replace_by_key("fact_quality", facts, ["qc_src_id"])


def load_defects(spark, src: Sources, wh: Warehouse, loaded_quality: DataFrame):
    """Replace the defect rows of every inspection loaded in this run as a
    group, so an inspection corrected to no defects loses its old rows."""
    d = _dims(spark, src, wh)
    facts = P.build_fact_defect(src.qc_defect, loaded_quality, d["dim_defect_type"]).select(*P.DEFECT_COLUMNS)
    keys = loaded_quality.select("qc_src_id")
    return wh.replace_by_key("fact_defect", facts, ["qc_src_id"], delete_keys=keys)


def load_downtime(spark, src: Sources, wh: Warehouse, staged: DataFrame):
    d = _dims(spark, src, wh)
    events = src.downtime_event.join(shuffled(staged.select("event_id")), "event_id", "left_semi")
    P.check_downtime_keys(events, d["dim_machine"], src.event_reason)
    facts = P.build_fact_downtime(events, src.event_reason, d["dim_machine"]).select(*P.DOWNTIME_COLUMNS)
    return wh.replace_by_key("fact_downtime", facts, ["event_src_id"])


def load_sensor(spark, src: Sources, wh: Warehouse, staged: DataFrame):
    d = _dims(spark, src, wh)
    facts = P.build_fact_sensor(staged.select(*P.SENSOR_STAGE_COLUMNS), d["dim_machine"], d["dim_metric"])
    return wh.replace_by_key("fact_sensor", facts.select(*P.SENSOR_COLUMNS), P.SENSOR_KEYS, place=P.date_of_window)


def load_fact_production(spark: SparkSession, source_dir: str, start=None, end=None, warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    staged = stage_batches(src, wh, start, end, OPERATIONAL_SOURCE, DEFAULT_RUN_ID)
    return load_production(spark, src, wh, staged)


def load_fact_quality(spark: SparkSession, source_dir: str, start=None, end=None, warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    staged_b = stage_batches(src, wh, start, end, OPERATIONAL_SOURCE, DEFAULT_RUN_ID)
    prod = load_production(spark, src, wh, staged_b)
    qc = _stage(wh, "stg_qc_record", P.extract_qc_records(src.qc_record, start, end), OPERATIONAL_SOURCE,
                DEFAULT_RUN_ID)
    return load_quality(spark, src, wh, qc, prod)


def load_fact_defect(spark: SparkSession, source_dir: str, start=None, end=None, warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    quality = load_fact_quality(spark, source_dir, start, end, wh)
    return load_defects(spark, src, wh, quality)


def load_fact_downtime(spark: SparkSession, source_dir: str, start=None, end=None, warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    staged = P.extract_downtime_events(src.downtime_event, src.machine, src.event_reason, start, end)
    staged = _stage(wh, "stg_downtime_event", staged, OPERATIONAL_SOURCE, DEFAULT_RUN_ID)
    return load_downtime(spark, src, wh, staged)


def load_fact_sensor(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                     warehouse=None) -> DataFrame:
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    staged = stage_sensor_windows(spark, src, wh, start, end, "quarantine", TELEMETRY_SOURCE, DEFAULT_RUN_ID)
    return load_sensor(spark, src, wh, staged)


def load_all_facts(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END,
                   warehouse=None, run_id=DEFAULT_RUN_ID) -> DataFrame:
    """Stage one window, then load all five facts, each committed on its own.

    Loads replace by business key, so loading a window twice, or a range
    split into consecutive windows, converges to one load of the range.
    """
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    staged_b = stage_batches(src, wh, start, end, OPERATIONAL_SOURCE, run_id)
    staged_q = _stage(wh, "stg_qc_record", P.extract_qc_records(src.qc_record, start, end),
                      OPERATIONAL_SOURCE, run_id)
    _stage(wh, "stg_qc_defect", P.extract_qc_defects(src.qc_defect, src.qc_record, start, end),
           OPERATIONAL_SOURCE, run_id)
    staged_d = _stage(wh, "stg_downtime_event",
                      P.extract_downtime_events(src.downtime_event, src.machine, src.event_reason, start, end),
                      OPERATIONAL_SOURCE, run_id)
    staged_s = stage_sensor_windows(spark, src, wh, start, end, "quarantine", TELEMETRY_SOURCE, run_id)
    prod = load_production(spark, src, wh, staged_b)
    reloaded = prod.join(shuffled(staged_b.select(F.col("order_id").alias("order_src_id")).distinct()), "order_src_id",
                         "left_semi")
    quality = load_quality(spark, src, wh, staged_q, reloaded)
    loaded_q = quality.join(
        shuffled(staged_q.select(F.col("qc_id").alias("qc_src_id")).unionByName(
            reloaded.join(shuffled(src.qc_record.select(F.col("batch_id").alias("batch_src_id"),
                                                        F.col("qc_id").alias("qc_src_id"))), "batch_src_id")
            .select("qc_src_id")).distinct()), "qc_src_id", "left_semi")
    load_defects(spark, src, wh, loaded_q)
    load_downtime(spark, src, wh, staged_d)
    load_sensor(spark, src, wh, staged_s)
    rows = [(n, wh.read(n).count()) for n in FACTS]
    return _report(spark, rows, "fact_name string, row_count bigint")
