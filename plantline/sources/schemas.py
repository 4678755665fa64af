"""Declared schemas of the operational source tables.

Sources are read with these schemas instead of inferring types, so a file
with a drifted type fails at the scan rather than deep inside a job.
Timestamps are zone-less (``timestamp_ntz``) as the plant records them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "production_line": _schema(("line_id", _L), ("name", _S), ("area", _S)),
    "machine": _schema(
        ("machine_id", _L), ("line_id", _L), ("machine_code", _S), ("machine_type", _S),
        ("sequence_position", _L), ("install_date", T.DateType()),
    ),
    "battery_model": _schema(
        ("model_id", _L), ("model_code", _S), ("name", _S), ("spec_plate_count", _L),
        ("spec_weight_kg", T.DecimalType(5, 2)), ("spec_terminal_type", _S),
        ("casing_part_no", _S), ("cover_part_no", _S),
        ("dim_length_mm", T.DecimalType(6, 1)), ("dim_width_mm", T.DecimalType(6, 1)),
        ("dim_height_mm", T.DecimalType(6, 1)), ("is_active", _S),
    ),
    "defect_type": _schema(
        ("defect_code", _S), ("parent_code", _S), ("description", _S), ("severity", _L),
        ("category", _S),
    ),
    "event_reason": _schema(
        ("reason_code", _S), ("description", _S), ("category", _S), ("is_planned", _S),
    ),
    "production_order": _schema(
        ("order_id", _L), ("model_id", _L), ("qty_ordered", _L), ("planned_start", _TS),
        ("planned_end", _TS),
    ),
    "production_batch": _schema(
        ("batch_id", _L), ("order_id", _L), ("line_id", _L), ("status_code", _S),
        ("qty_planned", _L), ("qty_out", _L), ("start_time", _TS), ("end_time", _TS),
    ),
    "batch_status_event": _schema(
        ("event_id", _L), ("batch_id", _L), ("status_code", _S), ("reason_code", _S),
        ("event_ts", _TS), ("notes", _S),
    ),
    "qc_record": _schema(
        ("qc_id", _L), ("batch_id", _L), ("qty_inspected", _L), ("qty_passed", _L),
        ("qty_failed", _L), ("inspected_at", _TS),
    ),
    "qc_defect": _schema(
        ("qc_id", _L), ("defect_code", _S), ("qty_affected", _L), ("notes", _S),
    ),
    "downtime_event": _schema(
        ("event_id", _L), ("machine_id", _L), ("batch_id", _L), ("reason_code", _S),
        ("start_ts", _TS), ("end_ts", _TS), ("duration_min", T.DecimalType(8, 2)),
    ),
    "sensor_points": _schema(
        ("ts", _TS), ("measurement", _S), ("machine_code", _S), ("metric_name", _S),
        ("value", T.DoubleType()),
    ),
}

# Changes that the source delivers as text, each row a whole version of a batch.
DELIVERY_SCHEMAS: dict[str, T.StructType] = {
    "batch_update": _schema(
        ("update_id", _L), ("file_no", _L), ("batch_id", _L), ("order_id", _L), ("line_id", _L), ("status_code", _S),
        ("qty_planned", _S), ("qty_out", _S), ("start_time", _S), ("end_time", _S),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
