SELECT 'production_order' AS table_name, 'qty_ordered_pos' AS rule, count_if(NOT (qty_ordered > 0)) AS violations FROM production_order
UNION ALL SELECT 'production_order', 'plan_window', count_if(NOT (planned_end > planned_start)) FROM production_order
UNION ALL SELECT 'production_batch', 'qty_planned_pos', count_if(NOT (qty_planned > 0)) FROM production_batch
UNION ALL SELECT 'production_batch', 'qty_out_nonneg', count_if(NOT (qty_out >= 0)) FROM production_batch
UNION ALL SELECT 'production_batch', 'time_order', count_if(NOT (end_time > start_time)) FROM production_batch
UNION ALL SELECT 'production_batch', 'closed_has_start', count_if(NOT (end_time IS NULL OR start_time IS NOT NULL)) FROM folded
UNION ALL SELECT 'qc_record', 'qty_inspected_pos', count_if(NOT (qty_inspected > 0)) FROM qc_record
UNION ALL SELECT 'qc_record', 'counts_add_up', count_if(NOT (qty_passed + qty_failed = qty_inspected)) FROM qc_record
UNION ALL SELECT 'qc_record', 'counts_nonneg', count_if(NOT (qty_passed >= 0 AND qty_failed >= 0)) FROM qc_record
UNION ALL SELECT 'qc_defect', 'qty_affected_pos', count_if(NOT (qty_affected > 0)) FROM qc_defect
UNION ALL SELECT 'downtime_event', 'time_order', count_if(NOT (end_ts > start_ts)) FROM downtime_event
UNION ALL SELECT 'defect_type', 'severity_range', count_if(NOT (severity BETWEEN 1 AND 5)) FROM defect_type
UNION ALL SELECT 'defect_type', 'no_self_parent', count_if(NOT (parent_code <> defect_code)) FROM defect_type
UNION ALL SELECT 'battery_model', 'active_flag', count_if(NOT (is_active IN ('Y', 'N'))) FROM battery_model
UNION ALL SELECT 'event_reason', 'planned_flag', count_if(NOT (is_planned IN ('Y', 'N'))) FROM event_reason
