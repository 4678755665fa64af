SELECT 'machine.line_id' AS child, 'production_line.line_id' AS parent,
       count(*) FILTER (WHERE c.line_id IS NOT NULL AND c.line_id NOT IN (SELECT line_id FROM production_line WHERE line_id IS NOT NULL)) AS orphan_rows FROM machine c
UNION ALL SELECT 'production_order.model_id', 'battery_model.model_id', count(*) FILTER (WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM battery_model WHERE model_id IS NOT NULL)) FROM production_order
UNION ALL SELECT 'production_batch.order_id', 'production_order.order_id', count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM production_order WHERE order_id IS NOT NULL)) FROM production_batch
UNION ALL SELECT 'production_batch.line_id', 'production_line.line_id', count(*) FILTER (WHERE line_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM production_line WHERE line_id IS NOT NULL)) FROM production_batch
UNION ALL SELECT 'batch_status_event.batch_id', 'production_batch.batch_id', count(*) FILTER (WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM production_batch WHERE batch_id IS NOT NULL)) FROM batch_status_event
UNION ALL SELECT 'batch_status_event.reason_code', 'event_reason.reason_code', count(*) FILTER (WHERE reason_code IS NOT NULL AND reason_code NOT IN (SELECT reason_code FROM event_reason WHERE reason_code IS NOT NULL)) FROM batch_status_event
UNION ALL SELECT 'qc_record.batch_id', 'production_batch.batch_id', count(*) FILTER (WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM production_batch WHERE batch_id IS NOT NULL)) FROM qc_record
UNION ALL SELECT 'qc_defect.qc_id', 'qc_record.qc_id', count(*) FILTER (WHERE qc_id IS NOT NULL AND qc_id NOT IN (SELECT qc_id FROM qc_record WHERE qc_id IS NOT NULL)) FROM qc_defect
UNION ALL SELECT 'qc_defect.defect_code', 'defect_type.defect_code', count(*) FILTER (WHERE defect_code IS NOT NULL AND defect_code NOT IN (SELECT defect_code FROM defect_type WHERE defect_code IS NOT NULL)) FROM qc_defect
UNION ALL SELECT 'defect_type.parent_code', 'defect_type.defect_code', count(*) FILTER (WHERE parent_code IS NOT NULL AND parent_code NOT IN (SELECT defect_code FROM defect_type WHERE defect_code IS NOT NULL)) FROM defect_type
UNION ALL SELECT 'downtime_event.machine_id', 'machine.machine_id', count(*) FILTER (WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine WHERE machine_id IS NOT NULL)) FROM downtime_event
UNION ALL SELECT 'downtime_event.batch_id', 'production_batch.batch_id', count(*) FILTER (WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM production_batch WHERE batch_id IS NOT NULL)) FROM downtime_event
UNION ALL SELECT 'downtime_event.reason_code', 'event_reason.reason_code', count(*) FILTER (WHERE reason_code IS NOT NULL AND reason_code NOT IN (SELECT reason_code FROM event_reason WHERE reason_code IS NOT NULL)) FROM downtime_event
