, k AS (
  SELECT 'production_line' t, 'line_id' k, count(*) c FROM production_line WHERE line_id IS NOT NULL GROUP BY line_id
  UNION ALL SELECT 'machine', 'machine_id', count(*) FROM machine WHERE machine_id IS NOT NULL GROUP BY machine_id
  UNION ALL SELECT 'machine', 'machine_code', count(*) FROM machine WHERE machine_code IS NOT NULL GROUP BY machine_code
  UNION ALL SELECT 'battery_model', 'model_id', count(*) FROM battery_model WHERE model_id IS NOT NULL GROUP BY model_id
  UNION ALL SELECT 'battery_model', 'model_code', count(*) FROM battery_model WHERE model_code IS NOT NULL GROUP BY model_code
  UNION ALL SELECT 'defect_type', 'defect_code', count(*) FROM defect_type WHERE defect_code IS NOT NULL GROUP BY defect_code
  UNION ALL SELECT 'event_reason', 'reason_code', count(*) FROM event_reason WHERE reason_code IS NOT NULL GROUP BY reason_code
  UNION ALL SELECT 'production_order', 'order_id', count(*) FROM production_order WHERE order_id IS NOT NULL GROUP BY order_id
  UNION ALL SELECT 'production_batch', 'batch_id', count(*) FROM production_batch WHERE batch_id IS NOT NULL GROUP BY batch_id
  UNION ALL SELECT 'batch_status_event', 'event_id', count(*) FROM batch_status_event WHERE event_id IS NOT NULL GROUP BY event_id
  UNION ALL SELECT 'batch_status_event', 'batch_id,event_ts', count(*) FROM batch_status_event
            WHERE batch_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY batch_id, event_ts
  UNION ALL SELECT 'qc_record', 'qc_id', count(*) FROM qc_record WHERE qc_id IS NOT NULL GROUP BY qc_id
  UNION ALL SELECT 'qc_defect', 'qc_id,defect_code', count(*) FROM qc_defect
            WHERE qc_id IS NOT NULL AND defect_code IS NOT NULL GROUP BY qc_id, defect_code
  UNION ALL SELECT 'downtime_event', 'event_id', count(*) FROM downtime_event WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT t AS table_name, k AS key_columns, count_if(c > 1) AS duplicate_keys,
       CAST(coalesce(sum(CASE WHEN c > 1 THEN c - 1 ELSE 0 END), 0) AS BIGINT) AS excess_rows
FROM k GROUP BY t, k
