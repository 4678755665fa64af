SELECT batch_src_id, 'planned' AS segment, batch_planned_start AS seg_start, batch_planned_end AS seg_end, false AS is_late
FROM fact_production WHERE batch_planned_start IS NOT NULL AND batch_planned_end IS NOT NULL
UNION ALL
SELECT batch_src_id, 'actual', start_time, end_time, coalesce(slippage_min, 0) > 15
FROM fact_production WHERE start_time IS NOT NULL AND end_time IS NOT NULL
