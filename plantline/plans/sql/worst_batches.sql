, a AS (
SELECT p.batch_src_id, p.order_src_id, m.model_code, l.line_name, s.shift_name, p.batch_planned_start,
       p.start_time AS actual_start, p.batch_est_duration_min AS planned_min, p.duration_min AS actual_min, p.slippage_min,
       CASE WHEN p.slippage_min <= 5 THEN 'ON_TIME' WHEN p.slippage_min <= 15 THEN 'MINOR_LATE' ELSE 'LATE' END AS adherence_status,
       p.yield_rate, row_number() OVER (ORDER BY p.slippage_min DESC NULLS LAST, p.batch_src_id) AS rank
FROM fact_production p LEFT JOIN dim_battery_model m USING (model_id) LEFT JOIN dim_line l USING (line_id)
LEFT JOIN dim_shift s USING (shift_id))
SELECT CAST(rank AS INTEGER) AS rank, batch_src_id, order_src_id, model_code, line_name, shift_name, batch_planned_start,
       actual_start, planned_min, actual_min, slippage_min, adherence_status, yield_rate
FROM a WHERE rank <= 50
