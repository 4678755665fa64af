SELECT p.prod_id, p.date_id, p.batch_src_id, p.order_src_id, m.model_code, l.line_name, s.shift_name, p.qty_planned,
       p.qty_out, p.batch_planned_start, p.batch_planned_end, p.start_time AS actual_start, p.end_time AS actual_end,
       p.batch_est_duration_min AS planned_min, p.duration_min AS actual_min, p.slippage_min,
       CASE WHEN p.slippage_min <= 5 THEN 'ON_TIME' WHEN p.slippage_min <= 15 THEN 'MINOR_LATE' ELSE 'LATE' END AS adherence_status,
       p.yield_rate
FROM fact_production p LEFT JOIN dim_battery_model m USING (model_id) LEFT JOIN dim_line l USING (line_id)
LEFT JOIN dim_shift s USING (shift_id)
