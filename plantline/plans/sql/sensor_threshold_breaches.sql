SELECT s.machine_code, s.metric_name, s.window_start, s.max_value, CAST(k.critical_threshold AS DECIMAL(12,4)) AS critical_threshold,
       CAST(s.max_value - k.critical_threshold AS DECIMAL(13,4)) AS excess
FROM fact_sensor s JOIN dim_metric k USING (metric_id)
WHERE k.critical_threshold IS NOT NULL AND s.max_value > k.critical_threshold
