, ov AS (
  SELECT p.prod_id, s.metric_name, count(*) AS n_windows, count(DISTINCT s.machine_id) AS n_machines
  FROM fact_production p JOIN fact_sensor s ON s.window_start < p.end_time AND s.window_end > p.start_time
  GROUP BY ALL)
SELECT p.prod_id, k.metric_name, coalesce(ov.n_windows, 0) AS n_windows, coalesce(ov.n_machines, 0) AS n_machines
FROM fact_production p CROSS JOIN dim_metric k LEFT JOIN ov ON ov.prod_id = p.prod_id AND ov.metric_name = k.metric_name
