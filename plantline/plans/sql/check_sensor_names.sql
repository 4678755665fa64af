, p AS (SELECT * FROM sensor_points WHERE measurement = 'line_telemetry')
SELECT 'metric' AS kind, metric_name AS name, count(*) AS n_rows FROM p
WHERE metric_name IS NOT NULL AND metric_name NOT IN (SELECT metric_name FROM dim_metric) GROUP BY metric_name
UNION ALL
SELECT 'machine', machine_code, count(*) FROM p
WHERE machine_code IS NOT NULL AND machine_code NOT IN (SELECT machine_code FROM dim_machine) GROUP BY machine_code
