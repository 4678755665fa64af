, p AS (SELECT DISTINCT machine_code, metric_name, ts, value FROM sensor_points
        WHERE measurement = 'line_telemetry' AND machine_code IS NOT NULL AND metric_name IS NOT NULL
          AND ts >= TIMESTAMP '2026-03-01 00:00:00'),
l AS (SELECT machine_code, metric_name, max(ts) AS last_ts, count(*) AS n_readings FROM p GROUP BY 1, 2)
SELECT l.machine_code, l.metric_name, l.last_ts,
       (SELECT max(value) FROM p WHERE p.machine_code = l.machine_code AND p.metric_name = l.metric_name
          AND p.ts = l.last_ts) AS last_value, l.n_readings
FROM l
