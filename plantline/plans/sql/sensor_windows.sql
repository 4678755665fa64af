, p AS (SELECT DISTINCT ts, machine_code, metric_name, value FROM sensor_points
        WHERE measurement = 'line_telemetry' AND machine_code IS NOT NULL AND metric_name IS NOT NULL)
SELECT machine_code, metric_name, make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS window_start,
       make_timestamp(epoch_us(ts) // 900000000 * 900000000) + INTERVAL 15 MINUTE AS window_end,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS sample_count
FROM p GROUP BY 1, 2, 3, 4
