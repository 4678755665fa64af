SELECT min(ts) AS earliest_ts, max(ts) AS latest_ts, count(*) AS n_readings FROM sensor_points
WHERE measurement = 'line_telemetry' AND ts >= TIMESTAMP '2026-04-27 00:00:00' - INTERVAL 90 DAY
  AND ts <= TIMESTAMP '2026-04-27 00:00:00'
