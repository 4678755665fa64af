, states AS (
  SELECT machine_code, ts, min(CASE WHEN value = 0 THEN 0 ELSE 1 END) AS runs
  FROM sensor_points
  WHERE measurement = 'line_telemetry' AND metric_name = 'machine_state_num' AND machine_code IN (SELECT machine_code FROM machine)
    AND ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-06-01'
  GROUP BY ALL),
stopped AS (
  SELECT machine_code, ts, sum(runs) OVER (PARTITION BY machine_code ORDER BY ts) AS n_running, runs FROM states),
stops AS (
  SELECT s.machine_code, min(s.ts) AS stop_start,
         coalesce((SELECT min(ts) FROM states r WHERE r.machine_code = s.machine_code AND r.runs = 1 AND r.ts > min(s.ts)),
                  (SELECT max(ts) FROM states r WHERE r.machine_code = s.machine_code)) AS stop_end
  FROM stopped s WHERE runs = 0 GROUP BY s.machine_code, n_running),
logged AS (
  SELECT m.machine_code, e.start_ts,
         coalesce(e.end_ts, (SELECT min(ts) FROM states r WHERE r.machine_code = m.machine_code AND r.runs = 1 AND r.ts > e.start_ts),
                  TIMESTAMP '2100-01-01') AS end_ts
  FROM downtime_event e JOIN machine m USING (machine_id)),
-- Between two neighbouring bounds of events, a stop is covered all the time or not at all.
bounds AS (
  SELECT s.machine_code, s.stop_start, s.stop_end, unnest([s.stop_start, s.stop_end]) AS t FROM stops s
  UNION SELECT s.machine_code, s.stop_start, s.stop_end, unnest([greatest(l.start_ts, s.stop_start), least(l.end_ts, s.stop_end)])
  FROM stops s JOIN logged l ON l.machine_code = s.machine_code AND l.start_ts < s.stop_end AND l.end_ts > s.stop_start),
pieces AS (
  SELECT *, lead(t) OVER (PARTITION BY machine_code, stop_start ORDER BY t) AS u FROM bounds),
bare AS (
  SELECT machine_code, stop_start, sum(epoch_us(u) - epoch_us(t)) AS us FROM pieces p
  WHERE u > t AND NOT EXISTS (SELECT 1 FROM logged l WHERE l.machine_code = p.machine_code AND l.start_ts <= p.t AND l.end_ts >= p.u)
  GROUP BY ALL)
SELECT s.machine_code, s.stop_start, s.stop_end, CAST(((epoch_us(stop_end) - epoch_us(stop_start)) * 200 + 60000000) // 120000000 / 100 AS DECIMAL(12,2)) AS stop_min,
       CAST((coalesce(b.us, 0) * 200 + 60000000) // 120000000 / 100 AS DECIMAL(12,2)) AS unlogged_min
FROM stops s LEFT JOIN bare b USING (machine_code, stop_start)
ORDER BY unlogged_min DESC, machine_code, stop_start
