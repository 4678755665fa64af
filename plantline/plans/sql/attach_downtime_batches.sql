, cand AS (
  SELECT e.event_id, min(f.batch_id) AS found
  FROM downtime_event e JOIN machine m USING (machine_id)
  JOIN folded f ON f.line_id = m.line_id AND f.start_time IS NOT NULL AND f.end_time IS NOT NULL
             AND f.start_time <= e.start_ts AND e.start_ts <= f.end_time
  WHERE e.batch_id IS NULL GROUP BY e.event_id)
SELECT e.event_id, e.machine_id, e.start_ts, coalesce(e.batch_id, c.found) AS batch_id,
       e.batch_id IS NULL AND c.found IS NOT NULL AS attached
FROM downtime_event e LEFT JOIN cand c USING (event_id)
