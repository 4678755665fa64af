, spans AS (
  SELECT batch_id, status_code, reason_code, event_ts,
         lead(event_ts) OVER (PARTITION BY batch_id ORDER BY event_ts, event_id) AS until
  FROM ev),
idle AS (
  SELECT f.prod_id, s.status_code, s.reason_code,
         greatest(0, epoch_us(least(coalesce(s.until, f.end_time), f.end_time)) - epoch_us(greatest(s.event_ts, f.start_time))) AS us
  FROM fact_production f JOIN spans s ON s.batch_id = f.batch_src_id
  WHERE s.status_code IN ('PAUSED', 'HELD') AND f.end_time > f.start_time),
parts AS (
  SELECT f.prod_id, f.slippage_min,
         CAST((coalesce((SELECT sum(us) FROM idle i WHERE i.prod_id = f.prod_id AND status_code = 'PAUSED'), 0) * 200 + 60000000) // 120000000 / 100 AS DECIMAL(8,2)) AS paused_min,
         CAST((coalesce((SELECT sum(us) FROM idle i WHERE i.prod_id = f.prod_id AND status_code = 'HELD'), 0) * 200 + 60000000) // 120000000 / 100 AS DECIMAL(8,2)) AS held_min
  FROM fact_production f),
reasons AS (
  SELECT prod_id, reason_code, row_number() OVER (PARTITION BY prod_id ORDER BY sum(us) DESC, reason_code) AS place
  FROM idle WHERE reason_code IS NOT NULL AND us > 0 GROUP BY prod_id, reason_code)
SELECT p.prod_id, slippage_min, paused_min, held_min, CAST(slippage_min - paused_min - held_min AS DECIMAL(10,2)) AS slow_min, r.reason_code AS main_reason
FROM parts p LEFT JOIN reasons r ON r.prod_id = p.prod_id AND r.place = 1
