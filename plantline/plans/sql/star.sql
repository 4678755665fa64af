-- The star schema derived from the source tables, written plainly
-- (correlated sums, inequality joins) as an independent statement of what
-- the Spark plans compute. Each query file appends its final SELECT.
WITH
ev AS (SELECT DISTINCT * FROM batch_status_event),
ev_last AS (SELECT batch_id, arg_max(status_code, event_id) AS st FROM ev GROUP BY batch_id),
ev_start AS (SELECT batch_id, arg_min(event_ts, event_id) AS ts FROM ev WHERE status_code = 'STARTED' GROUP BY batch_id),
ev_end AS (SELECT batch_id, arg_max(event_ts, event_id) AS ts FROM ev
           WHERE status_code IN ('COMPLETED', 'ABORTED') GROUP BY batch_id),
folded AS (
  SELECT b.batch_id, b.order_id, b.line_id, coalesce(l.st, b.status_code) AS status_code,
         b.qty_planned, b.qty_out, coalesce(b.start_time, s.ts) AS start_time, coalesce(e.ts, b.end_time) AS end_time
  FROM production_batch b LEFT JOIN ev_last l USING (batch_id) LEFT JOIN ev_start s USING (batch_id)
  LEFT JOIN ev_end e USING (batch_id)),
dim_line AS (
  SELECT row_number() OVER (ORDER BY line_id) AS line_id, line_id AS line_src_id,
         'L' || left(lpad(CAST(line_id AS VARCHAR), 2, '0'), 2) AS line_code, name AS line_name, area,
         CASE WHEN upper(name) LIKE '%COS%' THEN 'ASSEMBLY' WHEN upper(name) LIKE '%FORMATION%' THEN 'FORMATION'
              WHEN upper(name) LIKE '%PASTING%' THEN 'PASTING' ELSE 'UNKNOWN' END AS process_type,
         'Y' AS is_active
  FROM production_line),
dim_battery_model AS (
  SELECT row_number() OVER (ORDER BY model_id) AS model_id, model_id AS model_src_id, model_code, name AS model_name,
         spec_plate_count, spec_weight_kg, spec_terminal_type, dim_length_mm, dim_width_mm, dim_height_mm,
         CASE WHEN model_code LIKE '%60AH%' THEN 'Standard' WHEN model_code LIKE '%75AH%' THEN 'Premium'
              WHEN model_code LIKE '%100AH%' THEN 'Heavy' ELSE 'Unknown' END AS capacity_class,
         'Lead-Acid' AS chemistry, is_active
  FROM battery_model),
dim_machine AS (
  SELECT row_number() OVER (ORDER BY m.machine_id) AS machine_id, m.machine_id AS machine_src_id, m.machine_code,
         m.machine_type, m.sequence_position, d.line_id, d.line_name, m.install_date, 'Y' AS is_active
  FROM machine m JOIN dim_line d ON d.line_src_id = m.line_id),
dim_metric AS (
  SELECT * FROM (VALUES
    (1, 'temperature_c', 80.0), (2, 'machine_state_num', NULL), (3, 'cycle_count', NULL),
    (4, 'vibration_g', 5.0), (5, 'current_a', 60.0), (6, 'voltage_v', 250.0)
  ) AS t(metric_id, metric_name, critical_threshold)),
dim_shift AS (SELECT * FROM (VALUES (1, 'Day Shift'), (2, 'Night Shift')) AS t(shift_id, shift_name)),
defect_lv AS (
  WITH RECURSIVE lv(defect_code, hierarchy_level) AS (
    SELECT defect_code, 1 FROM defect_type WHERE parent_code IS NULL
    UNION ALL
    SELECT c.defect_code, lv.hierarchy_level + 1 FROM defect_type c JOIN lv ON c.parent_code = lv.defect_code)
  SELECT * FROM lv),
defect_num AS (
  SELECT t.*, lv.hierarchy_level,
         row_number() OVER (ORDER BY lv.hierarchy_level NULLS LAST, t.defect_code) AS defect_id,
         CASE WHEN EXISTS (SELECT 1 FROM defect_type c WHERE c.parent_code = t.defect_code) THEN 'N' ELSE 'Y' END AS is_leaf
  FROM defect_type t LEFT JOIN defect_lv lv USING (defect_code)),
dim_defect_type AS (
  SELECT d.defect_id, d.defect_code,
         CASE WHEN d.hierarchy_level IS NOT NULL THEN p.defect_id END AS parent_defect_id,
         d.parent_code, d.hierarchy_level, d.is_leaf, d.description, d.severity, d.category
  FROM defect_num d LEFT JOIN defect_num p ON p.defect_code = d.parent_code AND p.hierarchy_level IS NOT NULL),
staged AS (
  SELECT f.*, o.model_id AS src_model_id, o.planned_start AS ops, o.planned_end AS ope,
         (SELECT sum(b2.qty_planned) FROM production_batch b2 WHERE b2.order_id = f.order_id) AS tq,
         (SELECT coalesce(sum(b2.qty_planned), 0) FROM production_batch b2
           WHERE b2.order_id = f.order_id AND b2.batch_id < f.batch_id) AS cq,
         CAST(epoch_us(o.planned_end) - epoch_us(o.planned_start) AS HUGEINT) AS s_us,
         CAST(epoch_us(f.end_time) // 1000000 - epoch_us(f.start_time) // 1000000 AS HUGEINT) AS secs
  FROM folded f JOIN production_order o USING (order_id)
  WHERE f.end_time IS NOT NULL AND f.start_time IS NOT NULL),
fact_production AS (
  SELECT s.batch_id AS prod_id, CAST(strftime(s.end_time, '%Y%m%d') AS INTEGER) AS date_id, dl.line_id,
         CASE WHEN hour(s.start_time) * 60 + minute(s.start_time) >= 450
               AND hour(s.start_time) * 60 + minute(s.start_time) < 990 THEN 1 ELSE 2 END AS shift_id,
         dm.model_id, s.batch_id AS batch_src_id, s.order_id AS order_src_id, s.qty_planned, s.qty_out,
         CAST(sign(s.secs) * ((abs(s.secs) * 200 + 60) // 120) / 100.0 AS DECIMAL(8, 2)) AS duration_min,
         CASE WHEN s.qty_planned > 0 THEN CAST(((CAST(s.qty_out AS HUGEINT) * 20000 + s.qty_planned) // (2 * s.qty_planned)) / 10000.0 AS DECIMAL(5, 4)) END AS yield_rate,
         s.ops AS order_planned_start, s.ope AS order_planned_end,
         CASE WHEN s.tq > 0 THEN s.ops + to_microseconds(CAST((2 * s.s_us * s.cq + s.tq) // (2 * s.tq) AS BIGINT)) END AS batch_planned_start,
         CASE WHEN s.tq > 0 THEN s.ops + to_microseconds(CAST((2 * s.s_us * (s.cq + s.qty_planned) + s.tq) // (2 * s.tq) AS BIGINT)) END AS batch_planned_end,
         CASE WHEN s.tq > 0 THEN CAST(((s.s_us * s.qty_planned * 200 + s.tq * 60000000) // (s.tq * 120000000)) / 100.0 AS DECIMAL(8, 2)) END AS batch_est_duration_min,
         CASE WHEN s.tq > 0 THEN CAST(
           sign(s.secs * 1000000 * s.tq - s.s_us * s.qty_planned)
           * ((abs(s.secs * 1000000 * s.tq - s.s_us * s.qty_planned) * 200 + s.tq * 60000000) // (s.tq * 120000000))
           / 100.0 AS DECIMAL(8, 2)) END AS slippage_min,
         s.start_time, s.end_time
  FROM staged s JOIN dim_line dl ON dl.line_src_id = s.line_id
  JOIN dim_battery_model dm ON dm.model_src_id = s.src_model_id),
loadable AS (
  SELECT p.batch_src_id AS batch_id, p.line_id, p.model_id, p.shift_id FROM fact_production p),
fact_quality AS (
  SELECT q.qc_id AS quality_id, CAST(strftime(q.inspected_at, '%Y%m%d') AS INTEGER) AS date_id, l.line_id, l.shift_id,
         l.model_id, q.qc_id AS qc_src_id, q.batch_id AS batch_src_id, q.qty_inspected, q.qty_passed, q.qty_failed,
         CASE WHEN q.qty_inspected > 0 THEN CAST(((CAST(q.qty_failed AS HUGEINT) * 20000 + q.qty_inspected) // (2 * q.qty_inspected)) / 100.0 AS DECIMAL(5, 2)) END AS defect_rate_pct,
         q.inspected_at
  FROM qc_record q JOIN loadable l USING (batch_id)),
fact_defect AS (
  SELECT q.date_id, q.line_id, q.model_id, d.defect_id, q.qc_src_id, q.batch_src_id, x.qty_affected
  FROM qc_defect x JOIN fact_quality q ON q.qc_src_id = x.qc_id
  JOIN dim_defect_type d ON d.defect_code = x.defect_code AND d.is_leaf = 'Y'),
fact_downtime AS (
  SELECT e.event_id AS downtime_id, CAST(strftime(e.start_ts, '%Y%m%d') AS INTEGER) AS date_id, m.line_id,
         CASE WHEN hour(e.start_ts) * 60 + minute(e.start_ts) >= 450
               AND hour(e.start_ts) * 60 + minute(e.start_ts) < 990 THEN 1 ELSE 2 END AS shift_id,
         m.machine_id, e.event_id AS event_src_id, e.batch_id AS batch_src_id, e.reason_code, r.is_planned,
         CAST(sign(epoch_us(e.end_ts) - epoch_us(e.start_ts))
              * ((abs(CAST(epoch_us(e.end_ts) - epoch_us(e.start_ts) AS HUGEINT)) * 200 + 60000000) // 120000000)
              / 100.0 AS DECIMAL(8, 2)) AS duration_min,
         e.start_ts, e.end_ts
  FROM downtime_event e JOIN dim_machine m ON m.machine_src_id = e.machine_id
  JOIN event_reason r USING (reason_code)
  WHERE e.end_ts IS NOT NULL),
points AS (
  SELECT DISTINCT ts, machine_code, metric_name, value FROM sensor_points
  WHERE measurement = 'line_telemetry' AND machine_code IS NOT NULL AND metric_name IS NOT NULL
    AND ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-06-01'),
windows AS (
  SELECT machine_code, metric_name, make_timestamp(epoch_us(ts) // 900000000 * 900000000) AS window_start,
         avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS sample_count
  FROM points GROUP BY ALL),
fact_sensor AS (
  SELECT CAST(strftime(w.window_start, '%Y%m%d') AS INTEGER) AS date_id, m.machine_id, k.metric_id,
         m.machine_code, k.metric_name,
         w.window_start, w.window_start + INTERVAL 15 MINUTE AS window_end,
         CAST(w.avg_value AS DECIMAL(12, 4)) AS avg_value, CAST(w.min_value AS DECIMAL(12, 4)) AS min_value,
         CAST(w.max_value AS DECIMAL(12, 4)) AS max_value, w.sample_count
  FROM windows w JOIN dim_machine m USING (machine_code) JOIN dim_metric k USING (metric_name))
