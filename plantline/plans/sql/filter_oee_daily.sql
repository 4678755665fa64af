, p AS (SELECT date_id, line_id, shift_id, sum(batch_est_duration_min) AS planned, sum(qty_out) AS total_qty_out,
               sum(qty_planned) AS total_qty_planned FROM fact_production GROUP BY ALL),
q AS (SELECT date_id, line_id, shift_id, sum(qty_inspected) AS total_inspected, sum(qty_passed) AS total_passed
      FROM fact_quality GROUP BY ALL),
d AS (SELECT date_id, line_id, shift_id, sum(duration_min) AS down FROM fact_downtime WHERE is_planned = 'N' GROUP BY ALL),
j AS (SELECT p.*, q.total_inspected, q.total_passed, CAST(coalesce(d.down, 0) AS DECIMAL(18, 2)) AS downtime_min,
             CASE WHEN planned > 0 THEN CAST(planned - coalesce(d.down, 0) AS DOUBLE) / CAST(planned AS DOUBLE) ELSE 0 END AS availability,
             CASE WHEN total_qty_planned > 0 THEN total_qty_out / total_qty_planned ELSE 0 END AS performance,
             CASE WHEN total_inspected > 0 THEN total_passed / total_inspected ELSE 0 END AS quality
      FROM p LEFT JOIN q USING (date_id, line_id, shift_id) LEFT JOIN d USING (date_id, line_id, shift_id))
SELECT date_id, line_id, shift_id, availability, performance, quality,
       CASE WHEN planned > 0 AND total_qty_planned > 0 AND coalesce(total_inspected, 0) > 0
            THEN availability * performance * quality ELSE 0 END AS oee,
       total_qty_out, total_qty_planned, downtime_min, total_inspected, total_passed
FROM j
