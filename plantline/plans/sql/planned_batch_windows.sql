, q AS (
  SELECT b.batch_id, b.order_id, o.planned_start AS ops,
         (SELECT sum(b2.qty_planned) FROM production_batch b2 WHERE b2.order_id = b.order_id) AS tq,
         (SELECT coalesce(sum(b2.qty_planned), 0) FROM production_batch b2
           WHERE b2.order_id = b.order_id AND b2.batch_id < b.batch_id) AS cq,
         b.qty_planned, CAST(epoch_us(o.planned_end) - epoch_us(o.planned_start) AS HUGEINT) AS s_us
  FROM production_batch b JOIN production_order o USING (order_id))
SELECT batch_id, order_id, tq AS order_total_qty, cq AS cum_qty_before,
       CASE WHEN tq > 0 THEN ops + to_microseconds(CAST((2 * s_us * cq + tq) // (2 * tq) AS BIGINT)) END AS batch_planned_start,
       CASE WHEN tq > 0 THEN ops + to_microseconds(CAST((2 * s_us * (cq + qty_planned) + tq) // (2 * tq) AS BIGINT)) END AS batch_planned_end,
       CASE WHEN tq > 0 THEN CAST(((s_us * qty_planned * 200 + tq * 60000000) // (tq * 120000000)) / 100.0 AS DECIMAL(8, 2)) END AS batch_est_duration_min
FROM q
