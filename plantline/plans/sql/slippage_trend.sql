SELECT CAST(batch_planned_start AS DATE) AS plan_date, avg(CAST(slippage_min AS DOUBLE)) AS avg_slippage_min, count(*) AS n_batches
FROM fact_production WHERE batch_planned_start IS NOT NULL GROUP BY 1
