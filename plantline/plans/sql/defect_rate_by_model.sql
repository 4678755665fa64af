, t AS (SELECT DISTINCT batch_src_id AS prod_id, defect_rate_pct, qty_failed FROM fact_quality WHERE defect_rate_pct IS NOT NULL)
SELECT p.model_id, 'Model ' || CAST(p.model_id AS VARCHAR) AS model_label, avg(CAST(t.defect_rate_pct AS DOUBLE)) AS avg_defect_rate_pct,
       count(*) AS n_batches
FROM fact_production p JOIN t USING (prod_id) GROUP BY p.model_id
