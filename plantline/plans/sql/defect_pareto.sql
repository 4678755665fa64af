, a AS (SELECT defect_id, count(*) AS occurrence_count, sum(qty_affected) AS total_qty_affected FROM fact_defect GROUP BY defect_id),
r AS (SELECT d.parent_code AS category, d.defect_code AS defect_type, d.severity, a.occurrence_count, a.total_qty_affected
      FROM a JOIN dim_defect_type d USING (defect_id) WHERE d.is_leaf = 'Y'),
g AS (SELECT r.*, sum(total_qty_affected) OVER () AS grand_total_qty FROM r)
SELECT category, defect_type, severity, occurrence_count, total_qty_affected, grand_total_qty,
       CASE WHEN grand_total_qty > 0 THEN round_even(CAST(total_qty_affected AS DECIMAL(38,0)) * 100 / grand_total_qty, 2) ELSE 0 END AS pct_of_total
FROM g
