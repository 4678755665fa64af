SELECT 'order_id' AS kind, CAST(order_src_id AS VARCHAR) AS value, row_number() OVER (ORDER BY order_src_id) AS position
FROM (SELECT DISTINCT order_src_id FROM fact_production WHERE order_src_id IS NOT NULL)
UNION ALL
SELECT 'machine_code', machine_code, row_number() OVER (ORDER BY machine_code)
FROM (SELECT DISTINCT machine_code FROM dim_machine WHERE machine_code IS NOT NULL)
