SELECT machine_code, metric_name, window_start AS ds, CAST(avg_value AS DOUBLE) AS y FROM fact_sensor
WHERE date_id BETWEEN 20260328 AND 20260426
