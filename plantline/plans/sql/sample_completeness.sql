SELECT machine_code, metric_name, window_start, sample_count, sample_count / 900.0 AS completeness,
       coalesce(sample_count >= 900, false) AS is_complete
FROM fact_sensor
