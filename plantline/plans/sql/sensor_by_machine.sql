SELECT date_id, metric_name, machine_code, window_start, window_end, avg_value, min_value, max_value FROM fact_sensor
