, p AS (SELECT DISTINCT ts, machine_code, metric_name, value FROM sensor_points
        WHERE measurement = 'line_telemetry' AND machine_code IS NOT NULL
          AND metric_name IN ('temperature_c', 'machine_state_num', 'cycle_count', 'vibration_g', 'current_a', 'voltage_v')),
w AS (SELECT *, make_timestamp(epoch_us(ts) // 28800000000 * 28800000000) AS window_start FROM p)
SELECT machine_code, window_start, window_start + INTERVAL 8 HOUR AS window_end,
       avg(value) FILTER (WHERE metric_name = 'temperature_c') AS avg_temperature_c,
       avg(value) FILTER (WHERE metric_name = 'machine_state_num') AS avg_machine_state_num,
       avg(value) FILTER (WHERE metric_name = 'vibration_g') AS avg_vibration_g,
       avg(value) FILTER (WHERE metric_name = 'current_a') AS avg_current_a,
       avg(value) FILTER (WHERE metric_name = 'voltage_v') AS avg_voltage_v,
       max(value) FILTER (WHERE metric_name = 'cycle_count') - min(value) FILTER (WHERE metric_name = 'cycle_count') AS total_cycles,
       count(*) AS sample_count
FROM w GROUP BY machine_code, window_start
