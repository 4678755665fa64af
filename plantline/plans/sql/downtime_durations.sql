SELECT event_id, machine_id, batch_id, reason_code, start_ts, end_ts,
       CASE WHEN end_ts IS NOT NULL THEN CAST(sign(epoch_us(end_ts) - epoch_us(start_ts))
            * ((abs(CAST(epoch_us(end_ts) - epoch_us(start_ts) AS HUGEINT)) * 200 + 60000000) // 120000000)
            / 100.0 AS DECIMAL(8, 2)) ELSE duration_min END AS duration_min
FROM downtime_event
