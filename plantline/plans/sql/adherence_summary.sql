, a AS (
SELECT CASE WHEN p.slippage_min <= 5 THEN 'ON_TIME' WHEN p.slippage_min <= 15 THEN 'MINOR_LATE' ELSE 'LATE' END AS st
FROM fact_production p)
SELECT count(*) AS total, count_if(st = 'ON_TIME') AS on_time, count_if(st = 'MINOR_LATE') AS minor_late,
       count_if(st = 'LATE') AS late,
       CASE WHEN count(*) > 0 THEN count_if(st = 'ON_TIME') * 100.0 / count(*) ELSE 0 END AS on_time_pct,
       CASE WHEN count(*) > 0 THEN count_if(st = 'MINOR_LATE') * 100.0 / count(*) ELSE 0 END AS minor_late_pct,
       CASE WHEN count(*) > 0 THEN count_if(st = 'LATE') * 100.0 / count(*) ELSE 0 END AS late_pct
FROM a
