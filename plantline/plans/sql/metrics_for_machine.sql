, units AS (SELECT * FROM (VALUES (1, 'celsius'), (2, 'binary'), (3, 'count'), (4, 'g-force'), (5, 'ampere'),
                                  (6, 'volt')) AS t(metric_id, unit))
SELECT m.machine_code, k.metric_id, k.metric_name, u.unit
FROM (SELECT DISTINCT machine_code FROM machine) m CROSS JOIN dim_metric k JOIN units u USING (metric_id)
