SELECT q.qc_id, q.batch_id, q.inspected_at,
       CASE WHEN f.batch_id IS NULL THEN 'BATCH_UNKNOWN' WHEN f.end_time IS NULL THEN 'BATCH_OPEN' ELSE 'BATCH_NO_START' END AS reason
FROM qc_record q LEFT JOIN folded f USING (batch_id)
WHERE f.batch_id IS NULL OR f.end_time IS NULL OR f.start_time IS NULL
