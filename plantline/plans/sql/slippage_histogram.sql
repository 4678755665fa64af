, r AS (SELECT CAST(slippage_min * 100 AS BIGINT) AS x FROM fact_production WHERE slippage_min IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM r),
k AS (SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(CAST((r.x - b.lo) * 20 // (b.hi - b.lo) AS BIGINT) + 1, 20) END AS bin, b.lo, b.hi
      FROM r, b)
SELECT CAST(bin AS INTEGER) AS bin, lo / 100.0 + (bin - 1) * ((hi - lo) / 100.0) / 20 AS bin_start,
       lo / 100.0 + bin * ((hi - lo) / 100.0) / 20 AS bin_end, count(*) AS batch_count
FROM k GROUP BY bin, lo, hi
