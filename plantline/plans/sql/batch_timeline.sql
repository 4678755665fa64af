SELECT order_src_id, batch_src_id, batch_planned_start, batch_planned_end, start_time AS actual_start,
       end_time AS actual_end, slippage_min
FROM fact_production
