SELECT batch_id, order_id, line_id, status_code, qty_planned, qty_out, start_time, end_time FROM folded
