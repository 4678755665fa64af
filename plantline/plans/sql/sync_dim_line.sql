SELECT * FROM dim_line
