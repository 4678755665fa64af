SELECT * FROM dim_machine
