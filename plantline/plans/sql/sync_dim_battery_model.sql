SELECT * FROM dim_battery_model
