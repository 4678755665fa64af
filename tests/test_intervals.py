import datetime as dt
import random

from pyspark.sql import functions as F
from plantline.operators.sensors import sensor_windows

BASE = dt.datetime(2026, 4, 18)
W = 15 * 60_000_000


def test_sensor_windows_boundaries_and_copies(spark):
    rows = [
        (BASE + dt.timedelta(minutes=15), "line_telemetry", "M1", "temperature_c", 10.0),
        (BASE + dt.timedelta(minutes=15), "line_telemetry", "M1", "temperature_c", 10.0),   # copy
        (BASE + dt.timedelta(minutes=29, seconds=59), "line_telemetry", "M1", "temperature_c", 20.0),
        (BASE + dt.timedelta(minutes=14, seconds=59), "line_telemetry", "M1", "temperature_c", 5.0),
        (BASE, "gateway_health", "G1", "rssi_dbm", -60.0),
        (BASE, "line_telemetry", None, "temperature_c", 1.0),
        (dt.datetime(2020, 1, 1, 0, 7), "line_telemetry", "M1", "temperature_c", 3.0),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, measurement string, machine_code string, "
                                     "metric_name string, value double")
    w = {r.window_start: r for r in sensor_windows(df).collect()}
    r = w[BASE + dt.timedelta(minutes=15)]
    assert (r.sample_count, r.avg_value, r.min_value, r.max_value) == (2, 15.0, 10.0, 20.0)
    assert r.window_end == BASE + dt.timedelta(minutes=30)
    assert w[BASE].sample_count == 1
    assert w[dt.datetime(2020, 1, 1)].sample_count == 1
    assert len(w) == 3
