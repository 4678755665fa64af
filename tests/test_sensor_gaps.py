"""Silent stretches of sensors, by hand and against a plain version."""

import datetime as dt
import random

from plantline.operators.sensors import sensor_gaps

POINT = "ts timestamp_ntz, measurement string, machine_code string, metric_name string, value double"
START, END = dt.datetime(2026, 4, 25), dt.datetime(2026, 4, 27)


def gaps(spark, readings):
    """readings: machine, time; all of one metric."""
    points = spark.createDataFrame([(t, "line_telemetry", m, "temperature_c", 1.0) for m, t in readings], POINT)
    machines = spark.createDataFrame([(m,) for m in "ABCD"], "machine_code string")
    metrics = spark.createDataFrame([("temperature_c",)], "metric_name string")
    return [(r.machine_code, r.gap_start, r.gap_end, float(r.gap_min), r.is_open) for r in sensor_gaps(points, machines, metrics, "2026-04-26", 2).collect()]


def test_by_hand(spark):
    at = lambda hours, **more: START + dt.timedelta(hours=hours, **more)
    steady = [("A", START + dt.timedelta(minutes=10 * i)) for i in range(288)]
    readings = steady + [("B", at(-50)), ("C", at(12)), ("C", at(12, minutes=15)), ("C", at(12, minutes=15)), ("X", at(1)), ("D", at(47, minutes=50)), ("D", END)]
    assert gaps(spark, readings) == [
        ("B", START, END, 2880.0, True),
        ("D", START, at(47, minutes=50), 2870.0, False),
        ("C", at(12, minutes=15), END, 2145.0, True),
        ("C", START, at(12), 720.0, False),
        ("C", at(12), at(12, minutes=15), 15.0, False)]


def test_equals_a_plain_version(spark):
    rng = random.Random(6)
    readings = [(rng.choice("AB"), START + dt.timedelta(microseconds=rng.randrange(48 * 3600 * 10**6))) for _ in range(300)]
    want = []
    for machine in "AB":
        times = [START, *sorted(t for m, t in readings if m == machine), END]
        want += [(machine, a, b, b == END) for a, b in zip(times, times[1:]) if b - a >= dt.timedelta(minutes=15)]
    want.sort(key=lambda g: (g[1] - g[2], g[0], g[1]))
    assert [(m, a, b, is_open) for m, a, b, _, is_open in gaps(spark, readings)] == want


def test_names_are_looked_up_after_readings_are_reduced(spark):
    points = spark.createDataFrame([(START, "line_telemetry", "A", "temperature_c", 1.0)], POINT)
    machines, metrics = (spark.createDataFrame([("A",)], f"{c} string") for c in ("machine_code", "metric_name"))
    plan = sensor_gaps(points, machines, metrics, "2026-04-26", 2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join LeftSemi")]
