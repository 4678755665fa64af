"""Maintenance and sensor views on small made-up rows, worked out by hand."""

import datetime as dt
from decimal import Decimal

from plantline.jobs.analytics import sensor_by_machine
from plantline.operators.sensors import sensor_windows
from plantline.plans.analytics import downtime_pareto, metrics_for_machine, sensor_daily_profile
from plantline.sources.export import json_objects


def test_downtime_pareto(spark):
    stops = [(1, 10, "JAM", "N", "10.00"), (1, 10, "JAM", "N", "20.00"), (2, 10, "JAM", "N", "50.00"), (1, 10, "CLEAN", "Y", "99.00"), (3, 11, "JAM", "N", "80.00")]
    facts = spark.createDataFrame([(m, line, 20260301, r, p, Decimal(d)) for m, line, r, p, d in stops],
                                  "machine_id long, line_id long, date_id int, reason_code string, is_planned string, duration_min decimal(8,2)")
    machines = spark.createDataFrame([(1, "PRESS"), (2, "OVEN"), (3, "PRESS")], "machine_id long, machine_type string")
    lines = spark.createDataFrame([(10, "Line A"), (11, "Line B")], "line_id long, line_name string")
    assert [tuple(r) for r in downtime_pareto(facts, machines, lines).collect()] == [
        ("JAM", "PRESS", 11, "Line B", 1, Decimal("80.00"), 50.0), ("JAM", "OVEN", 10, "Line A", 1, Decimal("50.00"), 31.25),
        ("JAM", "PRESS", 10, "Line A", 2, Decimal("30.00"), 18.75)]
    assert downtime_pareto(facts.limit(0), machines, lines).count() == 0


def test_sensor_daily_profile(spark):
    at = lambda day, hour: dt.datetime(2026, 3, day, hour, 15)
    rows = [("M", "t", at(1, 2), 1.0), ("M", "t", at(2, 2), 3.0), ("M", "t", at(1, 3), 5.0), ("A", "t", at(1, 23), 7.0)]
    history = spark.createDataFrame(rows, "machine_code string, metric_name string, ds timestamp_ntz, y double")
    assert [tuple(r) for r in sensor_daily_profile(history).collect()] == [
        ("A", "t", 23, 1, 7.0, 0.0), ("M", "t", 2, 2, 2.0, 2 ** 0.5), ("M", "t", 3, 1, 5.0, 0.0)]


def test_windows_and_export_ignore_the_session_zone(spark):
    # made-up readings in the hour that New York skips in March
    rows = [("M", "t", "line_telemetry", dt.datetime(2026, 3, 8, 2, 40, 0, 500000), 1.0),
            ("M", "t", "line_telemetry", dt.datetime(2026, 3, 8, 3, 40), 3.0)]
    points = spark.createDataFrame(rows, "machine_code string, metric_name string, measurement string, ts timestamp_ntz, value double")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        starts = [r[0] for r in sensor_windows(points).select("window_start").orderBy("window_start").collect()]
        times = [r.json for r in json_objects(points.select("ts", "value"), "value").orderBy("value").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert starts == [dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 3, 30)]
    assert times == ['{"ts":"2026-03-08T02:40:00.500000","value":1.0}', '{"ts":"2026-03-08T03:40:00","value":3.0}']


def test_metrics_of_machines_are_their_own_and_the_shared(spark):
    machines = spark.createDataFrame([("A",), ("B",), ("A",)], "machine_code string")
    metrics = spark.createDataFrame([(1, "heat", "C", None), (2, "spin", "rpm", "A"), (3, "flow", "l", "Z")],
                                    "metric_id long, metric_name string, unit string, machine_code string")
    assert sorted(tuple(r) for r in metrics_for_machine(machines, metrics).collect()) == [
        ("A", 1, "heat", "C"), ("A", 2, "spin", "rpm"), ("B", 1, "heat", "C")]


def test_one_day_reads_one_day_of_telemetry(spark, sf001, capsys):
    whole = sensor_by_machine(spark, sf001)
    day = sensor_by_machine(spark, sf001, date="2026-04-10", metric="temperature_c")
    want = whole.filter("date_id = 20260410 AND metric_name = 'temperature_c'")
    assert day.count() > 0 and sorted(day.collect()) == sorted(want.collect())
    day.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts,2026-04-10T00:00)" in plan and "EqualTo(metric_name,temperature_c)" in plan
