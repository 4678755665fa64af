"""Streams equal their batch counterparts."""

import datetime as dt
import random
import uuid
from collections import defaultdict
from itertools import groupby

from pyspark.sql import functions as F

from plantline.jobs import streams as T
from plantline.jobs import warehouse as W
from plantline.jobs.sensors import latest_readings
from plantline.operators.runs import daily_stretches, join_stretches
from plantline.plans.dimensions import METRIC_CATALOGUE, seed_dim_metric
from plantline.sources.warehouse import Warehouse, shared_work_dir
from plantline.streaming import latest_readings as latest
from plantline.streaming import sensor_alarms, sensor_windows


def fresh(spark):
    return Warehouse(spark, f"{shared_work_dir(spark)}/streams-{uuid.uuid4().hex[:8]}")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_batch_status_equals_fold_and_resumes(spark, sf001):
    wh = fresh(spark)
    got = T.stream_batch_status(spark, sf001, warehouse=wh)
    want = W.fold_batch_status(spark, sf001)
    assert rows(got) == rows(want)
    # restarting from the checkpoint finds nothing new and changes nothing
    again = T.stream_batch_status(spark, sf001, warehouse=wh)
    assert rows(again) == rows(want)


def test_stream_latest_readings_equal_batch(spark, sf001):
    got = T.stream_latest_readings(spark, sf001, warehouse=fresh(spark))
    assert rows(got) == rows(latest_readings(spark, sf001, since=None))


def test_stream_sensor_windows_equal_full_range_extract(spark, sf001):
    wh = fresh(spark)
    got = T.stream_sensor_windows(spark, sf001, warehouse=wh)
    want = W.extract_sensor_windows(spark, sf001, start="2000-01-01", end="2100-01-01", on_unknown="quarantine",
                                    warehouse=fresh(spark)).select(*got.columns)
    assert rows(got) == rows(want)


def test_streams_over_a_folder_of_files_equal_batch(spark, sf001, tmp_path):
    """A table of several files, read one at a time, then replayed from the checkpoint."""
    for table in ("batch_status_event", "sensor_points", "production_batch", "machine", "production_line"):
        files = 3 if table in ("batch_status_event", "sensor_points") else 1
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(files).write.parquet(str(tmp_path / f"{table}.parquet"))
    folder, wh = str(tmp_path), fresh(spark)
    for _ in range(2):
        assert rows(T.stream_batch_status(spark, folder, warehouse=wh, max_files=1)) == rows(W.fold_batch_status(spark, sf001))
    got = T.stream_latest_readings(spark, folder, warehouse=wh, max_files=1)
    assert rows(got) == rows(latest_readings(spark, sf001, since=None))
    points = spark.read.parquet(f"{folder}/sensor_points.parquet")
    last = wh.read("latest_readings").agg(F.max("batch_id")).first()[0]
    latest.process_batch(wh, points, last)  # a replay, and one that brings what is known
    latest.process_batch(wh, points, last + 1)
    assert rows(wh.read("latest_readings").select(*got.columns)) == rows(latest_readings(spark, sf001, since=None))
    alarms = T.stream_sensor_alarms(spark, folder, warehouse=wh, max_files=1)
    assert rows(alarms) == plain_alarms(points, machines(spark, folder)) and alarms.count() > 0
    assert rows(T.stream_sensor_alarms(spark, folder, warehouse=wh)) == rows(alarms)


def machines(spark, folder):
    return {r[0] for r in W.sync_dim_machine(spark, folder, fresh(spark)).select("machine_code").collect()}


def plain_alarms(points, known):
    most = {name: limit for _, name, _, _, _, _, limit, _ in METRIC_CATALOGUE if limit is not None}
    series = defaultdict(dict)
    for r in points.filter("measurement = 'line_telemetry' AND ts >= TIMESTAMP_NTZ'2026-03-01'").collect():
        if r.machine_code in known and r.metric_name in most and r.value == r.value:
            own = series[r.machine_code, r.metric_name]
            own[r.ts] = max(r.value, own.get(r.ts, r.value))
    found = []
    for (machine, metric), own in series.items():
        run = []
        for ts in [*sorted(own), None]:
            if ts is not None and own[ts] > most[metric]:
                run.append(ts)
            elif run:
                found.append((machine, metric, run[0], ts, max(own[t] for t in run), len(run)))
                run = []
    return sorted(found, key=repr)


def test_late_readings_correct_alarms(spark):
    """Made-up readings that arrive in any order, some twice, many of them above the threshold."""
    wh, rng = fresh(spark), random.Random(4)
    readings = [(dt.datetime(2026, 4, 1) + dt.timedelta(hours=5 * i), "line_telemetry", m, "temperature_c", rng.choice([70.0, 81.0, 90.0]))
                for i in range(60) for m in "AB"]
    rng.shuffle(readings)
    schema = "ts timestamp_ntz, measurement string, machine_code string, metric_name string, value double"
    known = spark.createDataFrame([("A",), ("B",)], "machine_code string")
    for i, part in enumerate((readings[:70], readings[60:])):
        sensor_alarms.process_batch(wh, known, seed_dim_metric(spark), "2026-03-01", spark.createDataFrame(part, schema), i)
    got = rows(wh.read("sensor_alarms").drop("part"))
    assert len(got) > 10 and got == plain_alarms(spark.createDataFrame(readings, schema), {"A", "B"})


def test_runs_across_days(spark):
    start = dt.datetime(2026, 4, 1)
    rng = random.Random(2)
    readings = [("A", start + dt.timedelta(hours=7 * i), float(rng.random() < 0.7)) for i in range(300)]
    points = spark.createDataFrame(readings, "machine_code string, ts timestamp_ntz, value double").withColumn("met", F.col("value") > 0)
    got = sorted(tuple(r) for r in join_stretches(daily_stretches(points, ["machine_code"]), ["machine_code"]).select("first_ts", "last_ts", "n_readings", "before", "after").collect())
    want, times = [], [t for _, t, _ in readings]
    for met, run in groupby(range(300), key=lambda i: readings[i][2]):
        if met:
            run = list(run)
            want.append((times[run[0]], times[run[-1]], len(run), times[run[0] - 1] if run[0] else None, times[run[-1] + 1] if run[-1] < 299 else None))
    assert got == want


def test_late_windows_are_recomputed_once(spark, sf001, monkeypatch):
    wh, touched = fresh(spark), []
    T.stream_sensor_windows(spark, sf001, warehouse=wh)
    monkeypatch.setattr(sensor_windows, "_apply", lambda *args: touched.append(args))
    sensor_windows.backfill(spark, wh, None)
    assert wh.read("stream_sensor_backfill").count() > 0 and not touched


def test_readings_meet_their_limits_without_a_shuffle_by_name(spark):
    points = spark.createDataFrame([(dt.datetime(2026, 4, 1), "line_telemetry", "M", "temperature_c", 99.0)],
                                   "ts timestamp_ntz, measurement string, machine_code string, metric_name string, value double")
    machines = spark.createDataFrame([("M",)], "machine_code string")
    metrics = spark.createDataFrame([("temperature_c", 80)], "metric_name string, critical_threshold int")
    rows = sensor_alarms.readings_with_limit(points, machines, metrics, "2026-03-01")
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [r.met for r in rows.collect()] == [True]
