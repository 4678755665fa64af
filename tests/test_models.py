"""Held-out quality of the defect model and of the forecasts."""

import datetime as dt
import math
import random
from plantline.plans.forecast import backtest


def test_backtest_never_sees_the_test_day(spark):
    first, day = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 11)
    wave = lambda i: 50 + 10 * math.sin(2 * math.pi * i / 96)
    rows = [("A", "m", first + dt.timedelta(minutes=15 * i), wave(i)) for i in range(11 * 96)]
    rows += [("B", "m", first + dt.timedelta(minutes=15 * i), 1.0) for i in range(29)] + [("B", "m", day, 1.0), ("C", "m", first, 1.0)]
    schema = "machine_code string, metric_name string, ds timestamp_ntz, y double"
    got = backtest(spark.createDataFrame(rows, schema), day).collect()
    assert [(r.machine_code, r.n_train, r.n_test) for r in got] == [("A", 960, 96)]
    assert got[0].mae < 1 < 5 < got[0].baseline_mae
    # Test values that lie 1,000 higher are missed by as much: the forecast stays where it was.
    moved = [(m, k, ds, y + 1000 * (ds >= day)) for m, k, ds, y in rows]
    after = backtest(spark.createDataFrame(moved, schema), day).first()
    assert abs(after.baseline_mae - 1000) < 1 and abs(after.mae - 1000) < 1 and after.coverage == 0
