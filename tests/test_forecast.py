import datetime as dt

import numpy as np

from plantline.plans import forecast as FC

SCHEMA = "machine_code string, metric_name string, ds timestamp_ntz, y double"


def synthetic(n, trend=0.01, noise=0.1, seed=0):
    # made-up series for the test: trend plus daily and weekly cycles
    rng = np.random.default_rng(seed)
    start = dt.datetime(2026, 3, 28)
    rows = []
    for i in range(n):
        ds = start + dt.timedelta(minutes=15 * i)
        t = i / 96
        y = 50 + trend * i + 5 * np.sin(2 * np.pi * t) + 2 * np.cos(2 * np.pi * t / 7) + rng.normal(0, noise)
        rows.append(("M1", "temperature_c", ds, float(y)))
    return rows


def test_fit_recovers_seasonality_and_covers(spark):
    hist = spark.createDataFrame(synthetic(96 * 10), SCHEMA)
    m = FC.fit_forecasts(hist).first()
    assert m.status == "ready" and m.n_points == 960
    y = np.array([r[3] for r in synthetic(96 * 10)])
    t = FC._epoch_days(__import__("pandas").Series([r[2] for r in synthetic(96 * 10)]))
    yhat, lo, hi = FC.predict(list(m.model), t)
    assert np.mean(np.abs(y - yhat)) < 0.5 * np.mean(np.abs(y - y.mean()))
    inside = np.mean((y >= lo) & (y <= hi))
    assert 0.85 <= inside <= 1.0


def test_min_points_boundary_and_horizon(spark):
    rows = [r for r in synthetic(29)] + [("M2", "temperature_c", r[2], r[3]) for r in synthetic(30)]
    models = FC.fit_forecasts(spark.createDataFrame(rows, SCHEMA))
    st = {r.machine_code: r for r in models.collect()}
    assert st["M1"].status == "refused" and st["M1"].model is None
    assert st["M2"].status == "ready"
    fc = FC.forecast(models, hours=6).collect()
    assert len(fc) == 24 and {r.machine_code for r in fc} == {"M2"}
    assert fc[0].ds == st["M2"].last_ds + dt.timedelta(minutes=15)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in fc)
