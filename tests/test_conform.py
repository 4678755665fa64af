import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from plantline.plans.analytics import available_metrics
from plantline.plans.dimensions import seed_dim_metric
from plantline.sources.tables import conform


def test_conform_parses_mixed_text(spark):
    raw = spark.createDataFrame([
        ("2026-04-18T07:31:00", "2026-04-18", "12.345", "7"),
        ("2026-04-18 07:31:00.250000", "2026-04-19", "x", "8"),
        ("not a time", None, None, None),
    ], "ts string, d string, w string, n string")
    schema = T.StructType([
        T.StructField("ts", T.TimestampNTZType()), T.StructField("d", T.DateType()),
        T.StructField("w", T.DecimalType(5, 2)), T.StructField("n", T.LongType()),
        T.StructField("missing", T.StringType()),
    ])
    rows = conform(raw, schema).collect()
    assert rows[0].ts == dt.datetime(2026, 4, 18, 7, 31) and rows[0].w == Decimal("12.35") and rows[0].n == 7
    assert rows[1].ts == dt.datetime(2026, 4, 18, 7, 31, 0, 250000) and rows[1].w is None
    assert rows[2].ts is None and rows[2].d is None
    assert rows[0].d == dt.date(2026, 4, 18) and rows[0].missing is None


def test_available_metrics_lists_catalogue(spark):
    rows = available_metrics(seed_dim_metric(spark)).collect()
    assert [r.metric_id for r in rows] == [1, 2, 3, 4, 5, 6]
    assert rows[0].metric_name == "temperature_c" and rows[0].unit == "celsius"
