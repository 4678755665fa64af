import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plantline.functions import rules
from plantline.functions.calendar import date_key, period_start, shift_id
from plantline.functions.numeric import int_div, round_ratio_half_away, round_ratio_half_up


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_shift_boundaries(spark):
    times = ["2026-04-18 07:29:59", "2026-04-18 07:30:00", "2026-04-18 16:29:59", "2026-04-18 16:30:00",
             "2026-04-18 17:00:00", None]
    df = spark.createDataFrame([(ts(t),) for t in times], "t timestamp_ntz")
    got = [r[0] for r in df.select(shift_id("t")).collect()]
    assert got == [2, 1, 1, 2, 2, None]


def test_date_key(spark):
    df = spark.createDataFrame([(ts("2026-04-18 23:59:59.999999"),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(date_key("t")).collect()] == [20260418, None]


def test_adherence_classes(spark):
    vals = [Decimal("-3"), Decimal("5"), Decimal("5.01"), Decimal("15"), Decimal("15.01"), None]
    df = spark.createDataFrame([(v,) for v in vals], "s decimal(8,2)")
    got = [r[0] for r in df.select(rules.adherence_status("s")).collect()]
    assert got == ["ON_TIME", "ON_TIME", "MINOR_LATE", "MINOR_LATE", "LATE", "LATE"]


def test_period_start():
    as_of = "2026-04-25"
    assert period_start("Today", as_of) == 20260425
    assert period_start("This week", as_of) == 20260420
    assert period_start("Last 7 days", as_of) == 20260418
    assert period_start("Last 30 days", as_of) == 20260326
    assert period_start("whatever", as_of) == 20260418
    assert period_start(None, as_of) is None


def test_process_type_and_capacity(spark):
    df = spark.createDataFrame(
        [("cos assembly 41",), ("Acoustic Test Bay",), ("Pasting + Formation",), (" pasting line 05 ",),
         ("Final Test",)], "name string")
    got = [r[0] for r in df.select(rules.process_type("name")).collect()]
    # 'ACOUSTIC' holds no 'COS' substring, so it is not an assembly line.
    assert got == ["ASSEMBLY", "UNKNOWN", "FORMATION", "PASTING", "UNKNOWN"]
    codes = spark.createDataFrame([("X-160AH",), ("X-60Ah",), ("X-75AH",), ("X-100AH",), ("X-100ah",)], "c string")
    got = [r[0] for r in codes.select(rules.capacity_class("c")).collect()]
    assert got == ["Standard", "Unknown", "Premium", "Heavy", "Unknown"]
    ids = spark.createDataFrame([(3,), (12,), (123,)], "i long")
    assert [r[0] for r in ids.select(rules.line_code("i")).collect()] == ["L03", "L12", "L12"]


def test_exact_rounding(spark):
    rows = [(1, 32), (31, 32), (-7, 2), (7, 2), (5, 3), (-5, 3), (None, 3), (3, 0)]
    df = spark.createDataFrame(rows, "n long, d long").withColumn("n100", F.expr("CAST(n AS DECIMAL(38,0)) * 100"))
    got = df.select(round_ratio_half_away("n100", "d", 2, 20).alias("r"), round_ratio_half_up("n", "d").alias("h"),
                    int_div("n", "d").alias("q")).collect()
    assert [r.r for r in got] == [Decimal("3.13"), Decimal("96.88"), Decimal("-350.00"), Decimal("350.00"),
                                  Decimal("166.67"), Decimal("-166.67"), None, None]
    assert [r.h for r in got] == [0, 1, -3, 4, 2, -2, None, None]
    assert [r.q for r in got] == [0, 0, -4, 3, 1, -2, None, None]
