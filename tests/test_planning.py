import datetime as dt
from decimal import Decimal

from plantline.plans.facts import build_fact_production, planned_batch_windows
from plantline.plans.dimensions import sync_dim_battery_model, sync_dim_line

ORDER = "order_id long, model_id long, qty_ordered long, planned_start timestamp_ntz, planned_end timestamp_ntz"
BATCH = "batch_id long, order_id long, line_id long, status_code string, qty_planned long, qty_out long, " \
        "start_time timestamp_ntz, end_time timestamp_ntz"


def at(h, m, s=0):
    return dt.datetime(2026, 4, 18, h, m, s)


def test_worked_example_plan_split(spark):
    orders = spark.createDataFrame([(1, 1, 170, at(7, 31), at(8, 31))], ORDER)
    batches = spark.createDataFrame([
        (1, 1, 1, "COMPLETED", 35, 33, at(7, 31), at(7, 46)),
        (2, 1, 1, "COMPLETED", 43, 41, at(7, 48), at(8, 3)),
        (3, 1, 1, "COMPLETED", 41, 39, at(8, 8), at(8, 23)),
        (4, 1, 1, "COMPLETED", 51, 49, at(8, 27), at(8, 42)),
    ], BATCH)
    w = {r.batch_id: r for r in planned_batch_windows(batches, orders).collect()}
    assert [w[i].cum_qty_before for i in (1, 2, 3, 4)] == [0, 35, 78, 119]
    assert w[1].batch_planned_start == at(7, 31)
    assert w[2].batch_planned_start == dt.datetime(2026, 4, 18, 7, 43, 21, 176471)
    assert w[3].batch_planned_start == dt.datetime(2026, 4, 18, 7, 58, 31, 764706)
    assert w[4].batch_planned_start == at(8, 13)
    assert [w[i].batch_est_duration_min for i in (1, 2, 3, 4)] == [
        Decimal("12.35"), Decimal("15.18"), Decimal("14.47"), Decimal("18.00")]
    # the batches tile the order's window
    for a, b in ((1, 2), (2, 3), (3, 4)):
        assert w[a].batch_planned_end == w[b].batch_planned_start
    assert w[4].batch_planned_end == at(8, 31)

    staged = batches.join(orders.selectExpr("order_id", "model_id", "planned_start AS order_planned_start",
                                            "planned_end AS order_planned_end"), "order_id") \
        .join(planned_batch_windows(batches, orders).select("batch_id", "order_total_qty", "cum_qty_before"),
              "batch_id")
    lines = spark.createDataFrame([(1, "COS Assembly", "A")], "line_id long, name string, area string")
    models = spark.createDataFrame([(1, "BAT-12V-60AH", "m", None, None, None, None, None, None, None, None, "Y")],
                                   "model_id long, model_code string, name string, spec_plate_count long, "
                                   "spec_weight_kg decimal(5,2), spec_terminal_type string, casing_part_no string, "
                                   "cover_part_no string, dim_length_mm decimal(6,1), dim_width_mm decimal(6,1), "
                                   "dim_height_mm decimal(6,1), is_active string")
    dl, _ = sync_dim_line(lines, None)
    dm, _ = sync_dim_battery_model(models, None)
    facts, rejects = build_fact_production(staged, dl, dm)
    f = {r.prod_id: r for r in facts.collect()}
    assert [f[i].slippage_min for i in (1, 2, 3, 4)] == [Decimal("2.65"), Decimal("-0.18"), Decimal("0.53"),
                                                         Decimal("-3.00")]
    assert [f[i].yield_rate for i in (1, 2, 3, 4)] == [Decimal("0.9429"), Decimal("0.9535"), Decimal("0.9512"),
                                                       Decimal("0.9608")]
    assert {f[i].shift_id for i in f} == {1} and {f[i].date_id for i in f} == {20260418}
    assert rejects.count() == 0


def test_zero_total_gives_nulls(spark):
    orders = spark.createDataFrame([(1, 1, 0, at(7, 0), at(8, 0))], ORDER)
    batches = spark.createDataFrame([(1, 1, 1, "CREATED", 0, None, None, None)], BATCH)
    r = planned_batch_windows(batches, orders).first()
    assert r.batch_planned_start is None and r.batch_est_duration_min is None
