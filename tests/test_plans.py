"""Physical plans: the rewrites that matter at scale are in place."""

import uuid

from plantline.jobs import analytics as A
from plantline.jobs import warehouse as W
from plantline.plans import facts as P
from plantline.sources.tables import Sources
from plantline.sources.warehouse import Warehouse, shared_work_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sensor_windows_single_shuffle_with_pushdown(spark, sf001):
    p = plan(W.sensor_windows(spark, sf001))
    assert p.count("Exchange") == 1
    assert "EqualTo(measurement,line_telemetry)" in p


def test_interval_analytics_avoid_nested_loops(spark, sf001):
    for df in (A.batch_features(spark, sf001), A.batch_sensor_overlap(spark, sf001),
               W.attach_downtime_batches(spark, sf001)):
        p = plan(df)
        assert "NestedLoop" not in p and "Cartesian" not in p


def test_growing_tables_are_not_broadcast(spark, sf001):
    src = Sources(spark, sf001)
    orders = P.batches_of_orders(src.production_batch, src.batch_status_event, src.production_order, src.production_order)
    staged = P.extract_production_batches(src.production_batch, src.batch_status_event, src.production_order, "2026-03-01", "2026-06-01")
    for df in (orders, staged, W.planned_batch_windows(spark, sf001), W.pending_inspections(spark, sf001)):
        assert "Broadcast" not in plan(df)


def test_period_filter_prunes_fact_partitions(spark, sf001):
    wh = Warehouse(spark, f"{shared_work_dir(spark)}/plans-{uuid.uuid4().hex[:8]}")
    W.load_fact_production(spark, sf001, warehouse=wh)
    W.load_fact_quality(spark, sf001, warehouse=wh)
    W.load_fact_downtime(spark, sf001, warehouse=wh)
    df = A.oee_daily(spark, sf001, period="Last 7 days", as_of="2026-04-25", warehouse=wh)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(date_id" in p and ">= 20260418" in p
    assert df.filter("date_id < 20260418").count() == 0
    lazy = A.oee_daily(spark, sf001, period="Last 7 days", as_of="2026-04-25")
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, lazy.collect()))
