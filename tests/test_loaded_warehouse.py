"""Jobs over a loaded warehouse: row accounting, publishing, new metrics, and reloads of a short window."""

import pytest
from pyspark.sql import functions as F
from plantline.jobs import warehouse as W
from plantline.jobs.metrics import MetricNameTaken, onboard_metrics
from plantline.jobs.reconcile import reconcile_loads
from plantline.sources.tables import Sources
from plantline.sources.warehouse import Warehouse

NO_SOURCE = "/nowhere"


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    wh = Warehouse.fresh(spark)
    W.sync_dimensions(spark, sf001, wh)
    W.load_all_facts(spark, sf001, warehouse=wh)
    return wh


def rows(df):
    return sorted((tuple(r) for r in df.drop("loaded_at").collect()), key=repr)


def counts(df):
    return {tuple(r)[:-1]: tuple(r)[-1] for r in df.collect()}


def test_accounting_adds_up_and_finds_lost_rows(spark, sf001, loaded):
    src, found = Sources(spark, sf001), counts(reconcile_loads(spark, sf001, warehouse=loaded))
    totals = {f: sum(n for (name, _), n in found.items() if name == f) for f in W.FACTS}
    windows = W.sensor_windows(spark, sf001).count()
    assert list(totals.values()) == [src.production_batch.count(), src.qc_record.count(), src.qc_defect.count(), src.downtime_event.count(), windows]
    assert {o for _, o in found} >= {"LOADED", "OPEN", "REJECTED", "WAITING"} and "LOST" not in {o for _, o in found}

    damaged = Warehouse.fresh(spark)
    for name in (*W.FACTS, "dim_defect_type", "dim_machine", "dim_metric"):
        damaged.overwrite(loaded.read(name), name)
    gone = loaded.read("fact_downtime").agg(F.min("event_src_id")).first()[0]
    damaged.overwrite(loaded.read("fact_downtime").filter(F.col("event_src_id") != gone), "fact_downtime")
    after = counts(reconcile_loads(spark, sf001, warehouse=damaged))
    assert after.pop(("fact_downtime", "LOST")) == 1 and after.pop(("fact_downtime", "LOADED")) + 1 == found[("fact_downtime", "LOADED")]
    assert [tuple(r) for r in damaged.read("lost_source_rows").collect()] == [("fact_downtime", f'{{"event_id":{gone}}}')]


def test_accounting_of_a_narrow_range(spark, sf001, loaded):
    found = counts(reconcile_loads(spark, sf001, "2026-03-10", "2026-03-20 10:07:00", Warehouse(spark, loaded.root)))
    assert found[("fact_sensor", "OUT_OF_RANGE")] + found[("fact_sensor", "LOADED")] + found[("fact_sensor", "REJECTED")] == W.sensor_windows(spark, sf001).count()
    assert not [key for key in found if key[1] == "LOST"]


def test_new_metrics_release_their_windows_once(spark, sf001):
    wh = Warehouse.fresh(spark)
    W.load_fact_sensor(spark, sf001, warehouse=wh)
    waiting = wh.read("rej_sensor_agg")
    machines = wh.read("dim_machine").select("machine_code")
    due = waiting.filter("metric_name = 'humidity_pct'").join(machines, "machine_code", "left_semi").agg(F.count("*"), F.sum("sample_count")).first()
    left = waiting.count() - due[0]
    make = lambda *new: spark.createDataFrame(new, "metric_id bigint, metric_name string, unit string")
    with pytest.raises(MetricNameTaken, match="voltage_v"):
        onboard_metrics(spark, NO_SOURCE, make((8, "voltage_v", "volt")), wh)
    assert wh.read("dim_metric").count() == 6
    new = make((7, "humidity_pct", "percent"), (1, "Temperature_C", "kelvin"))
    first = rows(onboard_metrics(spark, NO_SOURCE, new, wh))
    assert len(first) == 7 and first[-1] == (7, "humidity_pct", "percent", due[0], due[1] or 0)
    assert rows(onboard_metrics(spark, NO_SOURCE, new, wh)) == first and wh.read("rej_sensor_agg").count() == left
    assert W.load_fact_sensor(spark, sf001, warehouse=wh).filter("metric_id = 7").count() == due[0]


def test_a_short_reload_reads_and_empties_single_dates(spark):
    wh = Warehouse.fresh(spark)
    day = lambda first, date, n=10: spark.range(first, first + n).select(F.col("id").alias("k"), F.lit(date).alias("date_id"))
    wh.replace_by_key("t", day(0, 1).union(day(10, 2)).union(day(20, 3)), ["k"])
    read = []
    materialize = wh.materialize
    wh.materialize = lambda df, name: read.append(df) or materialize(df, name)
    wh.replace_by_key("t", day(0, 2), ["k"])  # all rows of date 1 move to date 2
    plan = read[-1]._jdf.queryExecution().optimizedPlan().toString()
    assert "date_id#" in plan and " IN (" in plan and " IN (1,2,3)" not in plan.replace(" ", "").replace("IN(", " IN (")
    assert {r.date_id: r["count"] for r in Warehouse(spark, wh.root).read("t").groupBy("date_id").count().collect()} == {2: 20, 3: 10}
    wh.replace_by_key("t", day(5, 4, 1), ["k"])
    assert wh.read("t").count() == 30 and wh.read("t").filter("k = 5").count() == 1
