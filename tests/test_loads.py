"""Incremental loads: reruns and any split into windows converge to one load."""

import uuid

import pytest

from plantline.jobs import analytics as A
from plantline.jobs import warehouse as W
from plantline.plans.star import Star
from plantline.sources.warehouse import Warehouse, shared_work_dir

FACTS = ["fact_production", "fact_quality", "fact_defect", "fact_downtime", "fact_sensor"]


def snapshot(wh):
    out = {}
    for f in FACTS:
        df = wh.read(f).drop("loaded_at")
        out[f] = sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)
    return out


def fresh(spark):
    return Warehouse(spark, f"{shared_work_dir(spark)}/loads-{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def whole(spark, sf001):
    wh = fresh(spark)
    W.load_all_facts(spark, sf001, "2026-03-01", "2026-06-01", warehouse=wh)
    return wh, snapshot(wh)


def test_rerun_changes_nothing(spark, sf001, whole):
    wh, first = whole
    W.load_all_facts(spark, sf001, "2026-03-01", "2026-06-01", warehouse=wh)
    assert snapshot(wh) == first


def test_split_windows_equal_one_load(spark, sf001, whole):
    _, first = whole
    wh = fresh(spark)
    for s, e in (("2026-03-01", "2026-03-29 07:45:00"), ("2026-03-29 07:45:00", "2026-06-01")):
        W.load_all_facts(spark, sf001, s, e, warehouse=wh)
    assert snapshot(wh) == first


def test_loaded_facts_equal_lazy_star(spark, sf001, whole):
    _, first = whole
    star = Star(spark, sf001)
    lazy = {"fact_production": star.fact_production, "fact_quality": star.fact_quality,
            "fact_defect": star.fact_defect, "fact_downtime": star.fact_downtime,
            "fact_sensor": star.fact_sensor}
    for name, df in lazy.items():
        df = df.drop("loaded_at")
        assert sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr) == first[name], name


@pytest.mark.parametrize("job", [
    A.oee_summary, A.oee_trend, A.filter_oee_daily, A.top_defects, A.adherence_summary, A.batch_timeline,
    A.timeline_segments, A.filter_values, A.downtime_pareto, A.sensor_by_machine, A.sensor_history,
    A.sensor_threshold_breaches, A.sample_completeness, A.defect_rate_by_model, A.batch_sensor_overlap])
def test_jobs_over_loaded_facts_equal_those_over_sources(spark, sf001, whole, job):
    loaded, derived = job(spark, sf001, warehouse=whole[0]), job(spark, sf001)
    # The last digits of a mean of doubles depend on the order of its rows.
    rows = lambda df: sorted(tuple(f"{v:.12g}" if isinstance(v, float) else repr(v) for v in r) for r in df.collect())
    assert loaded.columns == derived.columns and rows(loaded) == rows(derived)


def test_sync_between_loads_and_an_empty_first_window(spark, sf001):
    wh = fresh(spark)
    W.load_all_facts(spark, sf001, "2019-01-01", "2019-01-02", warehouse=wh)
    assert Warehouse(spark, wh.root).read("fact_production").count() == 0
    W.load_fact_production(spark, sf001, "2026-03-01", "2026-03-20", warehouse=wh)
    W.sync_dimensions(spark, sf001, warehouse=wh)
    W.load_fact_production(spark, sf001, "2026-03-20", "2026-06-01", warehouse=wh)
    assert Warehouse(spark, wh.root).read("fact_production").count() == Star(spark, sf001).fact_production.count()


def test_unknown_sensor_names_write_nothing(spark, sf001):
    wh = fresh(spark)
    with pytest.raises(W.UnknownSensorNames, match="L99-TEST-9.*humidity_pct"):
        W.extract_sensor_windows(spark, sf001, warehouse=wh)
    assert not any(Warehouse(spark, wh.root).exists(t) for t in ("dim_machine", "dim_line", "stg_sensor_agg"))
    assert W.extract_known_sensor_windows(spark, sf001, warehouse=wh).count() > 0
    assert Warehouse(spark, wh.root).read("rej_sensor_agg").count() > 0
