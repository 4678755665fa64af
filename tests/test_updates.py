"""Delivered batch versions: reading, and facts that don't depend on how files are grouped."""

import datetime as dt
import os
import re

import pytest

from plantline.jobs import updates as J
from plantline.jobs import warehouse as W
from plantline.plans import updates as U
from plantline.sources.schemas import DELIVERY_SCHEMAS
from plantline.sources.tables import Sources
from plantline.sources.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.drop("loaded_at").collect()), key=repr)


def plain_number(text):
    return int(text) if re.fullmatch("[0-9]+", text, re.ASCII) else "unreadable"


def plain_time(text):
    form = re.fullmatch(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)Z?", text, re.ASCII)
    try:
        return dt.datetime.fromisoformat(f"{form[1]} {form[2]}") if form else "unreadable"
    except ValueError:
        return "unreadable"


def plain_current(batches, updates):
    """The batch table after all updates, and the ids of unreadable ones, row by row."""
    current, unreadable = {b.batch_id: tuple(b) for b in batches}, set()
    for u in sorted(set(updates), key=lambda u: u.update_id):
        cells = [None if not (t or "").strip() else read(t.strip()) for t, read in
                 ((u.qty_planned, plain_number), (u.qty_out, plain_number), (u.start_time, plain_time), (u.end_time, plain_time))]
        if "unreadable" in cells or cells[0] is None:
            unreadable.add(u.update_id)
        else:
            current[u.batch_id] = (u.batch_id, u.order_id, u.line_id, u.status_code, *cells)
    return current, unreadable


@pytest.fixture(scope="module")
def expected(spark, sf01, tmp_path_factory):
    """Facts of one load over a batch table that the plain version made."""
    src = Sources(spark, sf01)
    current, unreadable = plain_current(src.production_batch.collect(), src.batch_update.collect())
    folder = tmp_path_factory.mktemp("updated")
    for name in ("batch_status_event", "production_order", "production_line", "battery_model", "machine", "defect_type"):
        os.symlink(f"{sf01}/{name}.parquet", folder / f"{name}.parquet")
    spark.createDataFrame(list(current.values()), src.production_batch.schema).write.parquet(str(folder / "production_batch.parquet"))
    return rows(W.load_fact_production(spark, str(folder))), unreadable


def test_all_files_at_once(spark, sf01, expected):
    wh = Warehouse.fresh(spark)
    facts, unreadable = expected
    assert rows(J.apply_batch_updates(spark, sf01, wh)) == facts
    assert {r.update_id for r in wh.read(J.UNREADABLE).collect()} == unreadable and unreadable
    assert rows(J.apply_batch_updates(spark, sf01, wh)) == facts


def test_some_files_at_a_time_with_a_stop_between(spark, sf01, expected, monkeypatch):
    wh, written = Warehouse.fresh(spark), []

    def stop_once(df, table, append=wh.append):
        written.append(table)
        if len(written) == 2:
            raise KeyboardInterrupt
        append(df, table)

    monkeypatch.setattr(wh, "append", stop_once)
    with pytest.raises(KeyboardInterrupt):
        J.apply_batch_updates(spark, sf01, wh, files_per_step=4)
    assert rows(J.apply_batch_updates(spark, sf01, Warehouse(spark, wh.root), files_per_step=4)) == expected[0]


def test_reading_of_texts(spark):
    good = ["2026-03-02T06:07:08.5Z", " 2026-03-02 06:07:08\t", "", "  ", None]
    bad = ["2026-13-05 10:00:00", "2026-03-02", "2026-03-02  06:07:08", "2026-03-02 06:07", "n/a", "2026-03-02 24:00:00", "2026-03-02 06:07:08.1234567"]
    made = [(i, 1, i, 1, 1, "CREATED", "10", " 7 ", t, None) for i, t in enumerate(good + bad)]
    made += [(50 + i, 1, i, 1, 1, "CREATED", q, None, None, None) for i, q in enumerate(["1,200", "-5", "1.0", "", None, "٣", "99999999999999999999"])]
    got = U.read_versions(spark.createDataFrame(made, DELIVERY_SCHEMAS["batch_update"])).collect()
    assert {r.update_id for r in got if r.reason is None} == set(range(len(good)))
    assert got[0].start_time == dt.datetime(2026, 3, 2, 6, 7, 8, 500000) and got[0].qty_out == 7 and got[2].start_time is None
    assert got[-3].reason == "qty_planned is missing"


def test_an_older_version_that_comes_late_changes_nothing(spark):
    columns = ", ".join(f"{c} long" for c in ("batch_id", "order_id", "update_id"))
    current = spark.createDataFrame([(1, 10, 7), (2, 10, None), (3, 10, 5)], columns)
    latest = spark.createDataFrame([(1, 10, 6), (2, 11, 1), (3, 10, 5), (4, 12, 2)], columns)
    assert sorted((r.batch_id, r.old_order_id) for r in U.newer_versions(latest, current).collect()) in ([(2, 10), (3, 10), (4, None)],)
