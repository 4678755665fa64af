import datetime as dt
import random

from plantline.operators.fold import fold_batch_status

BATCH = "batch_id long, order_id long, line_id long, status_code string, qty_planned long, qty_out long, " \
        "start_time timestamp_ntz, end_time timestamp_ntz"
EVENT = "event_id long, batch_id long, status_code string, reason_code string, event_ts timestamp_ntz, notes string"


def t(m):
    return dt.datetime(2026, 4, 18, 7, 0) + dt.timedelta(minutes=m)


def brute_fold(batches, events):
    out = {}
    uniq = {e[0]: e for e in events}
    for b in batches:
        evs = sorted((e for e in uniq.values() if e[1] == b[0]), key=lambda e: e[0])
        status, start, end = b[3], b[6], b[7]
        if evs:
            status = evs[-1][2]
            if start is None:
                st = [e for e in evs if e[2] == "STARTED"]
                start = st[0][4] if st else None
            fin = [e for e in evs if e[2] in ("COMPLETED", "ABORTED")]
            if fin:
                end = fin[-1][4]
        out[b[0]] = (b[0], b[1], b[2], status, b[4], b[5], start, end)
    return out


def test_fold_cases(spark):
    batches = [
        (1, 1, 1, "CREATED", 10, 0, None, None),      # started twice
        (2, 1, 1, "CREATED", 10, 0, None, None),      # completed then held
        (3, 1, 1, "COMPLETED", 10, 9, t(0), t(5)),    # no events: unchanged
        (4, 1, 1, "CREATED", 10, 0, None, None),      # aborted without start
        (5, 1, 1, "CREATED", 10, 0, t(1), None),      # stored start wins
    ]
    events = [
        (10, 1, "STARTED", None, t(1), None), (11, 1, "STARTED", None, t(2), None),
        (12, 1, "COMPLETED", None, t(9), None),
        (20, 2, "STARTED", None, t(1), None), (21, 2, "COMPLETED", None, t(5), None),
        (22, 2, "HELD", "QC_HOLD", t(6), None),
        (40, 4, "ABORTED", "JAM", t(3), None),
        (50, 5, "STARTED", None, t(7), None), (50, 5, "STARTED", None, t(7), None),
        (99, 999, "STARTED", None, t(1), None),       # unknown batch: ignored
        (5, 2, "CREATED", None, t(30), None),         # late entry with a low id
    ]
    got = {r[0]: tuple(r) for r in fold_batch_status(spark.createDataFrame(batches, BATCH),
                                                     spark.createDataFrame(events, EVENT)).collect()}
    assert got[1][3:] == ("COMPLETED", 10, 0, t(1), t(9))
    assert got[2][3] == "HELD" and got[2][7] == t(5)
    assert got[3] == batches[2]
    assert got[4][3] == "ABORTED" and got[4][6] is None and got[4][7] == t(3)
    assert got[5][6] == t(1) and got[5][3] == "STARTED"
    assert set(got) == {1, 2, 3, 4, 5}
    assert got == brute_fold(batches, events)


def test_fold_matches_brute_force_random(spark):
    rng = random.Random(7)
    statuses = ["CREATED", "STARTED", "PAUSED", "RESUMED", "HELD", "COMPLETED", "ABORTED"]
    batches = [(b, b // 3, 1, "CREATED", 5, None, t(b) if rng.random() < 0.2 else None, None) for b in range(40)]
    events, eid = [], 0
    for b in range(45):
        for _ in range(rng.randint(0, 5)):
            eid += rng.randint(1, 3)
            events.append((eid, b, rng.choice(statuses), None, t(rng.randint(0, 500)), None))
    events += rng.sample(events, 5)
    rng.shuffle(events)
    got = {r[0]: tuple(r) for r in fold_batch_status(spark.createDataFrame(batches, BATCH),
                                                     spark.createDataFrame(events, EVENT)).collect()}
    assert got == brute_fold(batches, events)
