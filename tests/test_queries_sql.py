"""Each dashboard query against its reference SQL, run by DuckDB over the
same source tables."""

import decimal
import math
import os

import duckdb
import pytest

from plantline.jobs import analytics as A
from plantline.jobs import checks as C
from plantline.jobs import sensors as S
from plantline.jobs import warehouse as W
from plantline.plans.reference import available, reference_sql
from plantline.sources.schemas import SOURCE_TABLES


def _key(row):
    exact = tuple(repr(v) for v in row if not isinstance(v, (float, decimal.Decimal)))
    approx = tuple(round(float(v), 1) for v in row if isinstance(v, (float, decimal.Decimal)) and v == v)
    return exact, approx


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        # 4-decimal window means may round either way at an exact half
        return abs(a - b) <= 1e-4 + 1e-6 * max(abs(a), abs(b))
    return a == b


_DUCKS = {}


def duck_for(folder):
    if folder not in _DUCKS:
        con = duckdb.connect()
        for t in SOURCE_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _DUCKS[folder] = con
    return _DUCKS[folder]


# "odd" is the small copy of the tables with NULLs, repeated rows and keys.
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    duck = duck_for(folder)
    job = next(getattr(m, name) for m in (A, W, S, C) if hasattr(m, name))
    df = job(spark, folder)
    got = sorted((tuple(r) for r in df.collect()), key=_key)
    cur = duck.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    exp = sorted((tuple(r) for r in cur.fetchall()), key=_key)
    assert df.columns == cols
    assert len(got) == len(exp)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, bad[:3]
