"""Calendar keys, shifts and durations.

Arguments are column names or SQL text; ``*_sql`` functions return SQL
text and the others a Column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantline.functions.sqltext import sql

# Day shift covers minutes of the day [07:30, 16:30); everything else,
# including both handover gaps, counts as the night shift.
DAY_SHIFT_START_MIN = 7 * 60 + 30
DAY_SHIFT_END_MIN = 16 * 60 + 30
DAY_SHIFT_ID = 1
NIGHT_SHIFT_ID = 2

MICROS_PER_MINUTE = 60_000_000
EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_key_sql(ts) -> str:
    t = sql(ts)
    return f"CAST(year({t}) * 10000 + month({t}) * 100 + day({t}) AS INT)"


def date_key(ts) -> Column:
    """``yyyymmdd`` of a date or timestamp as an int, NULL for NULL."""
    return F.expr(date_key_sql(ts))


def key_date(date_id) -> Column:
    """The calendar date of a ``yyyymmdd`` key."""
    return F.expr(f"to_date(CAST({sql(date_id)} AS STRING), 'yyyyMMdd')")


def shift_id_sql(ts) -> str:
    t = sql(ts)
    m = f"(hour({t}) * 60 + minute({t}))"
    return (f"CAST(CASE WHEN {t} IS NULL THEN NULL WHEN {m} >= {DAY_SHIFT_START_MIN} AND {m} < {DAY_SHIFT_END_MIN}"
            f" THEN {DAY_SHIFT_ID} ELSE {NIGHT_SHIFT_ID} END AS BIGINT)")


def shift_id(ts) -> Column:
    """1 for the day shift, 2 for the night shift, NULL for a NULL time."""
    return F.expr(shift_id_sql(ts))


def micros_between_sql(start, end) -> str:
    # timestampdiff would read both times in the session's zone, where some don't exist.
    return f"CAST(CAST(CAST({sql(end)} - {sql(start)} AS INTERVAL SECOND) AS DECIMAL(20,6)) * 1000000 AS BIGINT)"


def micros_between(start, end) -> Column:
    """Exact ``end - start`` in microseconds."""
    return F.expr(micros_between_sql(start, end))


def epoch_micros_sql(ts) -> str:
    return micros_between_sql(EPOCH_SQL, ts)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.expr(epoch_micros_sql(ts))


def micros_to_ts_sql(micros) -> str:
    return f"timestampadd(MICROSECOND, {sql(micros)}, {EPOCH_SQL})"


def add_micros_sql(ts, micros) -> str:
    return f"timestampadd(MICROSECOND, {sql(micros)}, {sql(ts)})"


def seconds_between_truncated_sql(start, end) -> str:
    """Whole seconds between two times after truncating each to the second."""
    def floor_s(t):
        us = epoch_micros_sql(t)
        return f"(({us} - pmod({us}, 1000000)) div 1000000)"
    return f"({floor_s(end)} - {floor_s(start)})"


def period_start(period: str | None, as_of: str | dt.date | None) -> int | None:
    """First ``date_id`` of a dashboard period, or None for all dates.

    'Today' is ``as_of``; 'This week' its ISO Monday; 'Last 30 days' is
    ``as_of - 30``; anything else reads as 'Last 7 days' (``as_of - 7``).
    No upper bound applies.
    """
    if period is None:
        return None
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of[:10])
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if period == "Today":
        start = as_of
    elif period == "This week":
        start = as_of - dt.timedelta(days=as_of.weekday())
    elif period == "Last 30 days":
        start = as_of - dt.timedelta(days=30)
    else:
        start = as_of - dt.timedelta(days=7)
    return start.year * 10000 + start.month * 100 + start.day


def in_period(df, period: str | None, as_of=None, date_col: str = "date_id"):
    """Keep rows of the period; a literal bound so partition pruning applies."""
    start = period_start(period, as_of)
    if start is None:
        return df
    return df.filter(F.col(date_col) >= F.lit(start))
