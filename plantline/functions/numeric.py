"""Exact rounding of integer ratios.

Durations, yields and rates are ratios of integers (microseconds,
quantities). Rounding them through a double, or through a decimal division
that is itself rounded, can land on the wrong side of a half, so they are
rounded in integer arithmetic on 38-digit decimals, which also keeps large
products (microseconds times quantities) from overflowing a long.

Arguments are column names or SQL text; each function returns SQL text
(``*_sql``) or a Column. Inputs are repeated a few times inside the
expression, so pass column references rather than large expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantline.functions.sqltext import sql

_D = "DECIMAL(38,0)"


def floor_div_sql(a, b) -> str:
    """Exact floor of ``a / b`` on whole numbers; NULL when ``b`` is 0."""
    a, b = f"CAST({sql(a)} AS {_D})", f"NULLIF(CAST({sql(b)} AS {_D}), 0)"
    return f"CAST((({a}) - pmod({a}, {b})) / {b} AS {_D})"


def floor_div_long_sql(a, b) -> str:
    """Floor of ``a / b`` for BIGINT ``a`` and a positive BIGINT constant
    ``b``, in long arithmetic (for hot per-row paths such as time slots)."""
    a, b = f"CAST({sql(a)} AS BIGINT)", f"CAST({sql(b)} AS BIGINT)"
    return f"(({a} - pmod({a}, {b})) div {b})"


def floor_multiple_long_sql(a, b) -> str:
    """Largest multiple of the positive constant ``b`` not above ``a``."""
    a, b = f"CAST({sql(a)} AS BIGINT)", f"CAST({sql(b)} AS BIGINT)"
    return f"({a} - pmod({a}, {b}))"


def int_div(a, b) -> Column:
    """Floor of ``a / b`` for whole ``a`` and positive whole ``b``, as a long."""
    return F.expr(f"CAST({floor_div_sql(a, b)} AS BIGINT)")


def round_half_away_sql(num, den, scale: int, precision: int) -> str:
    n, d = f"CAST({sql(num)} AS {_D})", f"CAST({sql(den)} AS {_D})"
    units = floor_div_sql(f"abs({n}) * {2 * 10 ** scale} + {d}", f"{d} * 2")
    return (f"CAST(CASE WHEN {n} < 0 THEN -1 ELSE 1 END * {units} / CAST({10 ** scale} AS {_D})"
            f" AS DECIMAL({precision},{scale}))")


def round_ratio_half_away(num, den, scale: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``den`` is positive; the result is ``decimal(precision, scale)``, NULL
    when either side is NULL or ``den`` is 0.
    """
    return F.expr(round_half_away_sql(num, den, scale, precision))


def round_half_up_sql(num, den) -> str:
    n, d = f"CAST({sql(num)} AS {_D})", f"CAST({sql(den)} AS {_D})"
    return f"CAST({floor_div_sql(f'{n} * 2 + {d}', f'{d} * 2')} AS BIGINT)"


def round_ratio_half_up(num, den) -> Column:
    """``num / den`` rounded to the nearest integer, halves upward, as a long."""
    return F.expr(round_half_up_sql(num, den))
