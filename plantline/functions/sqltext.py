"""SQL-text building blocks for Column expressions.

Expressions are composed as SQL text and turned into one Column with
``F.expr``. A nested expression built from ``pyspark.sql.functions`` calls
costs one driver round trip per node; as text it is parsed once, which
keeps the planning time of the larger fact builds low.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql(x) -> str:
    """SQL text of a column name or an expression given as text."""
    if isinstance(x, str):
        return f"`{x}`" if _IDENT.match(x) else f"({x})"
    raise TypeError("pass a column name or SQL text")


def col(text: str) -> Column:
    return F.expr(text)
