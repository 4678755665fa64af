"""Business classifications as Column expressions (arguments are column
names or SQL text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantline.functions.sqltext import sql

# Slippage classes: at most 5 minutes over plan is on time, at most 15 is
# minor; anything more, or an unknown slippage, is late.
ON_TIME_MAX_MIN = 5
MINOR_LATE_MAX_MIN = 15

# Process type from keywords in the upper-cased line name, first match wins.
PROCESS_KEYWORDS = (("COS", "ASSEMBLY"), ("FORMATION", "FORMATION"), ("PASTING", "PASTING"))
PROCESS_UNKNOWN = "UNKNOWN"

# Capacity class from case-sensitive substrings of the model code, first match wins.
CAPACITY_CLASSES = (("60AH", "Standard"), ("75AH", "Premium"), ("100AH", "Heavy"))
CAPACITY_UNKNOWN = "Unknown"

CHEMISTRY = "Lead-Acid"


def adherence_status(slippage) -> Column:
    s = sql(slippage)
    return F.expr(f"CASE WHEN {s} <= {ON_TIME_MAX_MIN} THEN 'ON_TIME' "
                  f"WHEN {s} <= {MINOR_LATE_MAX_MIN} THEN 'MINOR_LATE' ELSE 'LATE' END")


def process_type(name) -> Column:
    up = f"upper({sql(name)})"
    branches = " ".join(f"WHEN contains({up}, '{k}') THEN '{v}'" for k, v in PROCESS_KEYWORDS)
    return F.expr(f"CASE {branches} ELSE '{PROCESS_UNKNOWN}' END")


def capacity_class(code) -> Column:
    c = sql(code)
    branches = " ".join(f"WHEN contains({c}, '{k}') THEN '{v}'" for k, v in CAPACITY_CLASSES)
    return F.expr(f"CASE {branches} ELSE '{CAPACITY_UNKNOWN}' END")


def line_code(line_src_id) -> Column:
    """'L' and the source id left-padded to two characters (longer ids are cut)."""
    return F.expr(f"concat('L', lpad(CAST({sql(line_src_id)} AS STRING), 2, '0'))")
