"""Reading source tables and stamping lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.sources.schemas import DELIVERY_SCHEMAS, SOURCE_SCHEMAS

SCHEMAS = SOURCE_SCHEMAS | DELIVERY_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema.

    The declared schema is also the projection: columns the caller does not
    select are pruned by Catalyst before the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(source_dir, name))


class Sources:
    """Lazy accessors for the operational tables under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_source(self.spark, self.source_dir, name)
        raise AttributeError(name)


def ts_literal(value: str | dt.datetime | None) -> Column | None:
    """A zone-less timestamp literal, or None."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def read_window(df: DataFrame, ts_col: str, start=None, end=None) -> DataFrame:
    """Rows whose ``ts_col`` lies in the half-open window ``[start, end)``.

    Either bound may be None (open). The comparison is a plain filter, so it
    is pushed into the Parquet scan as row-group statistics filters.
    """
    cond = F.col(ts_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts_col) >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col(ts_col) < ts_literal(end))
    return df.filter(cond)


def with_lineage(df: DataFrame, src_system: str, run_id: str, loaded_at: Column | None = None) -> DataFrame:
    """Stamp source system, run id and load time on every row."""
    return df.withColumns({
        "src_system": F.lit(src_system).cast("string"),
        "run_id": F.lit(run_id).cast("string"),
        "loaded_at": loaded_at if loaded_at is not None else F.current_timestamp(),
    })


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast incoming columns to a declared schema.

    Text timestamps with or without fractional seconds, ISO dates and
    numbers in text become typed values; a value that does not parse
    becomes NULL (``try_cast``) instead of failing the load. Numbers are
    brought to the declared decimal precision. Columns missing from
    ``df`` come back as typed NULLs; extra columns are dropped.
    """
    from pyspark.sql import types as T

    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            cols.append(F.expr(f"try_cast(`{f.name}` AS DATE)").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.regexp_replace(c.cast("string"), "T", " ")
            cols.append(F.try_to_timestamp(text).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name))
    return df.select(*cols)
