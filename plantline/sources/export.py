"""Exporting result rows as JSON objects, as the query service returns them:
lower-case keys, every key present (NULL as JSON null), zone-less ISO
times with microseconds only when non-zero, decimals as JSON numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_time(c: str):
    """'YYYY-MM-DDTHH:MM:SS' plus '.ffffff' when the microseconds are not 0."""
    text = F.replace(F.col(c).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def json_objects(df: DataFrame, key: str) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(iso_time(f.name).alias(f.name.lower()))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name.lower()))
        else:
            cols.append(F.col(f.name).alias(f.name.lower()))
    return df.select(F.col(key), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("json"))


def export_json_lines(objects: DataFrame, path: str) -> None:
    """Write one JSON object per line (text files) to ``path``."""
    objects.select("json").write.mode("overwrite").text(path)
