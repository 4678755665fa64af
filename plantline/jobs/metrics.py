"""Adding metrics to a running warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.jobs.warehouse import _wh, load_fact_sensor
from plantline.operators.merge import insert_missing
from plantline.plans import facts as P
from plantline.sources.warehouse import Warehouse, with_part

WINDOW_KEYS = ["machine_code", "metric_name", "window_start"]


class MetricNameTaken(ValueError):
    """A new metric has the name of another one, so its windows would count twice."""


def _insert(wh: Warehouse, metrics: DataFrame) -> DataFrame:
    """Add the metrics with new ids to ``dim_metric`` and return it."""
    dim = wh.read("dim_metric")
    merged = insert_missing(dim, metrics.dropDuplicates(), "metric_id")
    clash = merged.groupBy("metric_name").count().unionByName(
        merged.groupBy(F.concat(F.lit("id "), F.col("metric_id")).alias("metric_name")).count()).filter("count > 1")
    taken = sorted(r.metric_name for r in clash.collect())
    if taken:
        raise MetricNameTaken(f"more than one metric would have {taken}")
    return wh.overwrite(wh.materialize(merged, "dim_metric"), "dim_metric")


def onboard_metrics(spark: SparkSession, source_dir: str | None, metrics: DataFrame, warehouse=None) -> DataFrame:
    """Add metrics and load the sensor windows that waited for them; windows and readings per metric.

    ``metrics`` has metric_id, metric_name and any other columns of
    ``dim_metric``. An id that exists is ignored, whatever else its row
    says. A new id with a name that is taken fails before anything is
    written. Windows leave the quarantine after they are loaded, so a run
    that stopped can be repeated. Without a warehouse, one is loaded from
    ``source_dir`` first.
    """
    wh = _wh(spark, warehouse)
    if warehouse is None:
        load_fact_sensor(spark, source_dir, warehouse=wh)
    dim_metric, dim_machine = _insert(wh, metrics), wh.read("dim_machine")
    if wh.exists("rej_sensor_agg"):
        added = dim_metric.join(metrics.select("metric_id", "metric_name"), ["metric_id", "metric_name"], "left_semi")
        known, _ = P.split_known_names(wh.read("rej_sensor_agg"), dim_machine, added)
        released = wh.materialize(known, "released_windows")
        facts = P.build_fact_sensor(released, dim_machine, added).select(*P.SENSOR_COLUMNS)
        wh.replace_by_key("fact_sensor", facts, P.SENSOR_KEYS, place=P.date_of_window)
        wh.replace_by_key("rej_sensor_agg", released.limit(0), WINDOW_KEYS, released, "part", lambda k: with_part(k, *WINDOW_KEYS))
    counts = wh.read("fact_sensor").groupBy("metric_id").agg(
        F.count(F.lit(1)).alias("window_count"), F.sum("sample_count").alias("reading_count"))
    return dim_metric.select("metric_id", "metric_name", "unit").join(counts, "metric_id", "left").fillna(0, ["window_count", "reading_count"])
