"""Row accounting after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantline.jobs.warehouse import FACTS, LOAD_END, LOAD_START, _wh, load_all_facts
from plantline.operators.fold import fold_batch_status
from plantline.operators.sensors import sensor_windows, widen_to_windows
from plantline.plans import reconcile as R
from plantline.sources.tables import Sources

LOST_ROWS = "lost_source_rows"


def reconcile_loads(spark: SparkSession, source_dir: str, start=LOAD_START, end=LOAD_END, warehouse=None) -> DataFrame:
    """Source rows per fact and outcome after the load of a range.

    A row is loaded, open, out of range, waiting, rejected or lost. The
    facts are read as stored, so a row deleted by hand shows as lost. The
    keys of lost rows are written to ``lost_source_rows``; their counts are
    taken in the same pass. Without a warehouse, one is loaded first.
    """
    src, wh = Sources(spark, source_dir), _wh(spark, warehouse)
    if warehouse is None:
        load_all_facts(spark, source_dir, start, end, wh)
    production, quality, defect, downtime, sensor = (wh.read(name) for name in FACTS)
    outcomes = reduce(DataFrame.unionAll, [
        R.production_outcomes(fold_batch_status(src.production_batch, src.batch_status_event), production, start, end),
        R.quality_outcomes(src.qc_record, quality, production, start, end),
        R.defect_outcomes(src.qc_defect, src.qc_record, defect, quality, wh.read("dim_defect_type"), start, end),
        R.downtime_outcomes(src.downtime_event, downtime, start, end),
        R.sensor_outcomes(sensor_windows(src.sensor_points), sensor, wh.read("dim_machine"), wh.read("dim_metric"), *widen_to_windows(start, end)),
    ])
    seen = Observation("outcomes")
    counts = [F.count_if((F.col("fact_name") == f) & (F.col("outcome") == o)).alias(f"{f}/{o}") for f in FACTS for o in R.OUTCOMES]
    wh.overwrite(outcomes.observe(seen, *counts).filter("outcome = 'LOST'").drop("outcome"), LOST_ROWS)
    rows = [(*name.split("/"), n) for name, n in seen.get.items() if n]
    return spark.createDataFrame(rows, "fact_name string, outcome string, source_rows bigint")
