"""The star schema derived lazily from the source tables.

Analytics read facts either from a loaded warehouse or, as here, straight
from the sources: each property is a lazy plan, so a query that needs only
production facts never touches telemetry.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantline.operators.fold import fold_batch_status
from plantline.plans import dimensions as dims
from plantline.plans import facts
from plantline.sources.tables import Sources

# Telemetry range loaded into the sensor fact by default: the plant's
# current reporting season. Readings outside it (such as stamps from a
# reset clock) stay out of the fact until a backfill covers them.
SENSOR_LOAD_START = "2026-03-01"
SENSOR_LOAD_END = "2026-06-01"


class Star:
    def __init__(self, spark: SparkSession, source_dir: str,
                 sensor_start=SENSOR_LOAD_START, sensor_end=SENSOR_LOAD_END):
        self.spark = spark
        self.src = Sources(spark, source_dir)
        self.sensor_start = sensor_start
        self.sensor_end = sensor_end

    @cached_property
    def dim_line(self) -> DataFrame:
        return dims.sync_dim_line(self.src.production_line, None)[0]

    @cached_property
    def dim_model(self) -> DataFrame:
        return dims.sync_dim_battery_model(self.src.battery_model, None)[0]

    @cached_property
    def dim_machine(self) -> DataFrame:
        return dims.sync_dim_machine(self.src.machine, self.dim_line, None)[0]

    @cached_property
    def dim_metric(self) -> DataFrame:
        return dims.seed_dim_metric(self.spark)

    @cached_property
    def dim_shift(self) -> DataFrame:
        return dims.dim_shift(self.spark)

    @cached_property
    def dim_defect_type(self) -> DataFrame:
        return dims.build_dim_defect_type(self.spark, self.src.defect_type)

    @cached_property
    def folded_batches(self) -> DataFrame:
        return fold_batch_status(self.src.production_batch, self.src.batch_status_event)

    @cached_property
    def staged_batches(self) -> DataFrame:
        return facts.extract_production_batches(
            self.src.production_batch, self.src.batch_status_event, self.src.production_order)

    @cached_property
    def fact_production(self) -> DataFrame:
        f, _ = facts.build_fact_production(self.staged_batches, self.dim_line, self.dim_model)
        return f

    @cached_property
    def loadable_batches(self) -> DataFrame:
        return facts.loadable_from_facts(self.fact_production)

    @cached_property
    def fact_quality(self) -> DataFrame:
        return facts.build_fact_quality(self.src.qc_record, self.loadable_batches)

    @cached_property
    def fact_defect(self) -> DataFrame:
        return facts.build_fact_defect(self.src.qc_defect, self.fact_quality, self.dim_defect_type)

    @cached_property
    def fact_downtime(self) -> DataFrame:
        return facts.build_fact_downtime(self.src.downtime_event, self.src.event_reason, self.dim_machine)

    @cached_property
    def sensor_windows(self) -> DataFrame:
        return facts.staged_sensor_windows(self.src.sensor_points, self.sensor_start, self.sensor_end)

    @cached_property
    def fact_sensor(self) -> DataFrame:
        return facts.build_fact_sensor(self.sensor_windows, self.dim_machine, self.dim_metric)

    def fact_sensor_named(self) -> DataFrame:
        """Sensor facts with their machine codes and metric names, on which
        filters reach the telemetry scan."""
        return facts.build_fact_sensor(self.sensor_windows, self.dim_machine, self.dim_metric,
                                       keep=("machine_code", "metric_name"))


class LoadedStar:
    """The same accessors over a loaded warehouse: facts are read from
    their ``date_id``-partitioned tables, so period filters prune folders."""

    def __init__(self, warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark

    def __getattr__(self, name: str) -> DataFrame:
        table = {"dim_model": "dim_battery_model"}.get(name, name)
        if table.startswith(("dim_", "fact_")):
            return self.wh.read(table)
        raise AttributeError(name)

    def fact_sensor_named(self) -> DataFrame:
        m = self.wh.read("dim_machine").select("machine_id", "machine_code")
        k = self.wh.read("dim_metric").select("metric_id", "metric_name")
        return self.wh.read("fact_sensor").join(m, "machine_id").join(k, "metric_id")
