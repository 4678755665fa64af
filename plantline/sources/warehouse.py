"""The warehouse store: Parquet tables under one root folder.

Dimensions are small unpartitioned tables. Facts are partitioned by
``date_id`` so that period filters prune whole folders, and reloads replace
rows by business key by rewriting only the partitions they touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantline.operators.lookup import shuffled


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint folder when it was set programmatically)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared work folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_work_dir(spark) + "/rdd")


def _balanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Shape the rows for a write: the rebalance hint lets adaptive
    execution cluster rows by the table partition (one writer per date
    instead of one per task and date) while splitting a large date into
    several files of the advisory size and merging tiny ones."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


STATE_PARTS = 16
KEYS_PER_BLOCK = 1_000_000


def with_part(df: DataFrame, *keys: str) -> DataFrame:
    """Add a hash partition column for keyed state tables."""
    return df.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(STATE_PARTS)).cast("int"))


class Warehouse:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of tables this process has written or read, so later
        # reads skip schema inference and existence probes.
        self._schemas: dict[str, T.StructType] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in the shared work folder, unique to this run."""
        return cls(spark, f"{shared_work_dir(spark)}/plantline/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        if table in self._schemas:
            return True
        try:
            self._schemas[table] = self.spark.read.parquet(self.path(table)).schema
            return True
        except AnalysisException:
            return False

    def _load(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schemas[table]).parquet(self.path(table))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table, or an empty frame of ``schema`` when it was never written."""
        if self.exists(table):
            df = self._load(table)
            if schema is not None:
                df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            return df
        if schema is None:
            raise FileNotFoundError(self.path(table))
        return self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, table: str, partition_by: str | None = None) -> DataFrame:
        """Replace the whole table with ``df`` and return the table as written."""
        writer = _balanced(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(table))
        self._remember(table, df, partition_by)
        if partition_by and not self._load(table).inputFiles():
            # Without rows there is no partition, and so no file that tells a later reader the columns.
            self.spark.createDataFrame([], self._schemas[table]).coalesce(1).write.mode("overwrite").parquet(self.path(table))
        return self._load(table).select(*df.columns)

    def _remember(self, table: str, df: DataFrame, partition_by: str | None) -> None:
        fields = [f for f in df.schema.fields if f.name != partition_by]
        fields += [f for f in df.schema.fields if f.name == partition_by]
        self._schemas[table] = T.StructType(fields)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table))
        self._remember(table, df, None)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once to a scratch table of this run and read it back.

        Cuts the lineage (so the result can overwrite tables it was read
        from) with one write, where an eager checkpoint computes twice.
        """
        path = f"{self.root}/_scratch/{name}-{uuid.uuid4().hex[:12]}"
        _balanced(df, None).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _blocks(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("key_block", F.expr(f"CAST({key} div {KEYS_PER_BLOCK} AS INT)"))

    def _note_dates(self, table: str, rows: DataFrame, key: str, partition_by: str) -> None:
        """Add the partitions of ``rows`` to the index that tells where each key's rows lie.

        The index only grows, and it grows before the table does. So a run
        that stops in between leaves an entry too many, never one too few.
        """
        index = f"{table}_places"
        pairs = self._blocks(rows.select(key, partition_by).distinct(), key)
        if self.exists(index):
            blocks = [r[0] for r in pairs.select("key_block").distinct().collect()]
            known = self._load(index).filter(F.col("key_block").isin(blocks))
            pairs = pairs.join(shuffled(known), [key, partition_by, "key_block"], "left_anti")
        _balanced(pairs, "key_block").write.mode("append").partitionBy("key_block").parquet(self.path(index))
        self._remember(index, pairs, "key_block")

    def _places(self, table: str, keys: DataFrame, key: str, partition_by: str) -> DataFrame:
        """Partitions that may hold rows of ``keys``: a read of the index blocks of these keys."""
        index = f"{table}_places"
        if not self.exists(index):
            self._note_dates(table, self._load(table), key, partition_by)
        blocks = [r[0] for r in self._blocks(keys, key).select("key_block").distinct().collect()]
        return self._load(index).filter(F.col("key_block").isin(blocks)).join(shuffled(keys), key, "left_semi").select(partition_by)

    def replace_by_key(
        self,
        table: str,
        rows: DataFrame,
        keys: list[str],
        delete_keys: DataFrame | None = None,
        partition_by: str = "date_id",
        place: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Delete every row whose key is staged, then insert ``rows``.

        ``delete_keys`` defaults to the keys of ``rows``; passing a wider key
        set (for example every staged inspection) removes rows that have no
        replacement. Only partitions that may hold a deleted row or get a new
        one are read and rewritten. ``place`` adds the partition column to
        keys that decide it, like the start of a sensor window; for other
        keys, which must be single numbers, an index kept beside the table
        tells where their rows lie. The merged partitions are first written
        to a scratch table of the run, which cuts their lineage from the
        files about to be overwritten. Running the same replacement twice
        leaves the table unchanged.
        """
        if not self.exists(table):
            return self.overwrite(rows, table, partition_by)
        rows = self.materialize(rows, table)
        if delete_keys is None:
            delete_keys = rows.select(*keys)
        delete_keys = delete_keys.select(*keys).distinct()
        if place is None:
            places = self._places(table, delete_keys, keys[0], partition_by)
            self._note_dates(table, rows, keys[0], partition_by)
        else:
            places = place(delete_keys).select(partition_by)
        # Bounded by the calendar, so collecting them is cheap.
        touched = [r[0] for r in rows.select(partition_by).union(places).distinct().collect()]
        if not touched:
            return self.read(table).select(*rows.columns)
        old = self.read(table).select(*rows.columns).filter(F.col(partition_by).isin(touched))
        merged = self.materialize(old.join(shuffled(delete_keys), keys, "left_anti").unionByName(rows), table)
        remaining = {r[0] for r in merged.select(partition_by).distinct().collect()}
        (_balanced(merged, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(self.path(table)))
        self._empty(table, set(touched) - remaining, partition_by)
        return self._load(table).select(*rows.columns)

    def _empty(self, table: str, partitions: set, partition_by: str) -> None:
        """Leave partitions without rows, each on its own: the overwrite of a table passes over those it has no rows for."""
        fields = [f for f in self._schemas[table].fields if f.name != partition_by]
        nothing = self.spark.createDataFrame([], T.StructType(fields)).coalesce(1)
        for value in sorted(partitions):
            nothing.write.mode("overwrite").parquet(f"{self.path(table)}/{partition_by}={value}")
