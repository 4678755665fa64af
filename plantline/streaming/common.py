"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantline.sources.schemas import SOURCE_SCHEMAS
from plantline.sources.tables import source_path

def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A source table read as a stream of arriving files, with its declared schema."""
    schema = SOURCE_SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = source_path(source_dir, table).rstrip("/")
    name = path.rsplit("/", 1)[-1]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) != 1 or not files[0].endswith(f"/{name}"):
        return reader.parquet(path)
    # The file stream source watches folders, so a table that is a single
    # file is selected from its folder by name.
    return reader.option("pathGlobFilter", name).option("recursiveFileLookup", "false").parquet(source_dir.rstrip("/"))


def dealt_by_time(rows: DataFrame, day: str) -> DataFrame:
    """Rows to write by ``day``: each task gets a range of times, so few files come of a day, and a busy day is shared among tasks."""
    return rows.repartitionByRange(day, "ts")


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now, then stop. Restarting
    from the same checkpoint resumes after the last committed batch."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
