"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, source_dir) and returns the documents it
keeps, with the columns of `docs`. run() writes every stage to the shared
checkpoint folder and hands the written table to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.batches import keep_rows
from plantline.llm.decontamination import drop_leaks
from plantline.llm.mixing import mix_documents
from plantline.llm.ngram_join import drop_near_duplicates
from plantline.llm.quality_cnn import fit_quality, score_bytes
from plantline.llm.storage import shared_folder
from plantline.llm.substring_dedup import cut_repeats
from plantline.llm.words import encode


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a network trained on the labelled ones calls good."""
    net = fit_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return keep_rows(docs, "text", lambda texts: score_bytes(net, [encode(t) for t in texts]) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has."""
    return cut_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents, some repeated, in the target shares of their sources."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of the documents in source_dir."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
