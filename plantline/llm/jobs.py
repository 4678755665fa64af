"""Corpus operators applied to the tables of a folder.

Each function takes (spark, source_dir) and returns one row per document
or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.byte_bpe import decoded, encode_texts, read_ranks
from plantline.llm.decontamination import find_leaks
from plantline.llm.language_id import fit_languages, identify_languages
from plantline.llm.license_scan import scan_licenses
from plantline.llm.line_rules import apply_rules
from plantline.llm.mixing import mix_copies
from plantline.llm.ngram_join import near_duplicates
from plantline.llm.quality_cnn import fit_quality, score_quality
from plantline.llm.resampling import resample
from plantline.llm.substring_dedup import repeated_passages
from plantline.llm.token_counts import count_tokens
from plantline.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id; a missing id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under the 32k piece vocabulary, and whether they exceed a 4,096-token window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return count_tokens(_table(spark, source_dir, "documents"), file.read())


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from the fit."""
    docs = _table(spark, source_dir, "documents")
    filters = fit_languages(docs.where(_fold(4) != 2))
    return identify_languages(docs, filters).withColumn("held_out", _fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document; a third of them is held out from the fit."""
    docs = _table(spark, source_dir, "documents")
    net = fit_quality(docs, _table(spark, source_dir, "labels").where(_fold(3) != 1))
    return score_quality(docs, net).withColumn("held_out", _fold(3) == 1).select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of them is held out from the fit."""
    docs = _table(spark, source_dir, "documents")
    model = fit_toxicity(docs, _table(spark, source_dir, "labels").where(_fold(4) != 2))
    return score_toxicity(docs, model).withColumn("held_out", _fold(4) == 2).select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, half as large again as the corpus, takes from each document."""
    copies = mix_copies(_table(spark, source_dir, "documents"))
    return copies.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and line statistics of each document and whether the quality rules keep it."""
    return apply_rules(_table(spark, source_dir, "documents"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return scan_licenses(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of each document under links of 90% common three-word shingles."""
    groups = near_duplicates(_table(spark, source_dir, "documents"), n=3, least=0.9)
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return repeated_passages(_table(spark, source_dir, "documents"))


def target_draw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight, score and rank of each document in a draw of a tenth that resembles the benchmark."""
    drawn = resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document under the 50k byte vocabulary, with digests of its ids and of the text they decode to."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    ids = F.col("ids")
    return encode_texts(_table(spark, source_dir, "documents"), ranks).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded(ids, ranks), 256).alias("decoded_sha256"))
