"""Importance resampling of documents towards a target distribution.

Features are runs of consecutive words, hashed into buckets. A bucket gains
what it is likelier among the target texts than in the corpus, a document
weighs the mean gain of its features, and noise from a hash of its id turns
the highest scores into a weighted draw without replacement.

Newlines separate words, so a corpus is counted by lines: equal lines are
brought together first, the features of each distinct line are counted once
and multiplied by its occurrences, and the runs that go on across a newline
are counted separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_KEPT = 500_000
# A-Z count as a-z; digits, letters and all bytes beyond ASCII make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Words of a text; a missing text has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def runs(words: list[bytes], longest: int) -> Iterator[bytes]:
    """All runs of 1 to `longest` consecutive words."""
    yield from words
    for n in range(2, longest + 1):
        yield from map(b" ".join, zip(*(words[i:] for i in range(n))))


def runs_across_lines(text: str, longest: int) -> Iterator[bytes]:
    """The runs of a text that contain a newline."""
    before: list[bytes] = []
    for line in text.split("\n"):
        words = split_words(line)
        both, cut = before + words[:longest - 1], len(before)
        for start in range(cut):
            for end in range(max(cut + 1, start + 2), min(start + longest, len(both)) + 1):
                yield b" ".join(both[start:end])
        before = (before + words)[1 - longest:]


class _Values(dict):
    """Value of a feature by its bucket, remembered for up to MOST_KEPT features."""

    def __init__(self, values: list[int]) -> None:
        self.values_of = values

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= MOST_KEPT:
            self.clear()
        value = self[feature] = self.values_of[zlib.crc32(feature) % len(self.values_of)]
        return value


def _bucket_sums(features: DataFrame) -> DataFrame:
    return features.groupBy("bucket").agg(F.sum("n").alias("n"))


def count_buckets(docs: DataFrame, longest: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """Number of features of all texts in each bucket. Null texts have none."""
    def tally(batches: Iterator[pa.RecordBatch], features_of) -> Iterator[pa.RecordBatch]:
        places, counts = _Values(list(range(buckets))), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, times in zip(batch.column("line").to_pylist(), batch.column("times").to_pylist()):
                found = np.fromiter(map(places.__getitem__, features_of(text)), np.int64)
                np.add.at(counts, found, times)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    texts = docs.select(F.col(text_col).alias("line")).where("line is not null")
    lines = texts.select(F.explode(F.split("line", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    found = lines.mapInArrow(lambda rows: tally(rows, lambda line: runs(split_words(line), longest)), "bucket long, n long")
    if longest > 1:
        across = texts.withColumn("times", F.lit(1)).mapInArrow(
            lambda rows: tally(rows, lambda text: runs_across_lines(text, longest)), "bucket long, n long")
        found = found.unionAll(across)
    counts = np.zeros(buckets, np.int64)
    for row in _bucket_sums(found).collect():  # one row for each bucket at most
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousand times the log of how much likelier each bucket is in the target, each count plus one."""
    more = len(corpus)
    whole, aim = int(corpus.sum()) + more, int(target.sum()) + more
    return [math.floor(1000 * math.log((int(t) + 1) * whole / ((int(s) + 1) * aim))) for s, t in zip(corpus, target)]


def weigh(docs: DataFrame, gains: list[int], longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain, 0 without features) of each document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = _Values(gains)
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                found = [gain[feature] for feature in runs(words, longest)]
                out.append((len(words), len(found), sum(found) // len(found) if found else 0))
            columns = np.array(out, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(score, f"doc_id {kind}, n_words long, n_features long, weight long")


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """scored with `rank`: 1, 2, 3... for the highest `percent` of the eligible rows' scores, ties to the smaller doc_id, else null.

    Scores are whole numbers of a narrow range, so a table of their counts
    stays small however many documents there are; it tells how many rows lie
    before each score, and only rows of one score are sorted together.
    """
    drawn = scored.where(eligible).count() * percent // 100
    counts = scored.where(eligible).groupBy(F.col("score").alias("level")).count()
    before = counts.select("level", (F.sum("count").over(Window.orderBy(F.desc("level"))) - F.col("count")).alias("before"))
    placed = scored.join(F.broadcast(before), F.expr(f"{eligible} and score = level"), "left")
    near = placed.where(F.col("before") < drawn)
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = near.select(*scored.columns, F.when(place <= drawn, place).cast("long").alias("rank"))
    rest = placed.where(F.col("before").isNull() | (F.col("before") >= drawn))
    return ranked.unionAll(rest.select(*scored.columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank.

    The documents with a rank are the draw: `percent` of those with at least
    least_words words, likelier the more they resemble the texts of
    `target`. A null text has no words and weight 0; a null id counts as
    empty. Repeated rows have equal scores and take ranks of their own. An
    empty target favours rare features; an empty corpus gives no rows.
    """
    from plantline.llm.storage import stored

    gains = bucket_gains(count_buckets(docs, longest, buckets, text_col), count_buckets(target, longest, buckets, text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(share)))
    scored = stored(weigh(docs, gains, longest, id_col, text_col).withColumn("score", (F.col("weight") + noise).cast("long")))
    return rank_highest(scored, f"n_words >= {least_words}", percent)
