"""Mix sources of documents to target weights by systematic sampling.

Each document of a source expects target / size copies of itself. The
expected copies are summed up along the source, in order of falling size;
one random offset is added, and a document is taken once for each whole
number that its stretch of the sum crosses. So each document gets its
expected number of copies, rounded up or down, and as neighbours in the
order have nearly the same size, so does the source in words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantline.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_PARTS = 512


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source, from columns source and source_size.

    Sources in code-point order, null last, weigh `weights`, repeating, and
    share `total` times all words. No target exceeds `most` times its
    source's size; what is over goes to the others by weight. That is a
    common level times the weight, cut at the limit: the level follows from
    the sources in the order in which a rising level reaches their limits.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 11,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, text_key, size, source_size, target (its source's) and copies.

    size is the number of words of the text, 0 without one; a document or
    source without words gets no copies. Repeated rows are documents of
    their own. The same table and seed give the same copies.

    A source is cut into parts by size and by hash, which are numbered each
    on its own, so that no task holds a whole source.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(source_col).alias("source"),
                              F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    rows = (rows.withColumn("step", -F.floor(F.log2(F.greatest(F.col("size"), F.lit(1))) * 16))
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(_PARTS))))
    parts = stored(rows.groupBy("source", "step", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, most)
    before = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumnsRenamed({"source": "of", "step": "at_step", "part": "at_part"})
              .join(targets.withColumnRenamed("source", "target_of"), F.expr("of <=> target_of")).drop("target_of", "n", "words"))
    within = Window.partitionBy("source", "step", "part").orderBy(F.desc("size"), "doc_id", "text_key")
    numbered = (rows.withColumn("row", F.row_number().over(within))
                .join(placed, F.expr("source <=> of and step = at_step and part = at_part")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    passed = lambda row: F.floor(F.round(row * rate, 6) + offset)
    end = F.col("before") + F.col("row")
    return numbered.select("doc_id", "text_key", "source", "size", "source_size", "target",
                           F.when(F.col("size") > 0, passed(end) - passed(end - 1)).otherwise(0).alias("copies"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """docs with each row as often as the mix takes it; how: as for mix_copies."""
    key, text, n = "__mix_id", "__mix_text", "__mix_copies"
    copies = (mix_copies(docs, id_col=id_col, text_col=text_col, source_col=source_col, **how).where("copies > 0")
              .groupBy(F.col("doc_id").alias(key), F.col("text_key").alias(text), F.col("source").alias("__mix_source"))
              .agg(F.sum("copies").alias(n), F.count("*").alias("__mix_rows")))
    same = docs[id_col].eqNullSafe(copies[key]) & (F.xxhash64(docs[text_col]) == copies[text]) & docs[source_col].eqNullSafe(copies["__mix_source"])
    each = F.ceil(F.col(n) / F.col("__mix_rows")).cast("int")
    return docs.join(copies, same).withColumn(n, F.explode(F.sequence(F.lit(1), each))).select(*(docs[c] for c in docs.columns))
