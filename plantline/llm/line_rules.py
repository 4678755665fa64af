"""Quality rules over words and lines, and lines that many documents of a host share.

Lines are lower-cased, trimmed and hashed. A line found in more documents
of its host than the limit is boilerplate and is taken out; a document that
loses too much of its text that way is rejected, and so is one whose rest
fails the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.storage import stored

_SPACE = r"\x20\x09-\x0D"
WINDOW = 8

# Words of every 8-word window that occurs twice or more. let: transform(array(x), name -> ...)[0] computes x once.
_REPEATED = f"""
transform(array(transform(words, w -> xxhash64(w))), h ->
  CASE WHEN size(h) <= {WINDOW} THEN 0L ELSE
    transform(array(transform(sequence(1, size(h) - {WINDOW - 1}), i -> xxhash64(slice(h, i, {WINDOW})))), x ->
      CASE WHEN size(array_distinct(x)) = size(x) THEN 0L ELSE
        transform(array(sort_array(transform(x, (v, i) -> struct(v, i)))), s ->
          aggregate(
            sort_array(transform(
              filter(s, (e, i) -> coalesce(get(s, i - 1).v = e.v, false) OR coalesce(get(s, i + 1).v = e.v, false)), e -> e.i)),
            struct(0L AS n, 0 AS end),
            (a, i) -> struct(a.n + i + {WINDOW} - greatest(i, a.end) AS n, i + {WINDOW} AS end),
            a -> a.n))[0]
      END)[0]
  END)[0]
"""
_WORDS = f"array_remove(split(text, r'[{_SPACE}]+'), '')"
_LINES = fr"filter(split(text, r'\n'), l -> l RLIKE r'[^{_SPACE}]')"
_KEY = "xxhash64(lower(trim(l)))"
# Boilerplate lines sent to every task; 8 MB. With more of them, texts are dealt out by host.
SENT_LINES = 1_000_000


def _texts(docs: DataFrame, id_col: str, text_col: str, host_col: str, *also: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.coalesce(text_col, F.lit("")).alias("text"), *also)


def word_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", also: tuple[str, ...] = ()) -> DataFrame:
    """Counts of each document, and the hash and length of each of its lines.

    Columns: doc_id, host, text, n_words, word_chars, n_symbols, n_dup_lines
    (lines with a word that equal an earlier one), n_repeat_words (words in
    8-word windows found twice or more), lines, and those of docs named in
    also. A missing text has none.
    """
    return _texts(docs, id_col, text_col, host_col, *also).withColumn("words", F.expr(_WORDS)).select(
        "doc_id", "host", "text",
        F.size("words").cast("long").alias("n_words"),
        F.expr("cast(length(array_join(words, '')) as long)").alias("word_chars"),
        F.expr("cast(length(text) - length(translate(text, '#*$%&|<>', '')) as long)").alias("n_symbols"),
        F.expr(f"transform(array({_LINES}), l -> cast(size(l) - size(array_distinct(l)) as long))[0]").alias("n_dup_lines"),
        F.expr(_REPEATED).alias("n_repeat_words"),
        F.expr(f"transform({_LINES}, l -> struct({_KEY} AS line, length(l) AS chars))").alias("lines"), *also)


def _shared_lines(texts: DataFrame, least_docs: int, most_share: float) -> DataFrame:
    """Hashes of the lines in more than least_docs documents and more than most_share of those of their host: of (the host), shared."""
    # Every document also has the line null, which so counts the documents of its host.
    once = texts.select(
        "host", F.xxhash64("doc_id", "host", "text").alias("row"),
        F.expr(f"array_append(array_distinct(transform({_LINES}, l -> {_KEY})), CAST(NULL AS BIGINT))").alias("lines")).dropDuplicates(["row"])
    counts = stored(once.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("docs"))
                    .where((F.col("docs") > least_docs) | F.col("line").isNull()))
    hosts = counts.where("line IS NULL").select(F.col("host").alias("of"), F.col("docs").alias("host_docs"))
    return (counts.where("line IS NOT NULL").join(hosts, F.expr("host <=> of")).where(F.col("docs") > F.col("host_docs") * most_share)
            .select("of", F.col("line").alias("shared")))


def apply_rules(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3, least_docs: int = 20, most_share: float = 0.01,
                most_removed: float = 0.5, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Statistics and verdict of each document: base_failed, removed_chars, kept and rest.

    base_failed: fewer than least_words words, or more than most_repeated
    of them in repeated windows. A line is boilerplate in more than
    least_docs documents and more than most_share of the documents of its
    host (documents without a host form one; repeated rows are one document).
    rest is the text without its boilerplate lines, null where it has none.
    A document is kept unless it or its rest failed, or boilerplate makes
    more than most_removed of its lines' length.

    Texts are read twice, for their lines and for the verdict, and not
    shuffled: a host's boilerplate lines are few and go to its documents.
    """
    texts = _texts(docs, id_col, text_col, host_col)
    shared = _shared_lines(texts, least_docs, most_share)
    cuts = shared.groupBy("of").agg(F.collect_list("shared").alias("cut")).hint("broadcast" if shared.count() <= SENT_LINES else "merge")
    stats = (word_statistics(texts.join(cuts, F.expr("host <=> of"), "left"), host_col="host", also=("cut",))
             .withColumn("cut", F.expr("array_intersect(lines.line, cut)")))
    rest = fr"CASE WHEN size(cut) > 0 THEN array_join(filter(split(text, r'\n'), l -> NOT array_contains(cut, {_KEY})), '\n') END"
    judged = (stats.withColumn("removed_chars", F.expr("aggregate(filter(lines, l -> array_contains(cut, l.line)), 0L, (a, l) -> a + l.chars)"))
              .withColumn("text", F.expr(rest)).withColumn("words", F.expr(_WORDS))
              .withColumn("rest_words", F.size("words")).withColumn("rest_repeats", F.expr(f"CASE WHEN text IS NOT NULL THEN {_REPEATED} END")))

    def failed(words: str, repeats: str):
        return (F.col(words) < least_words) | (F.col(repeats) * 100 > F.col(words) * round(100 * most_repeated))

    chars = F.expr("aggregate(lines, 0L, (a, l) -> a + l.chars)")
    passed = ~F.col("base_failed") & (F.col("removed_chars") <= chars * most_removed) & (F.col("text").isNull() | ~failed("rest_words", "rest_repeats"))
    return judged.withColumn("base_failed", failed("n_words", "n_repeat_words")).withColumn("kept", passed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed_chars", "kept", F.col("text").alias("rest"))
