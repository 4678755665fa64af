"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def hash_share(key: Column, share: float | Column, salt: int = 0) -> Column:
    """True for about this share of keys, always the same ones."""
    return F.pmod(F.xxhash64(F.lit(salt), key), F.lit(_STEPS)) < F.floor(F.lit(share) * _STEPS)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts of about `most` labelled documents at most: columns id, text, label.

    Rows without id, label or text are left out, and so are ids whose rows
    disagree on the label. The choice depends on the id alone.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
             .where("label = other").select("id", "label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(hash_share(F.col("id"), share))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "id")
