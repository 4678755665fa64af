"""Language of a text from filters that hold the frequent n-grams of each language.

One table of slots serves 64 languages: bit l of a slot belongs to
language l; more languages take more tables. An n-gram sets its language's
bit in a few slots; the AND of those slots is the set of all languages that
contain the n-gram (and, rarely, others). A text goes to the language with the most of its n-grams,
after the expected number of false hits is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.labelled import hash_share
from plantline.llm.words import blocks, mix

N = 4
HASHES = 3
UNDECIDED = "und"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageFilters:
    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def _codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of lower-case letters and single blanks that begin with a letter, and the text of each."""
    data = np.frombuffer(b"".join(t + b" " * N for t in texts), np.uint8)
    data = np.where(_LETTER[data], data, 32).astype(np.uint32)
    n = len(data) - N + 1
    codes = np.zeros(max(n, 0), np.uint32)
    for j in range(N if n > 0 else 0):
        codes = codes << np.uint32(8) | data[j:j + n]
    ends = np.cumsum([len(t) + N for t in texts])
    at = np.flatnonzero(data[:len(codes)] != 32)
    return codes[at], np.searchsorted(ends, at, "right")


def _places(codes: np.ndarray, slots: int) -> list[np.ndarray]:
    h = mix(codes.astype(np.uint64) + np.uint64(1))
    return [(h >> np.uint64(20 * j)) & np.uint64(slots - 1) for j in range(HASHES)]


def build_filters(grams: dict[str, np.ndarray], slots: int = 1 << 18) -> LanguageFilters:
    """Filters for the n-grams of each language."""
    languages = sorted(grams)
    tables = np.zeros((-(-len(languages) // 64), slots), np.uint64)
    full = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own, bit = tables[i // 64], np.uint64(1 << i % 64)
        for place in _places(grams[language], slots):
            own[np.unique(place)] |= bit
        full[i] = (own & bit != 0).mean()
    return LanguageFilters(languages, tables, full ** HASHES)


def fit_languages(docs: DataFrame, most: int = 2_000, least_share: float = 0.02,
                  lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> LanguageFilters:
    """Filters from the n-grams found in at least least_share of a language's documents.

    About `most` documents with text are read of each language, or all of
    them where it has fewer. So a rare language is learned as well beside
    large ones as alone.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    known = known.where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg(F.least(F.lit(1.0), most / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(hash_share(F.col("id"), F.col("share"))).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = [t.lower().encode("utf-8", "replace") for t in rows["text"]]
                for a, b in blocks(texts):
                    codes, owner = _codes(texts[a:b])
                    pairs = np.unique(codes.astype(np.uint64) << np.uint64(32) | owner.astype(np.uint64))
                    gram, found = np.unique(pairs >> np.uint64(32), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "docs": found})
                yield pd.DataFrame({"lang": [lang], "gram": [-1], "docs": [len(texts)]})

    counts = sample.mapInPandas(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    totals = counts.where("gram = -1").select("lang", F.col("docs").alias("of"))
    frequent = (counts.where("gram >= 0").join(F.broadcast(totals), "lang")
                .where(F.col("docs") >= F.greatest(F.lit(2), F.col("of") * least_share)).select("lang", "gram").toPandas())
    return build_filters({lang: rows["gram"].to_numpy(np.uint32) for lang, rows in frequent.groupby("lang")})


def score_texts(filters: LanguageFilters, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language of each text and its share of all languages' corrected hits."""
    best, scores = [], []
    lower = [t.lower().encode("utf-8", "replace") if t else b"" for t in texts]
    for a, b in blocks(lower):
        codes, owner = _codes(lower[a:b])
        found = np.full((len(filters.slots), len(codes)), 2**64 - 1, np.uint64)
        for place in _places(codes, filters.slots.shape[1]):
            for known, table in zip(found, filters.slots):
                known &= table[place]
        total = np.bincount(owner, minlength=b - a)
        hits = np.stack([np.bincount(owner, (found[i // 64] >> np.uint64(i % 64)) & np.uint64(1), b - a)
                         for i in range(len(filters.languages))], 1) if filters.languages else np.zeros((b - a, 1))
        rate = filters.false_rate if filters.languages else np.zeros(1)
        real = np.maximum(0, (hits - total[:, None] * rate) / (1 - rate))
        top, whole = real.argmax(1), real.sum(1)
        for i in range(b - a):
            letters = filters.languages and texts[a + i] and any(c.isalpha() for c in texts[a + i])
            best.append(filters.languages[top[i]] if letters else UNDECIDED)
            scores.append(float(real[i, top[i]] / whole[i]) if letters and whole[i] else 0.0)
    return best, scores


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred and score (0 to 1).

    A text without a letter, or none, is `und` with score 0; one whose
    n-grams no language knows gets the first language with score 0. Whole
    texts are read; repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lang, value = score_texts(filters, batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": lang, "score": value})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {kind}, lang_pred string, score double")
