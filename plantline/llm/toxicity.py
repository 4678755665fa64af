"""Toxicity of texts from how well two Zstandard dictionaries compress their words.

One dictionary is trained on toxic text, one on ordinary text: each holds
the words that tell its class from the other. The window is a single word,
written several times because the compressor leaves very short blocks as
they are. Windows that the toxic dictionary shortens by more than a
threshold count against the text; a logistic curve over their shares,
fitted on labelled texts that the dictionaries have not seen, gives the
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.labelled import hash_share, labelled_texts
from plantline.llm.words import blocks, encode, hash_words

REPEATS = 6
THRESHOLDS = (0.3, 0.4, 0.5, 0.6)
_LETTERS = bytes(c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c > 127 else 32 for c in range(256))


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def typical_words(counts: pd.DataFrame, toxic_docs: int, ordinary_docs: int, size: int = 3_000) -> tuple[bytes, bytes]:
    """Contents of both dictionaries from the number of documents of each class that hold a word.

    The most telling words stand last, where references to them are short.
    """
    toxic, ordinary = counts["toxic"].to_numpy(), counts["ordinary"].to_numpy()
    odds = np.log(np.maximum(toxic, 0.5) / max(1, toxic_docs) / ((ordinary + 0.5) / max(1, ordinary_docs)))

    def joined(chosen: np.ndarray, weight: np.ndarray, most: int) -> bytes:
        words, length = [], 1
        for i in sorted(np.flatnonzero(chosen), key=lambda i: (-weight[i], counts["word"].iat[i])):
            word = counts["word"].iat[i].encode()
            if (length := length + len(word) + 1) > most:
                break
            words.append(word)
        return b" " + b" ".join(reversed(words)) + b" "

    telling = (toxic >= 3) & (odds > 2)
    return joined(telling, toxic * odds, size), joined(~telling & (ordinary >= 3), ordinary.astype(float), 4 * size)


def _compressor(content: bytes):
    import zstandard as z

    how = z.ZstdCompressionParameters(window_log=14, hash_log=12, chain_log=12, search_log=4, min_match=4, target_length=32,
                                      strategy=z.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
    return z.ZstdCompressor(dict_data=z.ZstdCompressionDict(content.ljust(8), dict_type=z.DICT_TYPE_RAWCONTENT), compression_params=how)


class Windows:
    """Compresses each distinct word of a block of texts with both dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.pair = _compressor(toxic), _compressor(ordinary)

    def savings(self, words: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, in parts of the word's length."""
        import zstandard as z

        if not words:
            return np.zeros(0)
        windows = [(b" " + w) * REPEATS + b" " for w in words]
        length = np.array([len(w) for w in windows], np.uint64)
        where = np.stack([np.cumsum(length) - length, length], 1).astype(np.uint64)
        frames = z.BufferWithSegments(b"".join(windows), where.tobytes())
        sizes = []
        for compressor in self.pair:
            out = compressor.multi_compress_to_buffer(frames)
            sizes.append(np.fromiter((len(out[i]) for i in range(len(out))), np.int64, len(out)))
        return (sizes[1] - sizes[0]) / (length / REPEATS)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text: root of the share, and logarithm of the number, of windows above each threshold."""
        rows = []
        plain = [encode(t).translate(_LETTERS) for t in texts]
        for a, b in blocks(plain):
            words = hash_words(plain[a:b])
            _, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            owner = np.repeat(np.arange(b - a), np.diff(words.first))
            saved = self.savings([plain[a + owner[i]][words.starts[i]:words.ends[i]] for i in at])[back]
            total = np.maximum(1, np.diff(words.first))
            above = [np.bincount(owner, saved >= t, b - a) for t in THRESHOLDS]
            rows.append(np.stack([*(np.sqrt(n / total) for n in above), *(np.log1p(n) for n in above)], 1))
        return np.concatenate(rows) if rows else np.zeros((0, 2 * len(THRESHOLDS)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last for the constant) of a ridge logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    keep = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 12_000) -> ToxicityModel:
    """Train both dictionaries on two thirds of at most about `most` labelled texts and the thresholds' curve on the rest."""
    texts = labelled_texts(docs, labels, label, most)
    first = hash_share(F.col("id"), 2 / 3, salt=1)

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["label"]):
                words = {w for w in encode(text).translate(_LETTERS).decode("utf-8", "ignore").split(" ") if w}
                yield pd.DataFrame({"word": ["", *words], "toxic": int(toxic > 0), "ordinary": int(toxic <= 0)})

    counts = (texts.where(first).mapInPandas(distinct, "word string, toxic long, ordinary long").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).where("toxic >= 3 or ordinary >= 3").toPandas())
    whole = counts[counts["word"] == ""]
    counts = counts[counts["word"] != ""].reset_index(drop=True)
    toxic, ordinary = typical_words(counts, int(whole["toxic"].sum()), int(whole["ordinary"].sum()))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(toxic, ordinary)
        for batch in batches:
            yield pd.DataFrame({"x": list(windows.features(batch["text"].tolist())), "y": (batch["label"] > 0).astype(float)})

    rows = texts.where(~first).mapInPandas(features, "x array<double>, y double").toPandas()
    x = np.array(rows["x"].tolist()).reshape(len(rows), 2 * len(THRESHOLDS))
    return ToxicityModel(toxic, ordinary, fit_logistic(x, rows["y"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   cut: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher for toxic) and predicted (1 from `cut` up).

    All words of whole texts are compressed. An empty or missing text has
    no window above a threshold and gets the lowest score of the model.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(model.toxic, model.ordinary)
        for batch in batches:
            x = windows.features(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-(x @ model.weights[:-1] + model.weights[-1])))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= cut).cast("int"))
