"""Quality of texts from a byte-level convolutional network in NumPy.

A filter gives each of WIDTH neighbouring bytes a learned weight. Texts are
cut into overlapping chunks that cover them whole; each filter keeps its
largest response in a chunk, the chunks of a text are averaged, and one
weighted sum gives the probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.labelled import labelled_texts
from plantline.llm.words import blocks, encode

WIDTH = 6
FILTERS = 16
CHUNK = 512
STEP = 448


@dataclass
class QualityNet:
    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    constant: float


def _responses(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Response of every filter at every start in the last axis of data."""
    n = data.shape[-1] - WIDTH + 1
    out = filters[0][data[..., :n]]
    for j in range(1, WIDTH):
        out += filters[j][data[..., j:j + n]]
    return out


def chunk_starts(length: int) -> np.ndarray:
    """Starts of the chunks that cover a text of this many bytes."""
    return np.arange(0, max(1, length - (CHUNK - STEP)), STEP)


def score_bytes(net: QualityNet, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality of each text."""
    scores = []
    for a, b in blocks(texts, 250_000):
        part = texts[a:b]
        begin = np.cumsum([0, *(len(t) + WIDTH for t in part)])
        data = np.frombuffer(b"".join(t + bytes(WIDTH) for t in part) + bytes(WIDTH), np.uint8)
        starts = [chunk_starts(len(t)) for t in part]
        owner = np.repeat(np.arange(len(part)), [len(s) for s in starts])
        low = np.concatenate([s + x for s, x in zip(starts, begin)])
        high = np.minimum(low + CHUNK, np.array([x + max(1, len(t)) for t, x in zip(part, begin)])[owner])
        pooled = np.empty((len(low), FILTERS), np.float32)
        for i in range(0, len(low), 512):
            x, y = low[i:i + 512], high[i:i + 512]
            response = _responses(net.filters, data[x[0]:y[-1] + WIDTH])
            pooled[i:i + 512] = np.maximum.reduceat(response, np.stack([x, y], 1).ravel() - x[0])[::2]
        pooled = np.maximum(0, pooled + net.bias)
        mean = np.add.reduceat(pooled, np.searchsorted(owner, np.arange(len(part)))) / np.bincount(owner)[:, None]
        scores.append(1 / (1 + np.exp(-np.clip(mean @ net.weights + net.constant, -30, 30))))
    return np.concatenate(scores) if scores else np.zeros(0)


def train(chunks: np.ndarray, owner: np.ndarray, y: np.ndarray, epochs: int = 14, seed: int = 5) -> QualityNet:
    """Fit a network by Adam. chunks: rows of CHUNK + WIDTH bytes, sorted by owner; y: a label for each owner.

    Both labels weigh the same in sum, so that 0.5 parts them however rare one is.
    """
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    first = np.searchsorted(owner, np.arange(len(y) + 1))
    weight = np.where(y > 0.5, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for batch in np.array_split(order, max(1, len(y) // 48)):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            doc = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            size = np.bincount(doc, minlength=len(batch))[:, None]
            data = chunks[rows]
            response = _responses(params[0], data)
            at = response.argmax(1)
            top = np.take_along_axis(response, at[:, None], 1)[:, 0] + params[1]
            live = np.maximum(0, top)
            mean = np.zeros((len(batch), FILTERS), np.float32)
            np.add.at(mean, doc, live)
            mean /= size
            p = 1 / (1 + np.exp(-np.clip(mean @ params[2] + params[3], -30, 30)))
            error = ((p - y[batch]) * weight[batch] / len(batch)).astype(np.float32)
            back = (error[:, None] * params[2] / size)[doc] * (top > 0)
            grads = [np.zeros_like(params[0]), back.sum(0), mean.T @ error, error.sum(keepdims=True)]
            k = np.broadcast_to(np.arange(FILTERS), at.shape)
            for j in range(WIDTH):
                np.add.at(grads[0][j], (np.take_along_axis(data, at + j, 1), k), back)
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for param, grad, (m, v) in zip(params, grads, moments):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                param -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return QualityNet(params[0], params[1], params[2], float(params[3][0]))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 3_000, chunks_each: int = 6) -> QualityNet:
    """Train on at most about `most` labelled texts, each seen through up to chunks_each chunks spread over all of it."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, y in zip(batch["id"], batch["text"], batch["label"]):
                data = encode(text)
                starts = chunk_starts(len(data))
                for s in starts[np.unique(np.linspace(0, len(starts) - 1, chunks_each).astype(int))]:
                    rows.append((key, data[s:s + CHUNK], float(y > 0)))
            yield pd.DataFrame(rows, columns=["id", "data", "y"])

    texts = labelled_texts(docs, labels, label, most)
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInPandas(cut, f"id {kind}, data binary, y double").toPandas().sort_values(["id", "data"], ignore_index=True)
    if rows.empty:
        return QualityNet(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS), np.zeros(FILTERS), 0.0)
    owner, ids = pd.factorize(rows["id"])
    chunks = np.frombuffer(b"".join(bytes(d).ljust(CHUNK + WIDTH - 1, b"\0") for d in rows["data"]), np.uint8).reshape(len(rows), -1)
    return train(chunks, owner, rows.groupby("id", sort=False)["y"].first().to_numpy())


def score_quality(docs: DataFrame, net: QualityNet, id_col: str = "doc_id", text_col: str = "text", cut: float = 0.5) -> DataFrame:
    """One row per document: doc_id, score (0 to 1, higher for good quality) and predicted (1 from `cut` up).

    Whole texts are read. A missing text counts as empty, which is one
    chunk of padding; repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": score_bytes(net, [encode(t) for t in batch["text"]]).astype(float)})

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= cut).cast("int"))
