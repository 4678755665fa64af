"""Documents that hold items of a benchmark.

A passage that is like an item shares five-word shingles with it, so the
places where a document has a shingle of an item are all there is to
compare. Each gives the passage that would hold the whole item, verified by
the exact weighted similarity of the shingles of both. Items of fewer words
are looked for letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import keep_rows
from plantline.llm.storage import stored
from plantline.llm.words import Words, blocks, encode, hash_words, shingle_hashes

SHINGLE = 5
LEAST_BYTES = 15
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _spaced(text: bytes) -> bytes:
    """Lower-case words with one blank before each and one at the end."""
    return b" ".join([b"", *text.lower().split(), b""])


def _is_item(n_words: int, spaced: bytes) -> bool:
    return n_words > 1 or n_words == 1 and len(spaced) - 2 >= LEAST_BYTES


class ItemIndex:
    """Items of a benchmark, ready to be found in texts.

    An item of fewer than five words, such as a question in a script without
    spaces, must be in a text exactly. A single word below LEAST_BYTES is
    left out: any text may hold it.

    Where the items are a part of a benchmark, `held` tells how many items of
    the whole have a shingle, if more than one, and `total` how many there are.
    """

    def __init__(self, ids: list, texts: list[str | None], held: dict[int, int] | None = None, total: int | None = None) -> None:
        self.ids, self.shingles, self.lengths = [], [], []
        self.short: list[tuple[int, bytes]] = []
        data = [encode(t).translate(_PLAIN) for t in texts]
        words = hash_words(data)
        grams, owners, offsets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            own, text = len(self.ids), _spaced(data[i])
            if not _is_item(b - a, text):
                continue
            self.ids.append(ids[i])
            self.lengths.append(int(b - a))
            found = shingle_hashes(words.hashes[a:b], SHINGLE)
            self.shingles.append(set(found.tolist()))
            if b - a < SHINGLE:
                # Letters beyond ASCII may belong to a script that has no blanks around words.
                self.short.append((own, text[text[1] > 127:len(text) - (text[-2] > 127)]))
            grams.append(found)
            owners.append(np.full(len(found), own))
            offsets.append(np.arange(len(found)))
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owners, self.offsets = grams[order], np.concatenate(owners)[order], np.concatenate(offsets)[order]
        total = len(self.ids) if total is None else total
        held = Counter(g for own in self.shingles for g in own) if held is None else held
        self.rarest = float(np.log1p(total))
        self.weights = {g: float(np.log1p(total / held.get(g, 1))) for own in self.shingles for g in own}
        self.gram_weights = np.array([self.weights[g] for g in self.grams.tolist()])
        self.item_weights = np.array([sum(self.weights[g] for g in own) for own in self.shingles])
        self.mask = np.uint64((1 << max(16, (8 * len(grams)).bit_length())) - 1)
        self.known = np.zeros(int(self.mask) + 1, bool)
        self.known[self.grams & self.mask] = True

    def similarity(self, own: int, passage: np.ndarray) -> float:
        """Weight of the shingles in both over those in either.

        A shingle of the item weighs less the more items hold it; what only the passage has weighs most.
        """
        here, item = set(shingle_hashes(passage, SHINGLE).tolist()), self.shingles[own]
        return sum(self.weights[g] for g in here & item) / (self.item_weights[own] + self.rarest * len(here - item))

    def _places(self, words: Words, least: float) -> Iterator[tuple[int, int, int]]:
        """(text, item, start) of each passage that shares a shingle with an item, in texts that share enough for `least`."""
        grams = shingle_hashes(words.hashes, SHINGLE)
        at = np.flatnonzero(self.known[grams & self.mask])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        count = high - low
        place = np.repeat(at, count)
        hit = np.arange(len(place)) + np.repeat(low - np.cumsum(count) + count, count)
        text = np.searchsorted(words.first, place, "right") - 1
        inside = place + SHINGLE <= words.first[text + 1]
        place, hit, text = place[inside], hit[inside], text[inside]
        own = self.owners[hit]
        _, pair = np.unique(text * len(self.ids) + own, return_inverse=True)
        enough = np.bincount(pair, self.gram_weights[hit])[pair] >= least * self.item_weights[own] - 1e-9 if len(pair) else pair > 0
        start = np.maximum(place - self.offsets[hit], words.first[text])
        yield from np.unique(np.stack([text, own, start], 1)[enough], axis=0).tolist()

    def search(self, texts: list[str | None], least: float) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the best passage for each text and item that has one of at least `least`."""
        data = [encode(t).translate(_PLAIN) for t in texts]
        for a, b in blocks(data, 1_000_000):
            words = hash_words(data[a:b])
            found: dict[tuple[int, int], tuple[float, int]] = {}
            for text, own, start in self._places(words, least):
                end = min(start + self.lengths[own], int(words.first[text + 1]))
                alike = self.similarity(own, words.hashes[start:end])
                if alike >= least and alike > found.get((text, own), (0, 0))[0]:
                    found[text, own] = alike, start - int(words.first[text])
            for text in range(b - a if self.short else 0):
                spaced = _spaced(data[a + text])
                for own, item in self.short:
                    if (at := spaced.find(item)) >= 0:
                        found[text, own] = 1.0, spaced.count(b" ", 0, at + 1) - 1
            for (text, own), (alike, start) in sorted(found.items()):
                yield a + text, own, start, alike


def _shared_shingles(rows: DataFrame) -> DataFrame:
    """Shingles that several items hold: gram, n, and the blocks they are in. The row without gram counts all items."""
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [encode(t).translate(_PLAIN) for t in batch["text"]]
            words = hash_words(data)
            for text, block, a, b in zip(data, batch["block"], words.first[:-1], words.first[1:]):
                if _is_item(b - a, _spaced(text)):
                    grams = np.unique(shingle_hashes(words.hashes[a:b], SHINGLE)).view(np.int64)
                    yield pd.DataFrame({"block": block, "gram": pd.array([None, *grams.tolist()], "Int64")})

    grams = rows.select("text", "block").mapInPandas(distinct, "block int, gram long")
    return stored(grams.groupBy("gram").agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks")).where("n > 1 OR gram IS NULL"))


def item_blocks(items: DataFrame, id_col: str, text_col: str, most_bytes: int = 8_000_000) -> Iterator[ItemIndex]:
    """The benchmark in blocks of about most_bytes of text, each small enough to send to every executor.

    Shingles are weighed over the whole benchmark, so the blocks don't change what is found.
    """
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // most_bytes)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(max(1, n))).cast("int"))
    shared = _shared_shingles(rows) if n > 1 else None
    for i in range(n):
        block = rows.where(F.col("block") == i).orderBy("id", "text").toPandas()
        held = total = None
        if shared is not None:
            own = shared.where(F.array_contains("blocks", i) & F.col("gram").isNotNull()).select("gram", "n").toPandas()
            held = dict(zip(own["gram"].to_numpy(np.int64).view(np.uint64).tolist(), own["n"].tolist()))
            total = shared.where("gram IS NULL").select(F.sum("n")).first()[0] or 0
        yield ItemIndex(block["id"].tolist(), block["text"].tolist(), held, total)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of documents that repeat a benchmark item: doc_id, item_id, first_word, n_words, similarity.

    One row for each document and item, with the passage most like it.
    Whole texts are searched, once for each block of items. Rows without
    text have no passages; an empty benchmark gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = (f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {items.schema[item_col].dataType.simpleString()}, "
              "first_word long, n_words long, similarity double")

    def searched(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].tolist()
                yield pd.DataFrame([(ids[t], index.ids[own], start, index.lengths[own], alike)
                                    for t, own, start, alike in index.search(batch["text"].tolist(), least)],
                                   columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return rows.mapInPandas(search, schema)

    found = [searched(index) for index in item_blocks(items, item_col, item_text_col)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """docs without the rows whose text holds a benchmark item."""
    def clean(index: ItemIndex):
        def keep(texts: list[str | None]) -> np.ndarray:
            good = np.ones(len(texts), bool)
            good[[t for t, *_ in index.search(texts, least)]] = False
            return good
        return keep

    for index in item_blocks(items, item_col, item_text_col):
        docs = keep_rows(docs, text_col, clean(index))
    return docs
