"""Groups of documents whose sets of word n-grams overlap, by vertical partitioning.

The global order of n-grams is the order of their hashes. It is cut into
fragments, the same for all documents:

* Candidates. The first n-gram of a fragment is the same in two documents
  with a probability equal to their similarity. SIGNATURES times, the first
  n-grams of a few fragments make one signature; documents that link share
  one with a probability above 1 - 1e-9. A short text leaves fragments
  empty. Each of those takes the first n-gram of the whole text in an order
  of its own, which is as likely to be the same; so short texts with little
  in common don't gather under one signature.
* Filter. A sketch has one parity bit for each of many further fragments,
  SPREAD times as many as the set has n-grams or more, so that few n-grams
  share a bit. Each n-gram in which two sets differ flips one bit, so sketches
  never differ in more bits than the sets in n-grams, and those of sets that
  share only a part differ in too many.
* Count. Overlaps of a pair are counted in each of a few wide fragments on
  its own and summed up, so that long documents are spread over tasks.

Documents with the same set are one class from the start. Among documents
with the same signature the first pass takes only the pairs needed to
connect them; after those are verified, the second takes every remaining
pair that could still connect two components. So large groups of near
copies don't turn into all of their pairs, and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import group_cuts, whole_groups
from plantline.llm.components import connected_components
from plantline.llm.storage import stored
from plantline.llm.words import blocks, encode, hash_words, mix, text_shingles

SIGNATURES = 24
COUNTED = 4
SPREAD = 4


def signature_width(least: float) -> int:
    """Number of fragments in a signature: the most that still miss a link with a probability below 1e-9."""
    width = 1
    while (1 - least ** (width + 1)) ** SIGNATURES < 1e-9:
        width += 1
    return width


def describe(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and parity sketch (64-bit words, a power of two of them) of a sorted set of n-gram hashes."""
    fragments = SIGNATURES * width
    place = (grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
    first = np.zeros(fragments, np.uint64)
    filled, at = np.unique(place, return_index=True)
    first[filled] = grams[at]
    if len(grams) and len(filled) < fragments:
        empty = np.setdiff1d(np.arange(fragments), filled)
        first[empty] = mix(grams[:, None] ^ mix(empty.astype(np.uint64) + np.uint64(1))).min(0)
    signatures = np.zeros(SIGNATURES, np.uint64)
    for part in first.reshape(SIGNATURES, width).T:
        signatures = mix(signatures * np.uint64(31) + part)
    size = max(256, SPREAD << (len(grams) - 1).bit_length()) if len(grams) else 256
    bits = np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1
    return mix(signatures + np.arange(SIGNATURES, dtype=np.uint64)), np.packbits(bits).view(np.uint64)


def _document_sets(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    data = [encode(t) for t in texts]
    for a, b in blocks(data):
        yield from (np.unique(s) for s in text_shingles(hash_words(data[a:b]), n))


def _differ(least: float, sizes: np.ndarray, size: int) -> np.ndarray:
    """N-grams in which sets of these sizes may differ and still link."""
    return np.floor((sizes + size) * (1 - least) / (1 + least) + 1e-9)


class _Sketches:
    """Sketches of one signature's documents, by their width."""

    def __init__(self, sketches: list[np.ndarray]) -> None:
        self.sketches, self.width = sketches, np.array([len(s) for s in sketches])
        self.at = {int(w): np.flatnonzero(self.width == w) for w in np.unique(self.width)}
        self.whole = {w: np.stack([sketches[i] for i in at]) for w, at in self.at.items()}
        self.half = {w: _folded(rows) for w, rows in self.whole.items()}

    def apart(self, i: int) -> np.ndarray:
        """Bits in which the sketches before i differ from it; too many where one set is far larger.

        The wider of two sketches is folded to the width of the other.
        """
        mine, bits = self.sketches[i], np.full(i, np.iinfo(np.int64).max)
        for width, rows, own in ((len(mine), self.whole, mine), (len(mine) * 2, self.half, mine), (len(mine) // 2, self.whole, _folded(mine[None])[0])):
            if width in self.at:
                before = self.at[width][:np.searchsorted(self.at[width], i)]
                bits[before] = np.bitwise_count(rows[width][:len(before)] ^ own).sum(1, dtype=np.int64)
        return bits


def _folded(rows: np.ndarray) -> np.ndarray:
    middle = rows.shape[1] // 2
    return rows[:, :middle] ^ rows[:, middle:]


def candidate_pairs(sizes: np.ndarray, sketches: list[np.ndarray], roots: np.ndarray, least: float, spanning: bool) -> Iterator[tuple[int, int]]:
    """Pairs of one signature's documents that the sketches let pass and whose roots differ: all, or enough to connect the same documents."""
    roots, group = roots.copy(), _Sketches(sketches)
    for i in range(1, len(sizes)):
        apart = group.apart(i)
        small, large = np.minimum(sizes[:i], sizes[i]), np.maximum(sizes[:i], sizes[i])
        near = np.flatnonzero((apart <= _differ(least, sizes[:i], sizes[i])) & (small >= large * least - 1e-9) & (roots[:i] != roots[i]))
        if not spanning:
            yield from ((int(j), i) for j in near)
            continue
        near = near[np.argsort(apart[near], kind="stable")]
        _, best = np.unique(roots[near], return_index=True)
        for j in near[best]:
            yield int(j), i
            roots[:i + 1][roots[:i + 1] == roots[j]] = roots[i]


def _pairs(members: DataFrame, least: float, spanning: bool) -> DataFrame:
    """Candidate pairs (a, b) of members (signature, node, size, sketch, root), each once."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "signature"):
            cuts = group_cuts(rows["signature"].to_numpy())
            node, size, root = (rows[c].to_numpy() for c in ("node", "size", "root"))
            sketch = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
            found = [(node[a + i], node[a + j]) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1
                     for i, j in candidate_pairs(size[a:b], sketch[a:b], root[a:b], least, spanning)]
            ends = np.sort(np.array(found, np.int64).reshape(-1, 2), 1)
            yield pd.DataFrame({"a": ends[:, 0], "b": ends[:, 1]})

    dealt = members.repartition("signature").sortWithinPartitions("signature", "node")
    return dealt.mapInPandas(search, "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs whose overlap, summed over the fragments, reaches the similarity."""
    side = lambda end: sets.select(F.col("node").alias(end), "part", F.col("grams").alias(f"{end}_grams"), F.col("size").alias(f"{end}_size"))
    parts = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COUNTED - 1))))
    both = parts.join(side("a"), ["a", "part"]).join(side("b"), ["b", "part"])
    counted = both.select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_grams", "b_grams")).alias("common"))
    total = counted.groupBy("a", "b").agg(F.sum("common").alias("common"), F.first("a_size").alias("a_size"), F.first("b_size").alias("b_size"))
    percent = round(least * 100)
    return total.where(F.col("common") * 100 >= (F.col("a_size") + F.col("b_size") - F.col("common")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, n: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, class_id and component_id.

    A document's set holds its distinct n-word shingles, or its whole
    sequence if it has fewer words. Two documents link when their sets'
    Jaccard similarity is at least `least`, in whole percent. class_id is
    the smallest id with the same set, component_id the smallest that links
    reach. A document without words has an empty set and links with none;
    its own id is both. Repeated rows give repeated results; null ids come
    last in a component.
    """
    width = signature_width(least)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def describe_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for grams in _document_sets(batch["text"].tolist(), n):
                signatures, sketch = describe(grams, width)
                out.append((_node(grams), len(grams), signatures.view(np.int64), sketch.tobytes()))
            yield pd.DataFrame(out, columns=["node", "size", "signatures", "sketch"]).assign(doc_id=batch["doc_id"].to_numpy())

    described = stored(rows.mapInPandas(describe_all, f"node long, size long, signatures array<long>, sketch binary, doc_id {kind}"))
    classes = stored(described.where("size > 0").groupBy("node", "size").agg(
        F.min("doc_id").alias("class_id"), F.first("signatures").alias("signatures"), F.first("sketch").alias("sketch")))
    # Most signatures belong to one set alone; only the others are worth a sketch.
    signed = classes.select("node", F.explode("signatures").alias("signature"))
    common = signed.groupBy("signature").count().where("count > 1").select("signature")
    shared = stored(signed.join(common, "signature"))
    members = shared.join(classes.select("node", "size", "sketch"), "node")

    first = stored(_pairs(members.withColumn("root", F.col("node")), least, True))
    near = stored(first.select(F.explode(F.array("a", "b")).alias("node")).distinct())

    def cut_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for grams in _document_sets(batch["text"].tolist(), n):
                place = grams >> np.uint64(62)
                out += [(_node(grams), len(grams), part, grams[place == part].view(np.int64)) for part in range(COUNTED)]
            yield pd.DataFrame(out, columns=["node", "size", "part", "grams"])

    texts = rows.join(near.join(classes, "node").select(F.col("class_id").alias("doc_id")).distinct(), "doc_id")
    sets = stored(texts.mapInPandas(cut_sets, "node long, size long, part int, grams array<long>").dropDuplicates(["node", "part"]))

    links = stored(_verified(first, sets, least))
    roots = connected_components(links)
    rest = members.join(near, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    second = _pairs(rest, least, False).join(first, ["a", "b"], "left_anti")
    links = links.unionAll(stored(_verified(second, sets, least)))
    roots = connected_components(links)

    named = classes.join(roots, "node", "left").select("node", "class_id", F.coalesce("root", "node").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("class_id").alias("component_id")), "root").drop("root")
    return (described.select("doc_id", "node", F.col("size").alias("n_shingles")).join(named, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _node(grams: np.ndarray) -> int:
    """Name of a set: a 64-bit hash of its sorted n-grams."""
    place = mix(np.arange(1, len(grams) + 1, dtype=np.uint64))
    return int(mix(np.array([(grams * (place | np.uint64(1))).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def drop_near_duplicates(docs: DataFrame, n: int = 5, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one document, the one of the smallest id, of each component of near duplicates.

    Rows without id stay, and so do all rows that share the id that stays.
    """
    groups = near_duplicates(docs, n, least, id_col, text_col)
    surplus = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(surplus, id_col, "left_anti")
