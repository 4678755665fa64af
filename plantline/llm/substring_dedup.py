"""Passages that repeat across documents, exactly or with small edits.

Every K consecutive words of a document are a seed. An alignment gains one
for each equal word and loses four for each word of a gap, so a passage that
it keeps begins and ends with K equal words at least: the seeds that two
documents share reach from one end of it to the other. A seed is joined to
its first occurrence only, never to all others. The matches of two documents
are chained in order through a Fenwick tree, with a cost for gaps, and each
chain is aligned word by word over both texts to find where the passage
begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import group_cuts, whole_groups
from plantline.llm.words import blocks, encode, hash_words, shingle_hashes

K = 5
GAP_COST = 0.04
WIDEST_GAP = 50
MARGIN = 100
_SYNC = 3
_REACH = 24


def chain(x: np.ndarray, y: np.ndarray, length: np.ndarray) -> list[list[int]]:
    """Disjoint chains of exact matches (x, y, length) that go forward in both documents.

    A chain scores its matched words less GAP_COST for each word between
    them. The best chain ends before each match come from a Fenwick tree
    over y, filled in the order of x.
    """
    n = len(x)
    rank = np.searchsorted(np.unique(np.concatenate([y, y + length])), np.stack([y, y + length])) + 1
    size = int(rank.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    score, before = length.astype(float), np.full(n, -1)
    ends = sorted(range(n), key=lambda i: x[i] + length[i])
    done = 0
    for i in sorted(range(n), key=lambda i: (x[i], y[i])):
        while done < n and x[ends[done]] + length[ends[done]] <= x[i]:
            e = ends[done]
            value, at = (score[e] + GAP_COST * (x[e] + y[e] + 2 * length[e]), e), rank[1][e]
            while at <= size:
                tree[at] = max(tree[at], value)
                at += at & -at
            done += 1
        best, at = (-np.inf, -1), rank[0][i]
        while at:
            best = max(best, tree[at])
            at -= at & -at
        if best[0] - GAP_COST * (x[i] + y[i]) > 0:
            score[i] += best[0] - GAP_COST * (x[i] + y[i])
            before[i] = best[1]
    chains, used = [], np.zeros(n, bool)
    for i in np.argsort(-score, kind="stable"):
        links = []
        while i >= 0 and not used[i]:
            used[i] = True
            if links and (x[links[-1]] - x[i] - length[i] > WIDEST_GAP or y[links[-1]] - y[i] - length[i] > WIDEST_GAP):
                chains.append(links[::-1])
                links = []
            links.append(int(i))
            i = before[i]
        if links:
            chains.append(links[::-1])
    return chains


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Longest alignment of the beginnings of a and b: words used of each, and equal words.

    Where the sequences part, it goes on at the nearest place where _SYNC
    words agree again, at most _REACH words away. What follows a gap counts
    only if it has four equal words for each word of the gap.
    """
    i = j = equal = score = 0
    best = 0, 0, 0, 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i:i + n] != b[j:j + n])
        run = int(differ[0]) if len(differ) else n
        i, j, equal, score = i + run, j + run, equal + run, score + run
        if score > best[0]:
            best = score, i, j, equal
        ahead_a, ahead_b = a[i:i + _REACH + _SYNC], b[j:j + _REACH + _SYNC]
        if min(len(ahead_a), len(ahead_b)) < _SYNC:
            return best[1:]
        kmers_a, kmers_b = (np.lib.stride_tricks.sliding_window_view(s, _SYNC) for s in (ahead_a, ahead_b))
        p, q = np.nonzero((kmers_a[:, None] == kmers_b).all(2))
        if not len(p):
            return best[1:]
        nearest = np.argmin(np.maximum(p, q) * 64 + p + q)
        i, j = i + int(p[nearest]), j + int(q[nearest])
        score -= 4 * int(max(p[nearest], q[nearest]))


def _matches(rows: DataFrame, kind: str) -> DataFrame:
    """Seeds that an earlier document has too, with their first occurrence: doc_id, first_id, word, and shift, by how many words it lies before.

    Seeds travel in packs, one for each block of texts and part of the hash
    range, which takes a fraction of the room of single rows.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [encode(t) for t in batch["text"]]
            ids = batch["doc_id"].to_numpy()
            for a, b in blocks(data):
                words = hash_words(data[a:b])
                owner = np.repeat(np.arange(b - a), np.diff(words.first))
                at = np.flatnonzero(owner[:1 - K] == owner[K - 1:])
                seeds = shingle_hashes(words.hashes, K)[at]
                part = (seeds % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                part, seeds, owner, at = part[order], seeds[order], owner[at[order]], at[order]
                word = (at - words.first[owner]).astype(np.uint32)
                out = []
                cuts = group_cuts(part)
                for s, e in zip(cuts[:-1], cuts[1:]):
                    docs = group_cuts(owner[s:e])
                    # Words are counted from the seed before, which leaves small numbers.
                    steps = np.diff(word[s:e], prepend=np.uint32(0))
                    steps[docs[:-1]] = word[s:e][docs[:-1]]
                    out.append((part[s], ids[a:b][owner[s:e][docs[:-1]]], _planes(np.diff(docs), 4), _planes(seeds[s:e] // np.uint64(parts), 5), _planes(steps, 4)))
                yield pd.DataFrame(out, columns=["part", "ids", "counts", "seeds", "words"])

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for packs in whole_groups(batches, "part"):
            if not len(packs):
                continue
            seeds = np.concatenate([_whole(x, 5) for x in packs["seeds"]])
            order = np.argsort(seeds)
            same = seeds[order[1:]] == seeds[order[:-1]]
            order = order[np.append(same, False) | np.insert(same, 0, False)]
            ids, rank = np.unique(np.concatenate(packs["ids"].tolist()), return_inverse=True)
            counts = np.concatenate([_whole(x, 4) for x in packs["counts"]]).astype(np.int64)
            steps = np.concatenate([_whole(x, 4) for x in packs["words"]]).astype(np.int64)
            word, heads = np.cumsum(steps), np.cumsum(counts) - counts
            word = (word - np.repeat(word[heads] - steps[heads], counts))[order].astype(np.int32)
            doc = np.repeat(rank, counts)[order]
            seeds = seeds[order]
            order = np.lexsort((word, doc, seeds))
            seeds, doc, word = seeds[order], doc[order], word[order]
            cuts = group_cuts(seeds)
            first = np.repeat(cuts[:-1], np.diff(cuts))
            at = np.flatnonzero(doc != doc[first])
            at = at[np.lexsort((word[at], doc[at]))]  # neighbours are alike, so the rows take less room
            yield pd.DataFrame({"doc_id": ids[doc[at]], "first_id": ids[doc[first[at]]], "word": word[at], "shift": word[at] - word[first[at]]})

    packs = rows.mapInPandas(pack, f"part int, ids array<{kind}>, counts binary, seeds binary, words binary")
    return packs.repartitionById(parts, "part").mapInPandas(match, f"doc_id {kind}, first_id {kind}, word int, shift int")


def _planes(numbers: np.ndarray, size: int) -> bytes:
    """The lowest `size` bytes of each number, all first bytes before all second ones, so that empty ones compress well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1)[:, :size].T).tobytes()


def _whole(planes: bytes, size: int) -> np.ndarray:
    """The numbers of _planes()."""
    numbers = np.zeros((len(planes) // size, 8), np.uint8)
    numbers[:, :size] = np.frombuffer(planes, np.uint8).reshape(size, -1).T
    return numbers.view(np.uint64).ravel()


def _repetitive(rows: np.ndarray, x: np.ndarray, y: np.ndarray, spans: list[tuple[int, int]], shortest: int) -> list[tuple[np.ndarray, int, int]]:
    """Stretches with seeds throughout that the spans leave open: the last match of each run, the first word and the end.

    Text that repeats itself has its seeds at one place of the first
    document, so its matches make no chain; its stretches are aligned whole.
    """
    rows = rows[np.argsort(x[rows], kind="stable")]
    cuts = np.flatnonzero(np.diff(x[rows], prepend=-2 * WIDEST_GAP, append=2**40) > WIDEST_GAP)
    found = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        s, e = rows[a], rows[b - 1]
        closed = sum(max(0, min(x[e], x[v]) - max(x[s], x[u]) + K) for u, v in spans)
        if x[e] + K - x[s] - closed >= shortest:
            stretch = rows[a:b]
            found.append((stretch[group_cuts(x[stretch] - y[stretch])[1:] - 1], x[s], x[e] + K))
    return found


def _seams(known: np.ndarray, at: np.ndarray, length: np.ndarray, spans: list[tuple[int, int]], shortest: int, least_words: int) -> np.ndarray:
    """Short matches worth aligning: within text that is known throughout for least_words, but that no chain explains.

    A passage can consist of pieces that were each seen before in another
    document. Then only the seeds across their seams lead to the document
    that has the whole passage too.
    """
    if not len(known):
        return np.zeros(0, np.int64)
    edges = np.flatnonzero(np.diff(known, prepend=-2**40, append=2**62) > K)
    heads, tails = known[edges[:-1]], known[edges[1:] - 1] + K
    stretch = np.searchsorted(heads, at, "right") - 1
    spans = sorted(spans)
    starts = np.array([s for s, _ in spans], np.int64)
    reach = np.maximum.accumulate(np.array([-1, *(e for _, e in spans)], np.int64))
    explained = reach[np.searchsorted(starts, at, "right")] >= at + length
    return np.flatnonzero((length < shortest) & (tails[stretch] - heads[stretch] >= least_words) & ~explained)


def _chains(matches: DataFrame, kind: str, least_words: int) -> DataFrame:
    """Chains of matches with the last seed of each of their runs in both documents: doc_id, first_id, at, first_at, since, until.

    A chain may be half as long as a passage: the seeds at its ends can
    have their first occurrence in another document. since and until bound
    the stretch of the document in which seeds of any earlier document
    follow each other: the passage cannot go on beyond it.
    """
    shortest = least_words // 2

    def chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "doc_id"):
            doc, first = rows["doc_id"].to_numpy(), rows["first_id"].to_numpy()
            x = rows["word"].to_numpy(np.int64)
            y = x - rows["shift"].to_numpy(np.int64)
            # Matches on one diagonal with little between them are one.
            step = np.diff(x, prepend=x[:1]) > K
            runs = group_cuts(doc, first, x - y, np.cumsum(step))
            begin, end = runs[:-1], runs[1:] - 1
            length = x[end] - x[begin] + K
            document = group_cuts(doc)
            base = np.repeat(np.arange(len(document) - 1) << 32, np.diff(document))
            known = np.sort(base + x)
            out = []
            pairs = group_cuts(doc[begin], first[begin])
            low, high = (f.reduceat(v, pairs[:-1]) if len(begin) else v for f, v in ((np.minimum, x[begin]), (np.maximum, x[end] + K)))
            for i in np.flatnonzero(high - low >= shortest):
                a, b = pairs[i], pairs[i + 1]
                links = [[0]] if b - a == 1 else chain(x[begin[a:b]], y[begin[a:b]], length[a:b])
                links = [c for c in links if x[end[a + c[-1]]] + K - x[begin[a + c[0]]] >= shortest]
                out += [(end[a + np.array(c)], x[begin[a + c[0]]], x[end[a + c[-1]]] + K) for c in links]
                if b - a > 1:
                    spans = [(begin[a + c[0]], end[a + c[-1]]) for c in links]
                    out += _repetitive(np.arange(begin[a], end[b - 1] + 1), x, y, spans, shortest)
            spans = [(base[c[0]] + s, base[c[0]] + e) for c, s, e in out if e - s >= least_words]
            out += [(end[pairs[i]:pairs[i] + 1], low[i], high[i]) for i in _seams(known, base[begin[pairs[:-1]]] + low, high - low, spans, shortest, least_words)]
            edges = np.flatnonzero(np.diff(known, prepend=-2**40, append=2**62) > WIDEST_GAP)
            heads = known[edges[:-1]]
            for i, (c, s, e) in enumerate(out):
                low = known[edges[np.searchsorted(heads, base[c[0]] + s, "right") - 1]]
                high = known[edges[np.searchsorted(heads, base[c[0]] + e - K, "right")] - 1]
                out[i] = c, low - base[c[0]], high - base[c[0]] + K
            yield pd.DataFrame([(doc[c[0]], first[c[0]], x[c], y[c], s, e) for c, s, e in out], columns=["doc_id", "first_id", "at", "first_at", "since", "until"])

    dealt = matches.repartition("doc_id").sortWithinPartitions("doc_id", "first_id", "shift", "word")
    return dealt.mapInPandas(chains, f"doc_id {kind}, first_id {kind}, at array<int>, first_at array<int>, since int, until int")


def _cut(rows: DataFrame, kind: str) -> DataFrame:
    """The text from since to until with MARGIN words on both sides; `at` counts from its first word, `from` is its first character."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, text = [], None
            for doc, first, at, first_at, since, until, whole in batch.itertuples(index=False, name=None):
                if whole != text:
                    text, data = whole, encode(whole)
                    words = hash_words([data])
                low, high = max(0, since - MARGIN), min(len(words.starts), until + MARGIN) - 1
                out.append((doc, first, at - low, first_at, data[words.starts[low]:words.ends[high]].decode(), len(data[:words.starts[low]].decode())))
            yield pd.DataFrame(out, columns=["doc_id", "first_id", "at", "first_at", "passage", "from"])

    return rows.mapInPandas(cut, f"doc_id {kind}, first_id {kind}, at array<int>, first_at array<int>, passage string, from int")


def _align(pairs: DataFrame, kind: str, least_words: int, least_alike: float) -> DataFrame:
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, text = [], None
            for doc, first, at, first_at, passage, begin, whole in batch.itertuples(index=False, name=None):
                if whole != text:
                    text, q = whole, hash_words([encode(whole)]).hashes
                data = encode(passage)
                words = hash_words([data])
                p, done = words.hashes, 0
                for x, y in zip(at, first_at):
                    if x + K <= done:
                        continue
                    right, first_right, equal = extend(p[x:], q[y:])
                    left, first_left, more = extend(p[:x][::-1], q[:y][::-1])
                    done = max(done, x + right)
                    size = max(left + right, first_left + first_right)
                    if left + right >= least_words and equal + more >= least_alike * size:
                        start, end = (begin + len(data[:byte].decode()) for byte in (words.starts[x - left], words.ends[x + right - 1]))
                        out.append((doc, first, start, end, left + right, (equal + more) / size))
            yield pd.DataFrame(out, columns=["doc_id", "first_id", "start", "end", "n_words", "alike"])

    return pairs.mapInPandas(align, f"doc_id {kind}, first_id {kind}, start int, end int, n_words int, alike double")


def repeated_passages(docs: DataFrame, least_words: int = 50, least_alike: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of least_words or more that an earlier document has too: doc_id, first_id, start, end, n_words, alike.

    start and end are character positions in the text of doc_id; first_id
    is the earliest document, by id, with the same seeds. alike is the share
    of equal words in the alignment. A passage in many documents has a row
    for each of them but the first. Documents without id or text have no
    passages; rows that repeat an id are one document.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    chains = _chains(_matches(rows, kind), kind, least_words)
    # Both joins read the same table under another name, so its texts are shuffled once.
    own, other = rows.alias("own"), rows.alias("other")
    here = _cut(chains.withColumnRenamed("doc_id", "id").join(own, F.col("id") == F.col("own.doc_id"))
                .select(F.col("id").alias("doc_id"), "first_id", "at", "first_at", "since", "until", "text"), kind)
    both = here.withColumnRenamed("doc_id", "id").join(other, F.col("first_id") == F.col("other.doc_id")).select(
        F.col("id").alias("doc_id"), "first_id", "at", "first_at", "passage", "from", "text")
    return _align(both, kind, least_words, least_alike).distinct()


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """docs without the passages that an earlier document has; a document with no other word is left out.

    how: as for repeated_passages. The first document keeps its passage.
    """
    key, spans = "__repeats_id", "__repeats"
    found = (repeated_passages(docs, id_col=id_col, text_col=text_col, **how).groupBy(F.col("doc_id").alias(key))
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans)))
    rest = F.expr(f"""aggregate({spans}, struct('' AS kept, 0 AS at),
        (a, s) -> struct(concat(a.kept, substring({text_col}, a.at + 1, greatest(0, s.start - a.at))) AS kept, greatest(a.at, s.end) AS at),
        a -> concat(a.kept, substring({text_col}, a.at + 1)))""")
    joined = docs.join(found, docs[id_col] == found[key], "left")
    cut = joined.withColumn(text_col, F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(rest))
    return cut.where(F.col(spans).isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
