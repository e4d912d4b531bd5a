"""Exact Jaccard join of documents on their word n-grams, with prefix trees.

1. A document with a partner shares most of its n-grams.  Those that occur in
   no other document are counted on a fixed part of all hashes; a document with
   more of them than a partner could miss has none and goes no further.
2. Documents with equal sets are one from here on.
3. In an order that puts rare n-grams first, two linked sets share one of their
   first few.  Documents tied by such n-grams form a cluster.
4. A cluster's sets, ordered by frequency, are stored in a prefix tree.  Many
   sets descend it at once and carry the size of their overlap; a subtree is
   left when the rest of its sets is too short to reach the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsignal.llm.buffers import mix, powers, slices, text_bytes
from newsignal.llm.components import connected_components, label_components
from newsignal.llm.repeats import PACKED, corpus_bytes, gathered, pack_keys, ranges_for, repeated_keys
from newsignal.session import cut_lineage

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE = mix(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64) + np.uint64(1))
_BYTE[_SPACES] = 0
SAMPLED = 0.35
CLUSTER_TOKENS = 2_000_000
NO_ID = -(1 << 63)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z as a-z) of the texts, and the offsets of the texts in them."""
    inside = ~_SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    sums = np.add.reduceat(_BYTE[data] * powers(_BASE, len(data)), at)
    return mix(sums * powers(_INVERSE, len(data))[at]), np.searchsorted(at, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``n``-word shingles of each text; of a shorter text, one of all its words."""
    words, ends = word_hashes(data, offsets)
    h = np.zeros(len(words), np.uint64)
    for k in range(min(n, len(words))):
        h[: len(words) - k] = h[: len(words) - k] * np.uint64(_BASE) + words[k:]
    h, out = mix(h), []
    for lo, hi in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if hi - lo >= n:
            out.append(np.unique(h[lo : hi - n + 1]))
        elif hi > lo:
            value = hi - lo
            for w in words[lo:hi].tolist():
                value = (value * _INVERSE + w) % (1 << 64)
            out.append(mix(np.array([value], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


class PrefixTree:
    """Sets as sorted arrays of small numbers, merged where they begin alike; nodes in depth-first order."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.level, self.tokens, self.rest, self.least, self.end, self.leaves = [], [], [], [], [], []
        stack = [(0, len(order), 0, 0)]
        open_nodes: list[int] = []
        while stack:
            lo, hi, depth, level = stack.pop()
            while len(open_nodes) > level:
                self.end[open_nodes.pop()] = len(self.level)
            first, last = sets[order[lo]], sets[order[hi - 1]]
            both = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:both] != last[depth:both])
            to = depth + int(differ[0]) if len(differ) else both
            own = order[lo:hi]
            self.level.append(level)
            self.tokens.append(first[depth:to])
            self.rest.append(max(len(sets[i]) for i in own) - to)
            self.least.append(int(sizes[own].min()))
            self.end.append(0)
            open_nodes.append(len(self.level) - 1)
            done = lo
            while done < hi and len(sets[order[done]]) == to:
                done += 1
            self.leaves.append(order[lo:done])
            heads = np.array([sets[i][to] for i in order[done:hi]])
            cuts = [done, *(np.flatnonzero(np.diff(heads)) + done + 1).tolist(), hi] if len(heads) else []
            stack += [(a, b, to, level + 1) for a, b in zip(cuts[:-1], cuts[1:], strict=True)][::-1]
        for node in open_nodes:
            self.end[node] = len(self.level)

    def linked(self, held: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """(set of the tree, which queries link with it); ``held`` says for each number and query if it's in the query."""
        overlap = [np.zeros(held.shape[1], np.int64)]
        node = 0
        while node < len(self.level):
            del overlap[self.level[node] + 1 :]
            now = overlap[-1] + held[self.tokens[node]].sum(0, dtype=np.int64)
            # intersection / union >= p / 100 is intersection * (100 + p) >= p * (both sizes)
            if not ((now + self.rest[node]) * (100 + percent) >= percent * (sizes + self.least[node])).any():
                node = self.end[node]
                continue
            for i in self.leaves[node]:
                yield i, now * (100 + percent) >= percent * (sizes + self.sizes[i])
            overlap.append(now)
            node += 1


def cluster_labels(sets: list[np.ndarray], ids: np.ndarray, part: np.ndarray | None, percent: int) -> np.ndarray:
    """Smallest id that each set reaches by links; with ``part``, only links between different parts count."""
    sizes = np.array([len(s) for s in sets])
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    shared = int((times > 1).sum())
    ends = np.cumsum(sizes)[:-1]
    ranked = [np.sort(r[r < shared]) for r in np.split(rank[number], ends)]
    labels = ids.copy()
    inside = np.arange(len(sets)) if part is None else np.flatnonzero(part == part.max())
    asking = np.arange(len(sets)) if part is None else np.flatnonzero(part != part.max())
    tree = PrefixTree([ranked[i] for i in inside], sizes[inside])
    step = max(1, min(256, 64_000_000 // (shared + 1)))
    for lo in range(0, len(asking), step):
        own = asking[lo : lo + step]
        held = np.zeros((shared, len(own)), np.uint8)
        held[np.concatenate([ranked[i] for i in own]), np.repeat(np.arange(len(own)), [len(ranked[i]) for i in own])] = 1
        for i, hit in tree.linked(held, sizes[own], percent):
            met = np.unique(np.append(labels[own[hit]], labels[inside[i]]))
            if len(met) > 1:
                labels[np.isin(labels, met)] = met[0]
    return labels


def ngram_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, n_shingles and component_id for each row of ``docs``.

    Documents link when the Jaccard similarity of their sets of ``n``-word
    shingles is at least ``percent`` hundredths; component_id is the smallest
    id within reach.  A text of fewer words counts as one shingle; null texts
    and those without a word have none and link with nothing, nor do rows
    without an id.  Rows that share an id are one document for the links.
    Other columns aren't read.  Ids are whole numbers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = ranges_for(corpus_bytes(rows, "text"))
    limit = np.uint64(int(SAMPLED * 2**64))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed keys of the sampled shingles; for range -1, size, number sampled and fingerprint of each document."""
        about: list[tuple] = []

        def keys() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                ids = batch.column(0).fill_null(NO_ID).to_numpy()
                for lo, hi, data, offsets in slices(*text_bytes(batch.column(1))):
                    sets = shingle_sets(data, offsets, n)
                    own = [s[s < limit] if i != NO_ID else s[:0] for s, i in zip(sets, ids[lo:hi], strict=True)]
                    sampled = np.array([len(s) for s in own])
                    prints = np.array([(mix(s).sum() if len(s) else 0) for s in sets], np.uint64)
                    about.append((ids[lo:hi], np.array([len(s) for s in sets], np.int32), sampled.astype(np.int32), prints))
                    yield np.repeat(ids[lo:hi], sampled), np.concatenate(own)

        for owners, hashes in gathered(keys()):
            yield pack_keys(owners, hashes, np.zeros(len(hashes), np.uint32), ranges)
        if about:
            ids, sizes, sampled, prints = (np.concatenate(x).tobytes() for x in zip(*about, strict=True))
            yield pa.RecordBatch.from_pylist([{"range": -1, "owners": ids, "counts": sizes, "keys": sampled, "tags": prints, "shared": b""}], pa.schema([("range", pa.int32()), *((c, pa.binary()) for c in ("owners", "counts", "keys", "tags", "shared"))]))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = np.frombuffer(r["owners"], np.int64)
                cols = [pa.array(ids, mask=ids == NO_ID), *(pa.array(np.frombuffer(r[c], t)) for c, t in (("counts", np.int32), ("keys", np.int32), ("tags", np.int64)))]
                yield pa.RecordBatch.from_arrays(cols, ["id", "size", "sampled", "print"])

    packed = cut_lineage(rows.mapInArrow(outline, PACKED))
    about = packed.where("range = -1").mapInArrow(unpack, "id long, size int, sampled int, print long")
    again = repeated_keys(packed.where("range >= 0"), ranges).select("owner", "n")
    missed = F.floor(F.col("size") * (100 - percent) / 100)
    alive = about.where("id is not null and size > 0").join(again, F.col("id") == F.col("owner"), "left").where(F.col("sampled") - F.coalesce("n", F.lit(0)) <= missed)
    classes = cut_lineage(alive.groupBy("size", "print").agg(F.min("id").alias("first")))

    def keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(*text_bytes(batch.column(1))):
                sets = shingle_sets(data, offsets, n)
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "hashes"])

    wanted = rows.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    sets = cut_lineage(wanted.mapInArrow(keep_sets, "id long, hashes array<long>").where("size(hashes) > 0"))
    links = cut_lineage(_linked_sets(sets, percent))
    firsts = label_components(classes, links, "first").select(F.col("size").alias("s"), F.col("print").alias("p"), "component_id")
    firsts = cut_lineage(firsts)
    joined = about.join(firsts, F.col("id").isNotNull() & (F.col("size") == F.col("s")) & (F.col("print") == F.col("p")), "left")
    return joined.select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """a and b of links that tie all linked ``sets`` together."""
    tokens = sets.select("id", F.size("hashes").alias("size"), F.explode("hashes").alias("h"))
    often = cut_lineage(tokens.groupBy("h").agg(F.count("*").alias("df")).where("df > 1"))
    # The first n-grams of a set, rare ones first; those of no other set take their places too.
    ranked = tokens.join(often, "h").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("common"))
    places = F.floor(F.col("size") * (100 - percent) / 100) + 1 - (F.col("size") - F.size("common"))
    first = ranked.where(places > 0).select("id", F.explode(F.slice("common", F.lit(1), places.cast("int"))["h"]).alias("h"))
    first = cut_lineage(first)
    ties = first.join(cut_lineage(first.groupBy("h").agg(F.min("id").alias("b"))), "h").select(F.col("id").alias("a"), "b")
    clusters = cut_lineage(connected_components(ties))
    own = sets.join(clusters, F.col("id") == F.col("node")).select("id", "hashes", F.col("component").alias("cluster"))
    loads = own.groupBy("cluster").agg(F.sum(F.size("hashes") + 500).alias("load"))
    loads = cut_lineage(loads.select("cluster", F.ceil(F.col("load") / CLUSTER_TOKENS).cast("int").alias("blocks")))
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(F.col("part"), k).alias("i"), F.greatest(F.col("part"), k).alias("j")))
    dealt = own.join(loads, "cluster").withColumn("part", part).withColumn("pair", F.explode(pair))
    dealt = dealt.select("id", "hashes", "cluster", "part", F.col("pair.i").alias("i"), F.col("pair.j").alias("j"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids = np.array([r[0] for r in group], np.int64)
            if len(ids) < 2:
                continue
            part = np.array([r[3] for r in group]) if group[0][4] != group[0][5] else None
            if part is not None and part.min() == part.max():
                continue
            labels = cluster_labels([r[1] for r in group], ids, part, percent)
            moved = labels != ids
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(labels[moved])], ["a", "b"])

    return dealt.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(compare, "a long, b long")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of sorted batches in runs of one cluster and pair of blocks."""
    held, now = [], None
    for batch in batches:
        flat, ends = batch.column(1).flatten().to_numpy(), batch.column(1).offsets.to_numpy()
        ends = ends - ends[0]
        others = [batch.column(c).to_pylist() for c in (0, 2, 3, 4, 5)]
        for k, (i, cluster, part, a, b) in enumerate(zip(*others, strict=True)):
            if (cluster, a, b) != now:
                if held:
                    yield held
                held, now = [], (cluster, a, b)
            held.append((i, flat[ends[k] : ends[k + 1]].copy(), cluster, part, a, b))
    if held:
        yield held
