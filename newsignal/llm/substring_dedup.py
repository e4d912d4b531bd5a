"""Removal of long byte strings that an earlier document, or an earlier place, already holds.

Every string of the minimum length is assigned to the smallest hash of the
short grams in it, so equal strings are assigned alike wherever they occur.
Neighbouring strings mostly share that hash; such a stretch is one unit.  Only
stretches whose hash occurs again are brought together.  Of equal stretches the
first stays.  For the others, a Burrows-Wheeler transform of the stretches that
met tells which strings are equal: common prefixes are derived in the order of
their length by extending intervals backwards, breadth first, until the minimum
length is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsignal.llm.buffers import mix, slices, text_bytes
from newsignal.llm.repeats import PACKED, corpus_bytes, gathered, pack_keys, ranges_for, repeated_keys
from newsignal.session import cut_lineage

GRAM = 32
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
CHUNK = 1_000_000


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """key, text, first start (in ``data``) and number of starts of the stretches of strings of ``length`` bytes."""
    n, none = len(data), np.zeros(0, np.int64)
    if n < length:
        return np.zeros(0, np.uint64), none, none, none
    h, width = _BYTE[data], 1
    while width < GRAM:
        h = h[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + h[width:]
        width *= 2
    grams = mix(h)
    least, width, span = grams, 1, length - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    # Starts whose string lies in one text.
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes >= length)
    edge = np.zeros(n + 1, np.int8)
    np.add.at(edge, offsets[full], 1)
    np.add.at(edge, offsets[full] + sizes[full] - length + 1, -1)
    valid = np.cumsum(edge[: len(least)], dtype=np.int8) > 0
    new = valid.copy()
    # The smallest gram changes, or its first place falls behind.
    new[1:] &= (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1]) | ~valid[:-1]
    new[offsets[full]] = True
    at = np.flatnonzero(new)
    text = np.searchsorted(offsets, at, "right") - 1
    stop = np.minimum(np.append(at[1:], n), offsets[text + 1] - length + 1)
    return least[at], text, at, stop - at


def common_prefix_classes(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``symbols`` and, in that order, the class of suffixes with the same first ``length`` symbols.

    ``symbols`` must end each text with a symbol of its own.
    """
    n, rank, width = len(symbols), np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        pair = rank * (n + 1)
        pair[: n - width] += rank[width:] + 1
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        width *= 2
        if rank[order[-1]] == n - 1 or width >= n:
            break
    # The transform: the symbol before each suffix, the row that it leads to, and the last row with the same symbol.
    before = symbols[order - 1]
    leads = rank[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    last = np.full(n, -1)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    last[by_symbol[1:][same]] = by_symbol[:-1][same]
    # A row is set once its common prefix with the row above is known; the prefix is then as long as the round.
    known = np.zeros(n, bool)
    known[leads[last < 0]] = True
    open_rows = np.flatnonzero(last >= 0)
    for _ in range(1, length):
        seen = np.cumsum(known, dtype=np.int32)
        reached = seen[open_rows] > seen[last[open_rows]]
        if not reached.any():
            break
        known[leads[open_rows[reached]]] = True
        open_rows = open_rows[~reached]
    return order, np.cumsum(known) - 1


def later_starts(parts: list[bytes], ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(part, from, to) for the runs of starts in each part whose string some part holds earlier, by id, row and start."""
    sizes = np.array([len(p) for p in parts])
    joined = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8).astype(np.int64) + len(parts)
    ends = np.cumsum(sizes + 1) - 1
    joined[ends] = np.arange(len(parts))
    order, classes = common_prefix_classes(joined, length)
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    offset = np.arange(len(joined)) - (ends - sizes)[part]
    usable = offset <= sizes[part] - length
    kept = usable[order]
    at, classes = order[kept], classes[kept]
    # Earliest start of each class.
    where = np.lexsort((starts[part[at]] + offset[at], rows[part[at]], ids[part[at]], classes))
    ordered = classes[where]
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, bool)
    later = np.zeros(len(joined), np.int8)
    later[at[where[~first]]] = 1
    cuts = np.diff(later, prepend=0, append=0)
    for lo, hi in zip(np.flatnonzero(cuts == 1), np.flatnonzero(cuts == -1), strict=True):
        yield int(part[lo]), int(offset[lo]), int(offset[hi - 1]) + 1


def _covered(group: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of bytes to remove, for stretches (key, id, row, start, bytes, size) that met; without bytes they repeat."""
    seen: dict[tuple[int, bytes], tuple] = {}
    several: dict[int, int] = {}
    for s in sorted(group, key=lambda s: s[1:4]):
        if not s[4] or seen.setdefault((s[0], s[4]), s) is not s:
            yield s[2], s[3], s[3] + s[5]
        else:
            several[s[0]] = several.get(s[0], 0) + 1
    rest = [s for s in seen.values() if several[s[0]] > 1]
    if rest:
        _, ids, rows, starts, parts, _ = zip(*rest, strict=True)
        for p, lo, hi in later_starts(list(parts), np.array(ids), np.array(rows), np.array(starts), length):
            yield rows[p], starts[p] + lo, starts[p] + hi - 1 + length


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``id_col``, n_bytes, n_removed, n_spans and kept for each row of ``docs``.

    Every byte is removed that lies in a string of ``length`` UTF-8 bytes that
    also starts earlier: in a document with a smaller id, or before in the same
    one.  ``kept`` holds the other bytes and n_spans counts the removed runs.
    Null texts are empty.  Rows without an id come before all others; equal
    rows count once and get the same result; different texts with one id are
    ordered by their hash.  Ids are whole numbers.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    ranges = ranges_for(corpus_bytes(rows, "text"))

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                own = batch.column(0).to_numpy()
                for lo, _, data, offsets in slices(*text_bytes(batch.column(1))):
                    key, text, _, _ = stretches(data, offsets, length)
                    begins = np.searchsorted(text, text)
                    yield own[lo + text], key, (np.arange(len(text)) - begins).astype(np.uint32)

        for owners, hashes, tags in gathered(keys()):
            yield pack_keys(owners, hashes, tags, ranges)

    # Of documents with the same text all but the first go as a whole.
    place = F.struct(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), "row")
    same = rows.where(F.octet_length("text") >= length).select(F.md5("text").alias("text"), place.alias("place"))
    firsts = cut_lineage(same.groupBy("text").agg(F.min("place.id").alias("id"), F.min("place").alias("place"), F.count("*").alias("n")))
    single = firsts.select(F.col("place.row").alias("row"))
    again = repeated_keys(rows.select("row", "text").mapInArrow(outline, PACKED), ranges)
    tagged = again.select("owner", "tags").join(single.withColumnRenamed("row", "owner"), "owner", "left_semi")

    def bring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = batch.column(0).fill_null(-(1 << 63)).to_numpy(), batch.column(1).to_numpy()
            for lo, hi, data, offsets in slices(*text_bytes(batch.column(2))):
                key, text, at, count = stretches(data, offsets, length)
                begins = np.searchsorted(text, np.arange(hi - lo))
                tags = [np.frombuffer(t, np.uint32).astype(np.int64) for t in batch.column(3)[lo:hi].to_pylist()]
                pick = np.sort(np.concatenate([b + t for b, t in zip(begins, tags, strict=True)]))
                raw = data.tobytes()
                parts = [raw[a : a + c + length - 1] for a, c in zip(at[pick].tolist(), count[pick].tolist(), strict=True)]
                # A stretch that the same text holds before is known to repeat; its bytes stay here.
                held: set[tuple[int, bytes]] = set()
                sizes, keys = [len(p) for p in parts], key[pick].view(np.int64)
                for k, named in enumerate(zip(text[pick].tolist(), parts, strict=True)):
                    if named in held:
                        parts[k] = b""
                        keys[k] = own[lo + named[0]]  # meets nothing, so it can go anywhere
                    held.add(named)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(ids[lo + text[pick]]), pa.array(own[lo + text[pick]]), pa.array(at[pick] - offsets[text[pick]]), pa.array(parts, pa.binary()), pa.array(sizes, pa.int64())],
                    ["key", "id", "row", "start", "part", "size"],
                )

    met = rows.join(tagged, F.col("row") == F.col("owner")).select("id", "row", "text", "tags").mapInArrow(bring, "key long, id long, row long, start long, part binary, size long")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_keys(batches):
            found = list(zip(*_covered(group, length), strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["row", "start", "end"])

    cut = met.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "row long, start long, end long")
    spans = cut.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("row", "owner")
    copies = same.join(firsts.where("n > 1").select("text", F.col("place").alias("first")), "text").where("place <> first").select(F.col("place.row").alias("owner"), F.lit(None).cast("array<struct<start:bigint,end:bigint>>").alias("spans"), F.lit(True).alias("copy"))
    marks = spans.withColumn("copy", F.lit(False)).unionByName(copies.distinct())

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(*text_bytes(batch.column(1))):
                out = []
                for k, (spans, copy) in enumerate(zip(batch.column(2)[lo:hi].to_pylist(), batch.column(3)[lo:hi].to_pylist(), strict=True)):
                    own = data[offsets[k] : offsets[k + 1]]
                    if copy or not spans:
                        out.append((len(own), len(own) if copy else 0, int(bool(copy)), b"" if copy else own.tobytes()))
                        continue
                    edge = np.zeros(len(own) + 1, np.int64)
                    np.add.at(edge, [s["start"] for s in spans], 1)
                    np.add.at(edge, [s["end"] for s in spans], -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    out.append((len(own), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), own[~gone].tobytes()))
                cols = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], *(pa.array(c, t) for c, t in zip(cols, (pa.int64(),) * 3 + (pa.binary(),), strict=True))], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    whole = rows.join(marks, F.col("row") == F.col("owner"), "left").select("id", "text", "spans", "copy")
    return whole.mapInArrow(remove, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of batches sorted by key, in lists of about ``CHUNK`` bytes that never split a key."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= CHUNK and row[0] != held[-1][0]:
                yield held
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield held
