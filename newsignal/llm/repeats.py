"""Which keys of which rows occur again anywhere in a table, without a shuffle row for each key.

Keys are 64-bit hashes.  A task sends them packed by range, 32 bits each, with
their owners.  Keys that a task holds twice are settled there and sent once
without owners, so a key in a large part of all rows costs no more than one
entry for each task.  Two keys that agree in range and 32 bits count as equal:
an answer can say "again" where there is no other, never the reverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "range int, owners binary, counts binary, keys binary, tags binary, shared binary"
_NAMES = ["range", "owners", "counts", "keys", "tags", "shared"]


def ranges_for(n_bytes: int) -> int:
    """Number of ranges that keeps each to some million keys, for a corpus of ``n_bytes``."""
    return 1 + n_bytes // 48_000_000


def _row(at: int, owners: np.ndarray, keys: np.ndarray, tags: np.ndarray, shared: np.ndarray) -> tuple:
    cuts = np.flatnonzero(np.diff(owners, prepend=owners[:1] - 1)) if len(owners) else np.zeros(0, int)
    counts = np.diff(np.append(cuts, len(owners))).astype(np.int32)
    return (at, owners[cuts].tobytes(), counts.tobytes(), keys.tobytes(), tags.tobytes(), shared.tobytes())


def pack_keys(owners: np.ndarray, keys: np.ndarray, tags: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows for the keys of one part of a task; ``owners`` (int64) in runs, ``tags`` (uint32) name a key to its owner."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
    again = np.zeros(len(keys), bool)
    again[order] = same[1:] | same[:-1]
    at, low = ((keys >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32), keys.astype(np.uint32)
    rows = []
    none = np.zeros(0, np.uint32)
    if again.any():
        rows.append(_row(int(owners[0]) % ranges, owners[again], none, tags[again], none))
    first = order[same[1:] & ~same[:-1]]
    by_range = np.argsort(at, kind="stable")
    for k, (lo, hi) in enumerate(zip(c := np.searchsorted(at[by_range], np.arange(ranges + 1)), c[1:])):
        own = by_range[lo:hi]
        own = own[~again[own]]
        shared = low[first[at[first] == k]]
        if len(own) or len(shared):
            rows.append(_row(k, owners[own], low[own], tags[own], shared))
    cols = list(zip(*rows, strict=True)) or [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(cols[0], pa.int32()), *(pa.array(c, pa.binary()) for c in cols[1:])], _NAMES)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal values begin, and their lengths."""
    cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return cuts, np.diff(np.append(cuts, len(values)))


def repeated_keys(packed: DataFrame, ranges: int) -> DataFrame:
    """owner, n and tags (packed uint32) of the keys that occur more than once: one row for each owner that has any."""

    def find(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
        keys, shared = read("keys", np.uint32), read("shared", np.uint32)
        ordered = np.sort(np.concatenate(keys + shared))
        again = np.unique(np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], *shared]))
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for own, counts, k, tags in zip(read("owners", np.int64), read("counts", np.int32), keys, read("tags", np.uint32), strict=True):
            hit = np.ones(len(tags), bool)  # without keys, they are settled
            if len(k):
                hit = again[np.minimum(np.searchsorted(again, k), len(again) - 1)] == k if len(again) else ~hit
            hits.append((np.repeat(own, counts)[hit], tags[hit]))
        own, tags = map(np.concatenate, zip(*hits, strict=True))
        order = np.lexsort((own, own % ranges))
        own, tags = own[order], tags[order]
        cuts, sizes = _runs(own % ranges)
        out = []
        for lo, n in zip(cuts, sizes, strict=True):
            starts, counts = _runs(own[lo : lo + n])
            out.append((int(own[lo] % ranges), own[lo + starts].tobytes(), counts.astype(np.int32).tobytes(), tags[lo : lo + n].tobytes()))
        cols = list(zip(*out, strict=True)) or [()] * 4
        return pa.table([pa.array(cols[0], pa.int32()), *(pa.array(c, pa.binary()) for c in cols[1:])], ["part", "owners", "counts", "tags"])

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own, counts, tags = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("owners", np.int64), ("counts", np.int32), ("tags", np.uint32)))
        own = np.repeat(own, counts)
        order = np.argsort(own, kind="stable")
        own, flat = own[order], tags[order].tobytes()
        cuts, sizes = _runs(own)
        parts = [flat[4 * lo : 4 * (lo + n)] for lo, n in zip(cuts.tolist(), sizes.tolist(), strict=True)]
        return pa.table([pa.array(own[cuts]), pa.array(sizes), pa.array(parts, pa.binary())], ["owner", "n", "tags"])

    found = packed.groupBy("range").applyInArrow(find, "part int, owners binary, counts binary, tags binary")
    return found.groupBy("part").applyInArrow(merge, "owner long, n long, tags binary")


def corpus_bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def gathered(parts: Iterator[tuple[np.ndarray, ...]], limit: int = 2_000_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Join tuples of arrays until the first ones hold ``limit`` values."""
    held: list[tuple[np.ndarray, ...]] = []
    n = 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= limit:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, n = [], 0
    if n:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))
