"""Near-duplicate embeddings by spherical caps.

A cap is a random direction; it holds the vectors that point there more than to
nearly all other directions.  Vectors that share a cap are compared.  What
travels to the caps is a 16-bit code of each vector: it decides all pairs but those
within its rounding error of the bound, and these are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsignal.llm.buffers import mix
from newsignal.llm.components import connected_components
from newsignal.session import cut_lineage

TOP = 32767  # largest component of a code
ROWS_PER_CAP = 2000
BLOCK = 100_000
TILE = 1000
PARTITION_ROWS = 400_000


class Caps:
    """Random directions for ``total`` vectors of ``width`` components, each of which lies in ``held`` caps.

    The more directions there are, the more caps it takes for near vectors to
    share one: at a cosine of 0.95 about 998 of 1,000 pairs do.
    """

    def __init__(self, width: int, total: int, seed: int = 3):
        self.count = min(1 << 14, max(16, total // ROWS_PER_CAP))
        self.held = 2 + -(-(self.count - 1).bit_length() // 3)
        ways = np.random.default_rng(seed).normal(size=(width, self.count))
        # Whole numbers, so that sums don't depend on their order and a vector's caps never change.
        self.ways = np.rint(ways / np.linalg.norm(ways, axis=0) * TOP)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The caps of each row of ``codes``."""
        return np.argpartition(-(codes.astype(np.float64) @ self.ways), self.held - 1, axis=1)[:, : self.held].astype(np.int32)


def _codes(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return np.rint(rows / np.abs(rows).max(axis=1, keepdims=True) * TOP).astype(np.int16)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (one row of each group, for all rows) after the groups of ``a`` and ``b`` were united pair by pair."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        up = np.arange(len(roots))
        np.minimum.at(up, np.maximum(x, y), np.minimum(x, y))
        while (up[up] != up).any():
            up = up[up]
        roots = up[roots]


def _near_pairs(unit: np.ndarray, part: np.ndarray | None, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows with a product of at least ``least``, and the products, tile by tile; only pairs across parts if ``part`` is given."""
    for i in range(0, len(unit), TILE):
        for j in range(i, len(unit), TILE):
            if part is not None and part[i] == part[min(j + TILE, len(unit)) - 1]:
                continue
            cos = unit[i : i + TILE] @ unit[j : j + TILE].T
            x, y = np.divmod(np.flatnonzero(cos >= least), cos.shape[1])
            a, b = x + i, y + j
            new = a < b if part is None else (a < b) & (part[a] != part[b])
            if new.any():
                yield a[new], b[new], cos[x[new], y[new]]


def _product(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, z: s + z)


def _checked(doubtful: DataFrame, rows: DataFrame, cosine: float) -> DataFrame:
    """The ``doubtful`` links whose vectors, taken from ``rows``, have the least cosine."""
    ids = doubtful.select(F.col("a").alias("id")).distinct()
    if doubtful.count() < 1_000_000:
        ids = F.broadcast(ids)
    found = cut_lineage(rows.join(ids, "id", "left_semi").dropDuplicates(["id"]))
    both = doubtful.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
    x, y = F.col("x"), F.col("y")
    return both.where(_product(x, y) / F.sqrt(_product(x, x)) / F.sqrt(_product(y, y)) >= cosine).select("a", "b", "n", "sure")


def _linked_vectors(rows: DataFrame, width: int, total: int, cosine: float, seed: int) -> DataFrame:
    """h, g, n_links and component_id of each vector of ``rows`` that has links: ``total`` usable ones of ``width`` components.

    ``h`` and ``g`` are two hashes, which together stand for the vector.
    """
    caps = Caps(width, total, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _binary(_codes(raw))], ["id", "h", "g", "code"])

    def distinct(some: DataFrame) -> DataFrame:
        coded = some.select(F.col("id").cast("long"), "h", "g", "v").mapInArrow(encode, "id long, h long, g long, code binary")
        return coded.groupBy("h", "g", "code").agg(F.min("id").alias("id"), F.count("*").alias("times")).select("id", "times", "code")

    def dealt(blocks: np.ndarray):
        """Rows for each cap of a vector; a crowded cap is cut into blocks, and each pair of blocks is a group of its own."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo in range(0, batch.num_rows, TILE):
                    rows = batch.slice(lo, TILE)
                    held = caps.of(_matrix(rows.column(2), np.int16, width))
                    at, cap = np.repeat(np.arange(len(held)), caps.held), held.ravel()
                    part = (mix(rows.column(0).to_numpy().view(np.uint64)) >> np.uint64(1)).astype(np.int64)[at] % blocks[cap]
                    times = blocks[cap]
                    other = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
                    at, cap, part = (np.repeat(x, times) for x in (at, cap, part))
                    cols = [pa.array(x.astype(np.int32)) for x in (cap, np.minimum(part, other), np.maximum(part, other), part)]
                    yield pa.RecordBatch.from_arrays([*cols, *rows.take(pa.array(at)).columns, _binary(held).take(pa.array(at))], names)

        return deal

    names = ["cap", "i", "j", "part", "id", "times", "code", "caps"]
    schema = "cap int, i int, j int, part int, id long, times long, code binary, caps binary"
    blocks = np.ones(caps.count, np.int64)
    if total > BLOCK:
        # One in ``step`` distinct vectors tells how full the caps are; blocks only divide the work.
        step = 1 + total // 200_000
        filled = distinct(rows.where(F.pmod("g", F.lit(step)) == 0)).mapInArrow(dealt(blocks), schema).groupBy("cap").count().collect()
        for r in filled:
            blocks[r["cap"]] = 1 + r["count"] * step // BLOCK

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(table.column("part").to_numpy(), kind="stable"))
        cap, i, j = (table.column(c)[0].as_py() for c in ("cap", "i", "j"))
        ids, times, part = (table.column(c).to_numpy() for c in ("id", "times", "part"))
        codes, held = _matrix(table.column("code"), np.int16, width).astype(np.float32), _matrix(table.column("caps"), np.int32, caps.held)
        size = np.linalg.norm(codes, axis=1, keepdims=True)
        # Rounding moves a code by half a unit in each component, and the sums are in single precision.
        slack = width**0.5 / float(size.min()) + 1e-6 + width * 1.2e-7
        n, roots, doubt = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for a, b, cos in _near_pairs(codes / size, part if i != j else None, cosine - slack):
            # A pair that shares a smaller cap is counted there.
            new = ~((held[a][:, :, None] == held[b][:, None, :]) & (held[a] < cap)[:, :, None]).any((1, 2))
            sure = new & (cos >= cosine + slack)
            doubt.append((a[new & ~sure], b[new & ~sure]))
            a, b = a[sure], b[sure]
            n += np.bincount(a, times[b], len(n)).astype(np.int64) + np.bincount(b, times[a], len(n)).astype(np.int64)
            roots = _join_roots(roots, a, b)
        linked = np.flatnonzero(n)
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*doubt, strict=True) if doubt else ((), ())))
        return pa.table({
            "a": np.concatenate([ids[linked], ids[a], ids[b]]), "b": np.concatenate([ids[roots[linked]], ids[b], ids[a]]),
            "n": np.concatenate([n[linked], times[b], times[a]]), "sure": np.arange(len(linked) + 2 * len(a)) < len(linked),
        })

    groups = distinct(rows).mapInArrow(dealt(blocks), schema)
    partitions = total * caps.held // PARTITION_ROWS
    if partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        groups = groups.repartition(partitions, "cap", "i", "j")
    links = cut_lineage(groups.groupBy("cap", "i", "j").applyInArrow(compare, "a long, b long, n long, sure boolean"))
    links = cut_lineage(links.where("sure").unionByName(_checked(links.where("not sure"), rows.select("id", "v"), cosine)))
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    found = counts.join(connected_components(links).withColumnRenamed("node", "a"), "a", "left")
    copies = rows.groupBy("h", "g").agg(F.min("id").cast("long").alias("first"), F.count("*").alias("times"))
    known = copies.join(found, F.col("first") == F.col("a"), "left").where("times > 1 or n is not null")
    return cut_lineage(known.select("h", "g", (F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, seed: int = 3) -> DataFrame:
    """``id_col``, n_links, component_id and kept for each row of ``vectors``.

    Vectors with a cosine of at least ``cosine`` are linked.  Equal vectors are
    compared once and counted as often as they occur.  Nearly all linked pairs
    share a cap and are found; no pair below the bound is linked.  Vectors that
    are null or zero, hold a null or non-finite component link with nothing, nor
    do rows without an id; others link with those of their own length.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    # Neither null nor NaN is below infinity.
    usable = F.col("id").isNotNull() & F.forall("v", lambda x: F.abs(x) < float("inf")) & F.exists("v", lambda x: x != 0)
    # A vector that is alone with its length links with nothing.
    sizes = rows.where(usable).groupBy(F.size("v").alias("n")).count().where("count > 1").orderBy("n").collect() or [(1, 0)]
    hashed = rows.where(usable).select("id", "v", F.xxhash64("v").alias("h"), F.xxhash64(F.lit(1), "v").alias("g"))
    known = reduce(DataFrame.unionByName, [_linked_vectors(hashed.where(F.size("v") == n), n, total, cosine, seed) for n, total in sizes])
    # Back from distinct vectors to rows; those without links are not among the known ones.
    keys = rows.select("id", F.when(usable, F.xxhash64("v")).alias("h"), F.when(usable, F.xxhash64(F.lit(1), "v")).alias("g"))
    own = keys.join(known, ["h", "g"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", F.col("id")).cast("long").alias("component_id")
    )
    return own.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
