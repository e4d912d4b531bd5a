"""Vector compression: each part of a vector becomes the index of an entry in a codebook.

The codebooks are found by Lloyd's algorithm on integers, so every run gives
the same ones.  The parts that a task holds are put into cover trees once and
stored.  In a cover tree every node has a centre, and a radius that reaches all
points below it:

* if the entry nearest to the centre is nearer than the next one by more than
  twice the radius, it is the nearest to all points below the node, and their
  number and sum (a difference of cumulative sums) are added to it at once;
* only other nodes descend to their children, and only the points of ambiguous
  leaves are compared with all entries.

Each round reads the stored trees and sends on sums for each entry alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsignal.session import materialize

LEAF = 24
SHRINK = 0.85  # radius of a child, as a share of its parent's
TREE_ROWS = 4096
# Below this, squared distances of parts with up to 512 components are exact in double precision.
MAX_COMPONENT = 1 << 21

TREE = T.StructType([T.StructField(n, T.BinaryType()) for n in ("points", "order", "nodes", "radii")])


@dataclass
class CoverTree:
    """``points`` in tree order; a node holds those from lo to hi, its centre first, and the child nodes from first to last."""

    points: np.ndarray
    order: np.ndarray
    nodes: np.ndarray  # lo, hi, first, last
    radii: np.ndarray

    def packed(self) -> dict[str, bytes]:
        return {"points": self.points.astype(np.int32).tobytes(), "order": self.order.astype(np.int32).tobytes(), "nodes": self.nodes.astype(np.int32).tobytes(), "radii": self.radii.tobytes()}

    @staticmethod
    def unpacked(row: dict[str, bytes]) -> CoverTree:
        order = np.frombuffer(row["order"], np.int32)
        points = np.frombuffer(row["points"], np.int32).astype(np.float64).reshape(len(order), -1)
        return CoverTree(points, order, np.frombuffer(row["nodes"], np.int32).reshape(-1, 4), np.frombuffer(row["radii"]))


def build_tree(points: np.ndarray) -> CoverTree:
    """Cover tree of the rows of ``points`` (integers as doubles), at least one."""
    order = np.arange(len(points))
    spans, nodes, radii = [(0, len(points))], [], []
    for lo, hi in spans:  # grows while it is read
        x = points[order[lo:hi]]
        apart = np.sqrt(((x - x[0]) ** 2).sum(1))
        radius, first = apart.max(), len(spans)
        if radius and hi - lo > LEAF:
            reach = SHRINK * radius
            group, left, k = np.zeros(hi - lo, np.int64), np.flatnonzero(apart > reach), 0
            while len(left) and 4 * k <= hi - lo:  # the first point that no child covers is the centre of the next one
                k += 1
                group[left] = k
                left = left[((x[left] - x[left[0]]) ** 2).sum(1) > reach**2]
            if not len(left):  # else the points lie too far apart for children to be of use
                by_group = np.argsort(group, kind="stable")
                order[lo:hi] = order[lo:hi][by_group]
                cuts = lo + np.searchsorted(group[by_group], np.arange(k + 2))
                spans.extend(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        nodes.append((lo, hi, first, len(spans)))
        radii.append(radius)
    return CoverTree(points[order], order, np.array(nodes), np.array(radii, float))


def _ranges(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """All numbers from each ``lo`` up to its ``hi``."""
    n = hi - lo
    return np.repeat(hi - np.cumsum(n), n) + np.arange(n.sum())


def nearest_entries(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest entry to each point in tree order (ties: the lower), and the number and sum of each entry's points."""
    # Of equal entries only the first can be the nearest.
    index = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    codebook = entries[index].astype(np.float64)
    squares = (codebook**2).sum(1)
    codes, counts, sums = np.zeros(len(tree.points), np.int64), np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    below = np.concatenate([np.zeros((1, entries.shape[1])), np.cumsum(tree.points, axis=0)]).astype(np.int64)

    def distances(points: np.ndarray) -> np.ndarray:
        return (points**2).sum(1)[:, None] - 2 * points @ codebook.T + squares

    at, alone = np.zeros(1, np.int64), []
    while len(at):
        lo, hi, first, last = tree.nodes[at].T
        far = distances(tree.points[lo])
        best = far.argmin(1)
        near = np.sqrt(np.partition(far, 1, axis=1)[:, :2]) if far.shape[1] > 1 else np.array([[0, np.inf]])
        whole = (near[:, 1] - near[:, 0] > 2 * tree.radii[at] + 1e-6 * (1 + near[:, 0])) | (tree.radii[at] == 0)
        found = index[best[whole]]
        codes[_ranges(lo[whole], hi[whole])] = np.repeat(found, (hi - lo)[whole])
        np.add.at(counts, found, (hi - lo)[whole])
        np.add.at(sums, found, below[hi[whole]] - below[lo[whole]])
        leaf = ~whole & (first == last)
        alone.append(_ranges(lo[leaf], hi[leaf]))
        inner = ~whole & ~leaf
        at = _ranges(first[inner], last[inner])
    rest = np.concatenate(alone)
    if len(rest):
        found = codes[rest] = index[distances(tree.points[rest]).argmin(1)]
        counts += np.bincount(found, minlength=len(entries))
        np.add.at(sums, found, tree.points[rest].astype(np.int64))
    return codes, counts, sums


def _parts(vectors: np.ndarray, n_parts: int) -> np.ndarray:
    """Rows cut into ``n_parts`` equal parts (part, row, component), filled up with zeros if their length isn't a multiple."""
    rows, size = vectors.shape
    width = -(-size // n_parts)
    return np.pad(vectors, ((0, 0), (0, n_parts * width - size))).reshape(rows, n_parts, width).swapaxes(0, 1)


def store_trees(vectors: DataFrame, keep: tuple[str, ...], n_parts: int) -> DataFrame:
    """Stored cover trees of the rows of ``vectors`` (``keep`` and the integers ``__v``): one row for up to 4,096 vectors of a length."""
    kept = T.StructType([vectors.schema[c] for c in keep])
    schema = T.StructType([T.StructField("size", T.IntegerType()), T.StructField("kept", T.ArrayType(kept)), T.StructField("trees", T.ArrayType(TREE))])

    trees_type = pa.list_(pa.struct([(f.name, pa.binary()) for f in TREE.fields]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("__v")
            sizes = np.diff(column.offsets.to_numpy())
            kept = pa.StructArray.from_arrays([batch.column(c) for c in keep], names=list(keep))
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                for some in np.array_split(rows, -(-len(rows) // TREE_ROWS)):
                    values = column.take(pa.array(some)).flatten().to_numpy().astype(np.float64).reshape(len(some), size)
                    trees = [build_tree(p).packed() for p in _parts(values, n_parts)]
                    mine = kept.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), mine), pa.array([trees], trees_type)], schema.names)

    return materialize(vectors.sparkSession, vectors.mapInArrow(build, schema), "vector-trees")


def _first_codebooks(vectors: DataFrame, id_col: str, n_parts: int, n_entries: int) -> dict[int, np.ndarray]:
    """For each length of vectors, the parts of those with the smallest ids: (part, entry, component)."""
    order = [F.col(id_col).asc_nulls_last(), F.col("__v")]
    size = F.size("__v").alias("size")
    few = vectors.select(id_col, "__v", size, F.pmod(F.xxhash64(id_col), F.lit(64)).alias("deal"))
    for groups in (["size", "deal"], ["size"]):  # the first step leaves few rows for the second
        few = few.withColumn("place", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("place") <= n_entries)
    rows: dict[int, list] = {}
    for r in few.select("size", "place", "__v").orderBy("size", "place").collect():
        rows.setdefault(r["size"], []).append(r["__v"])
    return {k: _parts(np.array(v, np.int64).reshape(len(v), k), n_parts) for k, v in rows.items()}


def _updated(trees: DataFrame, codebooks: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without any stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: (np.zeros(c.shape[:2], np.int64), np.zeros(c.shape, np.int64)) for k, c in codebooks.items()}
        for batch in batches:
            for row in batch.select(["size", "trees"]).to_pylist():
                counts, sums = total[row["size"]]
                for part, tree in enumerate(row["trees"]):
                    _, n, s = nearest_entries(CoverTree.unpacked(tree), codebooks[row["size"]][part])
                    counts[part] += n
                    sums[part] += s
        for size, (counts, sums) in total.items():
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"size": pa.array(np.full(len(part), size, np.int32)), "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(counts[part, entry]), "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    partial = trees.mapInArrow(add, "size int, part int, entry int, n long, sums array<long>")
    keys = ["size", "part", "entry"]
    sums = partial.select(*keys, "n", F.posexplode("sums").alias("i", "x")).groupBy(*keys, "i").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
    means = sums.select(*keys, "i", F.expr("x div n - if(x % n < 0, 1, 0)").alias("mean")).toPandas()  # bounded by the codebooks' size
    new = {k: c.copy() for k, c in codebooks.items()}
    for size, rows in means.groupby("size"):
        new[size][rows["part"], rows["entry"], rows["i"]] = rows["mean"]
    return new


@dataclass
class CompressedVectors:
    """``rows``: the kept columns, n_components, codes and error; ``codebooks``: (part, entry, component) for each length of vectors."""

    rows: DataFrame
    codebooks: dict[int, np.ndarray]

    def digest(self) -> Column:
        """SHA-256 of the codebooks that a row's codes refer to, as comma-separated integers."""
        made = [F.lit(x) for k, c in self.codebooks.items() for x in (k, hashlib.sha256(",".join(map(str, c.ravel().tolist())).encode()).hexdigest())]
        return F.element_at(F.create_map(*made), F.col("n_components")) if made else F.lit(None).cast("string")


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (), n_parts: int = 4, n_entries: int = 256, rounds: int = 4, scale: int = 1024
) -> CompressedVectors:
    """Codes of all rows of ``vectors`` whose vector is there and has only finite components.

    Components are multiplied by ``scale`` and rounded down.  The codebooks
    start as the vectors with the smallest ids (null ids last); ``error`` is the
    squared distance between a vector and its entries.  Repeated rows count each.
    Vectors of different lengths get codebooks of their own.  A length that
    ``n_parts`` doesn't divide is filled up with zeros.  Vectors with a component
    of 2,097,152 or more after scaling are left out like those that aren't finite.
    """
    keep = tuple(dict.fromkeys((id_col, *keep)))
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    sound = F.forall(scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < MAX_COMPONENT), F.lit(False)))
    whole = vectors.where(F.col(vector_col).isNotNull() & sound).select(*keep, F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("__v"))
    codebooks = _first_codebooks(whole, id_col, n_parts, n_entries)
    trees = store_trees(whole, keep, n_parts)
    for _ in range(rounds):
        codebooks = _updated(trees, codebooks)
    schema = T.StructType([*(vectors.schema[c] for c in keep), T.StructField("n_components", T.IntegerType()), T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                size, kept = batch.column(0)[k].as_py(), batch.column(1)[k].values
                codes, error = np.zeros((len(kept), n_parts), np.int32), np.zeros(len(kept))
                for part, row in enumerate(batch.column(2)[k].as_py()):
                    tree, entries = CoverTree.unpacked(row), codebooks[size][part]
                    found = nearest_entries(tree, entries)[0]
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - entries[found]) ** 2).sum(1)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, n_parts), pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*kept.flatten(), pa.array(np.full(len(kept), size, np.int32)), listed, pa.array(error.astype(np.int64))], schema.names)

    return CompressedVectors(trees.mapInArrow(encode, schema), codebooks)
