"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned by Lloyd's rounds over two trees:

- Every block of vectors has a tree over each part position, built once and stored: nodes split at the median of their
  widest dimension and keep their bounding box and the sum of their points.
- The entries of a codebook have a small tree of their own, built anew in each round.

Both trees are descended together. An entry node whose box is farther from all points of a node than the farthest corner
of some other entry node cannot hold a nearest entry and is dropped. Where one entry is left, the whole node is assigned at
once by its stored sum. Only leaves that stay undecided compare point by point. All arithmetic is on integers, so sums and ties
do not depend on how the vectors are spread over tasks.

Each round sends the codebooks to the tasks, and gets one sum per part, entry and dimension back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.work_tables import broadcast_if_small
from encore.session import ship_package
from encore.sources.tables import written

SCALE = 4096  # a component becomes the integer below SCALE times its value
BLOCK_VALUES = 1 << 19  # components in a block of vectors that share their trees
LEAF = 8  # points of a leaf, about
_LARGEST = 1 << 26  # of an integer component: squared distances stay within 64 bits


class PointTree:
    """A balanced tree over integer points: for each level the bounds, boxes and sums of its nodes."""

    def __init__(self, points: np.ndarray, stored: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.points = points
        self.depth = self.levels(len(points))
        self.bounds = [(np.arange((1 << k) + 1) * len(points)) >> k for k in range(self.depth + 1)]
        if stored is None:
            stored = tuple(np.concatenate([f.reduceat(points, b[:-1]) for b in self.bounds]) for f in (np.minimum, np.maximum, np.add))
        self.low, self.high, self.sum = stored

    @staticmethod
    def levels(n: int) -> int:
        """How often the nodes of a tree over `n` points are halved."""
        return max(0, (n // LEAF).bit_length() - 1)

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[np.ndarray, PointTree]:
        """The tree, and the order that its points are in."""
        order = np.arange(len(points))
        for k in range(cls.levels(len(points))):
            bounds = (np.arange((1 << k) + 1) * len(points)) >> k
            node, now = np.repeat(np.arange(1 << k), np.diff(bounds)), points[order]
            widest = np.argmax(np.maximum.reduceat(now, bounds[:-1]) - np.minimum.reduceat(now, bounds[:-1]), 1)
            order = order[np.lexsort((now[np.arange(len(now)), widest[node]], node))]
        return order, cls(points[order])


class EntryTree:
    """A binary tree over codebook entries: boxes, two children per node (twice itself at a leaf), entry of each leaf."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        boxes, children, leaf = [], [], []

        def add(members: np.ndarray) -> int:
            node, own = len(boxes), entries[members]
            boxes.append((own.min(0), own.max(0)))
            children.append([node, node])
            leaf.append(int(members[0]) if len(members) == 1 else -1)
            if len(members) > 1:
                ranked = members[np.argsort(own[:, np.argmax(np.ptp(own, 0))], kind="stable")]
                children[node] = [add(ranked[:len(ranked) // 2]), add(ranked[len(ranked) // 2:])]
            return node

        add(np.arange(len(entries)))
        self.low, self.high = (np.stack(side) for side in zip(*boxes, strict=True))
        self.children, self.leaf = np.array(children), np.array(leaf)


def _wider(node: np.ndarray, entry: np.ndarray, tree: EntryTree) -> tuple[np.ndarray, np.ndarray]:
    """Replace every inner entry node by its two children."""
    inner = tree.leaf[entry] < 0
    return (np.concatenate([node[~inner], node[inner], node[inner]]),
            np.concatenate([entry[~inner], *tree.children[entry[inner]].T]))


def assign(points: PointTree, entries: EntryTree, codes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the points nearest to each entry; fills `codes`, if given, with the entry of each point.

    Of equally near entries the first one is taken.
    """
    k_entries, n_dims = entries.entries.shape
    counts, sums = np.zeros(k_entries, np.int64), np.zeros((k_entries, n_dims), np.int64)
    node, entry, offset = np.zeros(1, np.int64), np.zeros(1, np.int64), 0
    for k in range(points.depth + 1):
        node, entry = _wider(node, entry, entries)
        low, high = points.low[offset + node], points.high[offset + node]
        gap = np.maximum(np.maximum(entries.low[entry] - high, low - entries.high[entry]), 0)
        reach = np.maximum(entries.high[entry] - low, high - entries.low[entry])
        nearest, farthest = (gap * gap).sum(1), (reach * reach).sum(1)
        least = np.full(1 << k, np.iinfo(np.int64).max)
        np.minimum.at(least, node, farthest)
        left = nearest <= least[node]
        node, entry = node[left], entry[left]
        whole = (np.bincount(node, minlength=1 << k)[node] == 1) & (entries.leaf[entry] >= 0)
        begin, end = points.bounds[k][node[whole]], points.bounds[k][node[whole] + 1]
        chosen = entries.leaf[entry[whole]]
        np.add.at(counts, chosen, end - begin)
        np.add.at(sums, chosen, points.sum[offset + node[whole]])
        if codes is not None:
            for a, b, code in zip(begin.tolist(), end.tolist(), chosen.tolist(), strict=True):
                codes[a:b] = code
        node, entry, offset = node[~whole], entry[~whole], offset + (1 << k)
        if k < points.depth:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([entry, entry])
    while (entries.leaf[entry] < 0).any():
        node, entry = _wider(node, entry, entries)
    if len(node):
        place, nearest = _compare(points, entries, node, entries.leaf[entry])
        np.add.at(counts, nearest, 1)
        np.add.at(sums, nearest, points.points[place])
        if codes is not None:
            codes[place] = nearest
    return counts, sums


def _compare(points: PointTree, entries: EntryTree, node: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the given entries for every point in the given leaves."""
    order = np.lexsort((entry, node))
    node, entry = node[order], entry[order]
    leaves, first, times = np.unique(node, return_index=True, return_counts=True)
    begin = points.bounds[-1][leaves]
    sizes = points.bounds[-1][leaves + 1] - begin
    of_leaf = np.repeat(np.arange(len(leaves)), sizes)
    place = np.arange(len(of_leaf)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[of_leaf]
    tries = times[of_leaf]
    start = np.cumsum(tries) - tries
    candidate = entry[np.arange(tries.sum()) - np.repeat(start - first[of_leaf], tries)]
    apart = points.points[np.repeat(place, tries)] - entries.entries[candidate]
    distance = (apart * apart).sum(1)
    least = np.repeat(np.minimum.reduceat(distance, start), tries)
    return place, np.minimum.reduceat(np.where(distance == least, candidate, len(entries.entries)), start)


_ARRAYS = [("size", "bigint"), ("orders", "binary"), ("points", "binary"), ("low", "binary"), ("high", "binary"), ("sum", "binary")]


def _plant(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            whole = np.floor(values * SCALE)
            if np.abs(whole).max(initial=0) > _LARGEST:
                raise ValueError(f"components beyond {_LARGEST // SCALE} do not fit into exact distances")
            whole = whole.astype(np.int64).reshape(batch.num_rows, parts, -1)
            step = max(1, BLOCK_VALUES // max(1, whole[0].size))
            for at in range(0, batch.num_rows, step):
                block = whole[at:at + step]
                orders, trees = zip(*(PointTree.build(block[:, p]) for p in range(parts)), strict=True)
                stored = [np.stack(orders).astype(np.int32), np.stack([t.points for t in trees]).astype(np.int32),
                          *(np.stack([getattr(t, name) for t in trees]) for name in ("low", "high", "sum"))]
                names = [pa.ListArray.from_arrays([0, len(block)], batch.column(c).slice(at, len(block))) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*names, pa.array([len(block)]), *(pa.array([a.tobytes()], pa.binary()) for a in stored)],
                                                 ["vec_id", "label", *(name for name, _ in _ARRAYS)])

    return plant


def _trees(batch: pa.RecordBatch, row: int, parts: int) -> Iterator[tuple[np.ndarray, PointTree]]:
    """The stored order and tree of each part position in one block."""
    size = batch.column("size")[row].as_py()
    orders, points, *stored = (np.frombuffer(batch.column(name)[row].as_buffer(), kind).reshape(parts, -1)
                               for (name, _), kind in zip(_ARRAYS[1:], (np.int32, np.int32, np.int64, np.int64, np.int64), strict=True))
    for p in range(parts):
        own = points[p].reshape(size, -1).astype(np.int64)
        yield orders[p], PointTree(own, tuple(a[p].reshape(-1, own.shape[1]) for a in stored))


def _sum_up(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, k_entries, n_dims = codebooks.shape
        books, total = [EntryTree(b) for b in codebooks], np.zeros((parts, k_entries, n_dims + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for p, (_, tree) in enumerate(_trees(batch, row, parts)):
                    counts, sums = assign(tree, books[p])
                    total[p] += np.column_stack([counts, sums])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    return sum_up


def _encode(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, books = len(codebooks), [EntryTree(b) for b in codebooks]
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column("size")[row].as_py()
                codes, error = np.zeros((size, parts), np.uint8), np.zeros(size, np.int64)
                for p, (order, tree) in enumerate(_trees(batch, row, parts)):
                    own = np.zeros(size, np.int64)
                    assign(tree, books[p], own)
                    codes[order, p] = own
                    error[order] += ((tree.points - codebooks[p][own]) ** 2).sum(1)
                names = [batch.column(c).slice(row, 1).flatten() for c in ("vec_id", "label")]
                text = codes.tobytes().hex()
                text = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(text, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return encode


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimals with commas between."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for (vec_id, embedding, label), and encode every vector.

    The first table has one row per usable vector: vec_id, label, code (two hex digits per part), error (squared distances to
    the chosen entries, summed over parts) and label_error (error summed over all vectors of the label, nulls together). The
    second result holds the codebooks by part, entry and position.

    Left out are vectors that are null, hold null or non-finite components, or differ in length from that with the smallest
    vec_id. Codebooks start from the vectors with the smallest ids, a null one last; fewer vectors make fewer entries, an
    entry that no part is nearest to stays. Repeated rows count as often as they stand there. Other columns are ignored.
    Raises ValueError if the length is no multiple of `parts`, or a component is too large for exact distances.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    ship_package(vectors.sparkSession)
    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    bad = [float("nan"), float("inf"), float("-inf")]
    usable = vectors.select("vec_id", "label", "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~x.cast("double").isin(bad)) & (F.size("embedding") > 0))
    first = [row.embedding for row in usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()]
    if not first:
        empty = usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"),
                              F.lit(0).cast("bigint").alias("label_error"))
        return empty.limit(0), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = np.floor(np.array([v for v in first if len(v) == length], np.float64) * SCALE).astype(np.int64)
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    schema = ", ".join([f"{name} array<{kind}>" for name, kind in types.items()] + [f"{name} {kind}" for name, kind in _ARRAYS])
    blocks = written(usable.where(F.size("embedding") == length).mapInArrow(_plant(parts), schema), "vector_trees")
    for _ in range(rounds):
        found = blocks.mapInArrow(_sum_up(codebooks), "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for row in found.collect():  # at most one row per component of the codebooks, and one per entry
            total.ravel()[row.place] = row.total
        used = total[:, :, 0] > 0
        codebooks[used] = total[used][:, 1:] // total[used][:, :1]

    codes = written(blocks.mapInArrow(_encode(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code string, error bigint"),
                    "vector_codes")
    by_label = written(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label"))).drop("_label"), codebooks
