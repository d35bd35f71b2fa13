"""Top-k artists per listener by factor dot product, without scoring all pairs.

The catalog is sorted by the length of its vectors, longest first. By Cauchy and Schwarz no artist scores more than its
length times the listener's, so a listener is done as soon as the k-th best score so far is above that product for the next
artist: all later ones are shorter. What is left out can't change a list, and `top_k_block` counts what was scored.

Listeners of similar taste are taken together. No artist scores more with any of them than the angle between the artist and the
middle of the group allows, so one product with the middle rules out most artists for all of them. This keeps the work for a
listener about the same however large the catalog is.

A group meets the artists that are left in one matrix product of unit vectors in single precision. It only tells which pairs
can't reach a list, with room for its rounding. The few others are scored by summing the products dimension by dimension, so each
score equals the left-to-right double dot product exactly. Ties on score go to the smaller artist id.

The catalog is broadcast in blocks of at most `max_broadcast_bytes`, and the listener table is dealt over the tasks by direction,
with no copy of the catalog per group of listeners. Most catalogs are one block. With more, the block of the longest
vectors comes first, each listener takes the best artists so far along to the next one, and those that are done drop out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.ordinal import with_position
from encore.session import ship_package
from encore.sources.tables import written

DEFAULT_BROADCAST_BYTES = 256 << 20
_TOGETHER = 50_000  # listeners among whom a task looks for similar ones
_GROUP = 128
_TRIED_OF, _TRIED = 16_384, 256  # the artists nearest to a group, of the longest ones, show what its lists reach at least
_FIRST_ITEMS, _MOST_ITEMS = 1024, 32_768  # artists met in one step: few at first, since many listeners need no more
_CROWDED = 1 / 16  # share of a step's pairs from which on scoring all of them is cheaper than picking
_SLACK = 1 + 1e-9  # a rounded score may exceed the rounded bound by some last digits


def _scores(u: np.ndarray, a: np.ndarray) -> np.ndarray:
    """u (m x r) times a.T (r x n), summed left to right over r in float64."""
    s = np.multiply.outer(u[:, 0], a[:, 0])
    for j in range(1, u.shape[1]):
        s += np.multiply.outer(u[:, j], a[:, j])
    return s


def _pair_scores(u: np.ndarray, a: np.ndarray) -> np.ndarray:
    """The same for single pairs: row i of u times row i of a."""
    s = u[:, 0] * a[:, 0]
    for j in range(1, u.shape[1]):
        s += u[:, j] * a[:, j]
    return s


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the k best (score descending, id ascending) of candidate matrices."""
    n = scores.shape[1]
    kk = min(k, n)
    if kk == 0:
        return scores[:, :0], ids[:, :0]
    if n > kk:
        part = np.argpartition(-scores, kk - 1, axis=1)[:, :kk]
        sel_s = np.take_along_axis(scores, part, axis=1)
        sel_i = np.take_along_axis(ids, part, axis=1)
        # A tie at the k-th score may have left out a smaller id: redo those rows exactly.
        cut = sel_s.min(axis=1)
        tied = (scores >= cut[:, None]).sum(axis=1) > kk
        for r in np.nonzero(tied)[0]:
            order = np.lexsort((ids[r], -scores[r]))[:kk]
            sel_s[r], sel_i[r] = scores[r, order], ids[r, order]
    else:
        sel_s, sel_i = scores, ids
    order = np.lexsort((sel_i, -sel_s), axis=1)
    return np.take_along_axis(sel_s, order, axis=1), np.take_along_axis(sel_i, order, axis=1)


def _merge(out_s: np.ndarray, out_i: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Take single candidates, given with their row, into the k best of those rows."""
    k = out_s.shape[1]
    touched, at = np.unique(rows, return_inverse=True)
    group = np.concatenate([np.repeat(np.arange(len(touched)), k), at])
    all_s, all_i = np.concatenate([out_s[touched].ravel(), scores]), np.concatenate([out_i[touched].ravel(), ids])
    order = np.lexsort((all_i, -all_s, group))
    starts = np.searchsorted(group[order], np.arange(len(touched)))
    best = order[starts[:, None] + np.arange(k)]
    out_s[touched], out_i[touched] = all_s[best], all_i[best]


def _units(vectors: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    with np.errstate(all="ignore"):
        return (vectors / length).astype(np.float32)


@dataclass(frozen=True)
class Items:
    """Artists sorted by the length of their vectors, longest first, and the length of the longest one after them.

    The vectors are kept in single precision if that changes none of them, and dimension by dimension: a product with one vector
    is then several times faster.
    """

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    next_length: float = -1.0

    @classmethod
    def sort(cls, ids: np.ndarray, vectors: np.ndarray, next_length: float = -1.0) -> Items:
        lengths = _lengths(vectors)
        order = np.lexsort((ids, -lengths))
        with np.errstate(over="ignore"):
            single = vectors.astype(np.float32)
        kept = single if np.array_equal(single, vectors, equal_nan=True) else vectors
        return cls(ids[order], np.asfortranarray(kept[order]), lengths[order], next_length)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.nan_to_num(np.sqrt((vectors * vectors).sum(1)), nan=np.inf)


def top_k_block(users: np.ndarray, items: Items, k: int, best: tuple[np.ndarray, np.ndarray] | None = None):
    """Scores and ids of the k best items for every user vector, whether later items may still matter, and pairs scored.

    `best` has the scores and ids found in earlier blocks. Rows of fewer than k results are padded with -inf.
    """
    m, n = len(users), len(items.ids)
    out_s, out_i = best if best is not None else (np.full((m, k), -np.inf), np.full((m, k), np.iinfo(np.int64).max))
    out_s, out_i, own, n_scored = out_s.copy(), out_i.copy(), _lengths(users), 0
    sure = out_s[:, -1].copy()  # what the k-th best score reaches at least

    def may_matter(rows: np.ndarray, length: float) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return ~(own[rows] * length * _SLACK < sure[rows]) if length >= 0 else np.zeros(len(rows), bool)

    rounding = (users.shape[1] + 8) * 2.0 ** -22  # more than single precision can lose in a product of unit vectors
    directions = _units(users, own[:, None])
    for rows in _alike(directions) if n else ():
        middle, angle = _cone(directions[rows])
        sure[rows] = np.fmax(sure[rows], _reached(directions[rows], own[rows], middle, items, k, rounding))
        at, step = 0, _FIRST_ITEMS
        while at < n:
            rows = rows[may_matter(rows, items.lengths[at])]
            if not len(rows):
                break
            longest = items.lengths[at]
            with np.errstate(all="ignore"):
                near = at + _near(items.vectors[at:at + step], longest, middle, angle, (sure[rows] / own[rows]).min(), rounding)
                vectors, ids = items.vectors[near], items.ids[near]
                least = (sure[rows] / own[rows] - rounding * longest).astype(np.float32)
                likely = ~(vectors.astype(np.float32, copy=False) @ directions[rows].T < least)
                picked = np.flatnonzero(likely) if _ordinary(longest) else np.arange(likely.size)
            if len(picked) > _CROWDED * len(rows) * len(ids):
                out_s[rows], out_i[rows] = _best(
                    np.concatenate([out_s[rows], _scores(users[rows], vectors.astype(np.float64))], axis=1),
                    np.concatenate([out_i[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1), k)
            elif len(picked):
                item, row = np.divmod(picked, len(rows))
                row = rows[row]
                _merge(out_s, out_i, row, _pair_scores(users[row], vectors[item].astype(np.float64)), ids[item])
            sure[rows] = np.fmax(sure[rows], out_s[rows, -1])
            n_scored += len(rows) * len(ids)
            at, step = at + step, min(2 * step, _MOST_ITEMS)
    return out_s, out_i, may_matter(np.arange(m), items.next_length), n_scored


def _ordinary(length: float) -> bool:
    """Whether single precision can compare vectors up to this length."""
    return 1e-30 < length < 1e30


def _alike(directions: np.ndarray) -> Iterator[np.ndarray]:
    """Rows in groups of similar direction, cut at the median of the widest dimension until they are small."""
    usable = np.isfinite(directions).all(axis=1)
    waiting = [rows for rows in (np.flatnonzero(usable), np.flatnonzero(~usable)) if len(rows)]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= _GROUP:
            yield rows
            continue
        part, half = directions[rows], len(rows) // 2
        order = np.argpartition(part[:, np.argmax(part.var(axis=0))], half)
        waiting += [rows[order[:half]], rows[order[half:]]]


def _cone(directions: np.ndarray) -> tuple[np.ndarray, float]:
    """The middle of some unit vectors, and the widest angle between it and one of them; not a number if they have no middle."""
    with np.errstate(all="ignore"):
        middle = directions.mean(axis=0)
        middle = middle / np.sqrt((middle * middle).sum())
        return middle, float(np.arccos(np.clip((directions @ middle).min() - 1e-6, -1, 1)))


def _near(vectors: np.ndarray, longest: float, middle: np.ndarray, angle: float, least: float, rounding: float) -> np.ndarray:
    """Which vectors, none above the length `longest`, may score `least` with a unit vector within `angle` of the middle."""
    if not (_ordinary(longest) and abs(least) <= longest and angle + np.arccos(least / longest) < np.pi):
        return np.arange(len(vectors))
    bound = least * np.cos(angle) - np.sqrt(longest * longest - least * least) * np.sin(angle)
    return np.flatnonzero(~(vectors @ middle < bound - 4 * rounding * longest))


def _reached(directions: np.ndarray, own: np.ndarray, middle: np.ndarray, items: Items, k: int, rounding: float) -> np.ndarray:
    """A score that k artists reach for sure, for each listener of a group."""
    with np.errstate(all="ignore"):
        along, longest = items.vectors[:_TRIED_OF] @ middle, items.lengths[0]
        tried = np.argpartition(-along, _TRIED)[:_TRIED] if len(along) > _TRIED else np.arange(len(along))
        if len(tried) < k or not _ordinary(longest):
            return np.full(len(own), -np.inf)
        scores = directions @ items.vectors[tried].astype(np.float32, copy=False).T
        scores[np.isnan(scores)] = -np.inf
        reached = (np.partition(scores, -k, axis=1)[:, -k].astype(np.float64) - rounding * longest) * own
    return np.where(np.isfinite(reached), reached, -np.inf)


def _matrix(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.empty((0, 0))
    return np.vstack([np.asarray(f, dtype=np.float64) for f in features])


def _expand(keys: pd.DataFrame, scores: np.ndarray, ids: np.ndarray, id_col: str) -> pd.DataFrame:
    found = (ids != np.iinfo(np.int64).max).ravel()
    kk = scores.shape[1]
    out = keys.loc[keys.index.repeat(kk)].reset_index(drop=True)
    out["rank"] = np.tile(np.arange(1, kk + 1, dtype=np.int32), len(keys))
    out[id_col] = np.where(found, ids.ravel(), 0).astype(np.int32)
    out["score"] = scores.ravel()
    return out[found]


@dataclass(frozen=True)
class Catalog:
    """Item factors ready for scoring, in blocks of descending vector length.

    A single block is broadcast once and serves any number of listings. The blocks of a larger catalog are stored, and
    broadcast one after the other while a listing needs them.
    """

    shared: Broadcast | None
    stored: DataFrame | None = None
    longest: tuple[float, ...] = ()  # vector length that each stored block starts with

    def blocks(self) -> Iterator[Broadcast]:
        if self.shared is not None:
            yield self.shared
            return
        for i in range(len(self.longest)):
            table = self.stored.where(F.col("block") == i).select("id", "features").toPandas()  # within the byte budget
            after = self.longest[i + 1] if i + 1 < len(self.longest) else -1.0
            yield self.stored.sparkSession.sparkContext.broadcast(
                Items.sort(table["id"].to_numpy(dtype=np.int64), _matrix(table["features"]), after))


def prepare_catalog(items: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> Catalog:
    """Size the catalog (`id`, `features`) and broadcast it, or store it in blocks that each fit the budget."""
    stats = items.agg(F.count("*").alias("n"), F.max(F.size("features")).alias("r")).first()
    row_bytes = 8 * int(stats.r or 0) + 24
    if int(stats.n) * row_bytes <= max_broadcast_bytes:
        table = items.select("id", "features").toPandas()
        sorted_items = Items.sort(table["id"].to_numpy(dtype=np.int64), _matrix(table["features"]))
        return Catalog(items.sparkSession.sparkContext.broadcast(sorted_items))
    in_block = max(1, max_broadcast_bytes // row_bytes)
    squares = F.aggregate("features", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    length = F.when(F.isnan(squares), float("inf")).otherwise(F.sqrt(squares))
    placed = with_position(items.select("id", "features", length.alias("length")), [F.desc("length")])
    stored = written(placed.withColumn("block", F.floor((F.col("pos") - 1) / in_block)).drop("pos"), "catalog_blocks")
    longest = stored.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()
    return Catalog(None, stored, tuple(r["length"] for r in longest))


def top_k_items(users: DataFrame, items: DataFrame | Catalog, k: int = 10, id_col: str = "artist_id",
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """For every row of `users` (any key columns plus `features`), the k best `items` (`id`, `features`).

    Returns the key columns with `rank` (1..k), the item id as `id_col`, and `score`.
    Every user row gets min(k, catalog size) rows; duplicate user rows get their own lists.
    A prepared `Catalog` can be given instead of the item table.
    """
    ship_package(users.sparkSession)
    catalog = items if isinstance(items, Catalog) else prepare_catalog(items, max_broadcast_bytes)
    keys = [f for f in users.schema.fields if f.name != "features"]
    listed = T.StructType(keys + [T.StructField("rank", T.IntegerType()), T.StructField(id_col, T.IntegerType()),
                                  T.StructField("score", T.DoubleType())])
    if catalog.shared is not None:
        return _spread(users).mapInPandas(_list_all(catalog.shared, k, id_col, [f.name for f in keys]), listed)

    state = T.StructType(users.schema.fields + [T.StructField("_scores", T.ArrayType(T.DoubleType())),
                                                T.StructField("_ids", T.ArrayType(T.LongType())), T.StructField("_open", T.BooleanType())])
    waiting, done = _spread(users).withColumns({"_scores": F.lit(None).cast("array<double>"), "_ids": F.lit(None).cast("array<bigint>")}), []
    for block in catalog.blocks():
        scored = written(waiting.drop("_open").mapInPandas(_take_along(block, k), state), "top_k_listeners")
        done.append(scored.where("NOT _open"))
        waiting = scored.where("_open")
        if waiting.isEmpty():
            break
    ranked = reduce(DataFrame.union, done).select(
        *[F.col(f.name) for f in keys], F.posexplode(F.arrays_zip("_scores", "_ids")).alias("_at", "_best"))
    return ranked.where(F.col("_best._ids") != np.iinfo(np.int64).max).select(
        *[F.col(f.name) for f in keys], (F.col("_at") + 1).alias("rank"), F.col("_best._ids").cast("int").alias(id_col),
        F.col("_best._scores").alias("score"))


def _spread(users: DataFrame) -> DataFrame:
    """Deal the listeners over at least one task per core, and more with `spark.sql.shuffle.partitions`, similar ones together.

    They are ordered by the signs of their features. The hash divides the many that may share them, so no task gets more than others.
    An explicit partition count is kept as is by adaptive execution, which would otherwise coalesce a small listener table
    into a single task.
    """
    spark = users.sparkSession
    n_tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return users.repartitionByRange(n_tasks, F.transform("features", lambda v: v > 0), F.xxhash64(*users.columns))


def _gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in larger tables."""
    held, n = [], 0
    for rows in batches:
        held, n = [*held, rows], n + len(rows)
        if n >= _TOGETHER:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)


def _list_all(block: Broadcast, k: int, id_col: str, keys: list[str]):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(batches):
            if len(rows) and len(block.value.ids):
                scores, ids, _, _ = top_k_block(_matrix(rows["features"]), block.value, k)
                yield _expand(rows[keys].reset_index(drop=True), scores, ids, id_col)

    return score


def _take_along(block: Broadcast, k: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(batches):
            if len(rows):
                first = rows["_scores"].iloc[0] is None
                best = None if first else (np.vstack(rows["_scores"]), np.vstack(rows["_ids"]))
                scores, ids, open_, _ = top_k_block(_matrix(rows["features"]), block.value, k, best)
                yield rows.assign(_scores=list(scores), _ids=list(ids), _open=open_)

    return score


def scored_share(users: DataFrame, items: DataFrame | Catalog, k: int = 10) -> float:
    """The share of all (user, item) pairs that the listings of `users` have to score."""
    ship_package(users.sparkSession)
    catalog = items if isinstance(items, Catalog) else prepare_catalog(items)
    if catalog.shared is None:
        raise ValueError("the share is measured for catalogs of one block")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(batches):
            if len(rows):
                n_scored = top_k_block(_matrix(rows["features"]), catalog.shared.value, k)[3]
                yield pd.DataFrame({"scored": [n_scored], "pairs": [len(rows) * len(catalog.shared.value.ids)]})

    total = _spread(users.select("features")).mapInPandas(count, "scored bigint, pairs bigint").agg(F.sum("scored"), F.sum("pairs")).first()
    return total[0] / total[1] if total[1] else 0.0
