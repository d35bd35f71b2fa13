"""Word windows that were said before, removed from all but the first document that has them.

A window is `WINDOW` consecutive words. Most windows of a corpus occur once, so counting all of them exactly would move far
more than it finds. A count-min sketch comes first:

1. Each window is represented by one run of `GRAM` words inside it, that with the smallest hash. Equal windows choose it at the
   same place, and neighbouring windows mostly share theirs, so there are several times fewer runs than windows.
2. Every task counts its runs in a sketch of `DEPTH` rows and sends the counters that are not zero. The sketches are merged
   slice by slice. A window occurs at most as often as the smallest counter of its run says, so one that repeats is never missed.
3. Counters above one are folded into a bitmap of fixed size, which all tasks get. Only windows whose run is marked in
   every row are grouped exactly, and the first place of each is kept. A fuller bitmap marks more windows than repeat: they
   cost time, and turn out to be unique.
4. In each document the marked windows that are not the first of their kind are removed.

Whole copies of a text are recognised beforehand and take no part in 1 to 3.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.word_arrays import mixed, span_hashes, text_slices, utf8, white_space, words
from encore.llm.work_tables import broadcast_if_small
from encore.session import ship_package
from encore.sources.tables import written

WINDOW, GRAM = 20, 10
DEPTH = 2  # rows of the sketch, each with its own hash
SLICE_BITS, CELL_BITS = 12, 24  # a row has 2^12 slices of 2^24 counters
MARK_BITS = 28  # a row of the bitmap; neighbouring counters share a bit
_PLACE_BITS = 24
_FLUSH = 2_000_000  # runs that a task counts before it sends their counters


class Windows:
    """All words of some texts, and the start, the hashes and the representing run of every window."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = utf8(texts)
        self.starts, self.ends, self.first = words(self.data, offsets, white_space())
        word = span_hashes(mixed(np.arange(1, 257, dtype=np.uint64))[self.data], self.starts, self.ends)
        n = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(n)), n)
        at = np.arange(max(0, len(word) - WINDOW + 1))
        self.at = at[at + WINDOW <= self.first[1:][self.text_of[:len(at)]]]
        self.word = word
        run = span_hashes(word, np.arange(max(0, len(word) - GRAM + 1)), np.arange(GRAM, max(GRAM, len(word) + 1)))
        self.run_at = self._smallest(run, WINDOW - GRAM + 1)[self.at] if len(self.at) else self.at
        self.run = run[self.run_at]

    @staticmethod
    def _smallest(hashes: np.ndarray, window: int) -> np.ndarray:
        """For every place, where the smallest of the next `window` hashes stands, the first one of equals."""
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least, best = hashes & ~low, np.arange(len(hashes))
        width = 1
        while width < window:
            step = min(width, window - width)
            later = least[step:] < least[:-step]
            best = np.where(later, best[step:], best[:-step])
            least = np.where(later, least[step:], least[:-step])
            width += step
        return best

    def hashes(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """128 bits for each of the windows: equal windows share them."""
        at = self.at[which]
        return span_hashes(self.word, at, at + WINDOW), span_hashes(mixed(self.word), at, at + WINDOW)


def counters(runs: np.ndarray) -> np.ndarray:
    """The number of each run's counter in every row of the sketch."""
    return np.stack([mixed(runs + np.uint64(row + 1)) >> np.uint64(64 - SLICE_BITS - CELL_BITS) for row in range(DEPTH)])


def at_most_two(ordered: np.ndarray) -> np.ndarray:
    """The sorted numbers, each left twice at most: more would not change whether a counter is above one."""
    return np.delete(ordered, np.flatnonzero(ordered[2:] == ordered[:-2]) + 2)


def _sketches(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counters of some runs by row and slice, each as often as it was hit, in three bytes."""
    for row, cells in enumerate(counters(runs)):
        cells = at_most_two(np.sort(cells))
        used, begin = np.unique(cells >> np.uint64(CELL_BITS), return_index=True)
        ends = np.append(begin, len(cells)).astype(np.int32) * 3
        packed = np.ascontiguousarray(cells.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])
        blobs = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32) + (row << SLICE_BITS)), blobs], ["slice", "cells"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in text_slices(batches, "text"):
        found = Windows(part.column("text"))
        fresh = np.diff(found.run_at, prepend=-1) != 0
        held.append(found.run[fresh])
        size += len(held[-1])
        if size > _FLUSH:
            yield from _sketches(np.concatenate(held))
            held, size = [], 0
    if size:
        yield from _sketches(np.concatenate(held))


def _mark(cells: np.ndarray) -> bytes:
    """The compressed bits of one slice in which the counters above one are marked."""
    twice = cells[1:][cells[1:] == cells[:-1]]
    bits = np.zeros(1 << (MARK_BITS - SLICE_BITS), np.uint8)
    bits[twice >> np.uint32(SLICE_BITS + CELL_BITS - MARK_BITS)] = 1
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of each slice; rows are sorted by slice, and a slice never takes more room than its counters."""
    def marked(slice_no: int, cells: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([slice_no], pa.int32()), pa.array([_mark(cells)], pa.binary())], ["slice", "bits"])

    now, held = None, np.zeros(0, np.uint32)
    for batch in batches:
        if not batch.num_rows:
            continue
        slices = batch.column("slice").to_numpy()
        starts = np.flatnonzero(np.diff(slices, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(slices)], strict=True):
            raw = np.frombuffer(b"".join(batch.column("cells").slice(a, b - a).to_pylist()), np.uint8).reshape(-1, 3)
            cells = np.zeros((len(raw), 4), np.uint8)
            cells[:, :3] = raw
            cells = cells.view("<u4").ravel()
            if now is not None and slices[a] != now:
                yield marked(now, held)
                held = np.zeros(0, np.uint32)
            now, held = int(slices[a]), at_most_two(np.sort(np.concatenate([held, cells])))
    if now is not None:
        yield marked(now, held)


def repeated_runs(texts: DataFrame) -> np.ndarray:
    """The bitmap of runs that may stand in several places, one row of bits for each row of the sketch."""
    merged = (texts.select("text").mapInArrow(_count, "slice int, cells binary").repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(_merge, "slice int, bits binary"))
    marks = np.zeros((DEPTH << SLICE_BITS, 1 << (MARK_BITS - SLICE_BITS - 3)), np.uint8)
    for row in merged.toLocalIterator(prefetchPartitions=True):  # as many rows as slices, of fixed size
        marks[row["slice"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return marks.reshape(DEPTH, -1)


def estimated_repeated(runs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether every counter of a run is above one."""
    found = np.ones(len(runs), bool)
    for row, cells in zip(marks, counters(runs), strict=True):
        bit = cells >> np.uint64(SLICE_BITS + CELL_BITS - MARK_BITS)
        found &= (row[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def _candidates(marks: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Windows(part.column("text"))
            which = np.flatnonzero(estimated_repeated(found.run, marks.value))
            text = found.text_of[found.at[which]]
            one, two = found.hashes(which)
            columns = one.view(np.int64), two.view(np.int64), (found.at[which] - found.first[text]).astype(np.int32)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), part.column("doc_id").take(rows), part.column("key").take(rows)],
                                             ["one", "two", "start", "doc_id", "key"])

    return candidates


def _remove(marks: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Windows(part.column("text"))
            repeated = np.zeros(len(found.word) + 1, bool)
            repeated[found.at[estimated_repeated(found.run, marks.value)]] = True
            firsts = part.column("firsts")
            rows = np.repeat(np.arange(part.num_rows), firsts.value_lengths().fill_null(0).to_numpy())
            repeated[found.first[rows] + firsts.flatten().to_numpy()] = False
            copy = part.column("copy").to_numpy(zero_copy_only=False)
            repeated[found.at] |= copy[found.text_of[found.at]]
            edges = np.zeros(len(repeated) + WINDOW, np.int64)
            edges[:len(repeated)] += repeated
            edges[WINDOW:] -= repeated
            gone = np.cumsum(edges)[:len(found.word)] > 0
            n_words = np.diff(found.first)
            n_removed = np.bincount(found.text_of[gone], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words.astype(np.int64)),
                                              pa.array(n_removed.astype(np.int64)), joined(found, ~gone)],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return remove


def joined(found: Windows, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    starts, sizes = found.starts[kept], (found.ends - found.starts)[kept] + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    out = found.data[np.minimum(source, len(found.data) - 1)] if len(source) else np.zeros(0, np.uint8)
    out[ends - 1] = 32
    n_texts = len(found.first) - 1
    left = np.bincount(found.text_of[kept], minlength=n_texts)
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(left)])]
    # drop the space after the last word of each text
    inner = np.delete(out, bounds[1:][left > 0] - 1)
    offsets = bounds - np.concatenate([[0], np.cumsum(left > 0)])
    return pa.Array.from_buffers(pa.large_string(), n_texts, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(inner)]
                                 ).cast(pa.string())


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window that also starts earlier: in a smaller doc_id, or earlier in the same document.

    Windows are judged on the input, not on what is left. One row per row of (doc_id, text): doc_id, n_words, n_removed, and
    kept, the remaining words with single spaces. Words are separated by ASCII white space and compared as they are. A null text
    has no words. A null doc_id comes before all others. Texts that share a doc_id are ordered by their hash; rows that are
    equal in both are one document and get the same result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
                       F.xxhash64(F.coalesce("text", F.lit("")), F.lit(1)).alias("check"))
    order = F.struct("doc_id")
    copied = written(rows.groupBy("key", "check").agg(F.min(order).alias("original"), F.max(order).alias("last"))
                     .where(~F.col("original").eqNullSafe(F.col("last"))).drop("last"), "copied_texts")
    flagged = rows.join(broadcast_if_small(copied), ["key", "check"], "left").select(
        "doc_id", "text", "key", (F.col("original").isNotNull() & ~F.col("original").eqNullSafe(order)).alias("copy"))
    texts = flagged.where("NOT copy")

    marks = spark.sparkContext.broadcast(repeated_runs(texts))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = texts.mapInArrow(_candidates(marks), f"one bigint, two bigint, start int, doc_id {id_type}, key bigint")
    firsts = (windows.groupBy("one", "two").agg(F.min(F.struct("doc_id", "key", "start")).alias("first"))
              .groupBy("first.doc_id", "first.key").agg(F.collect_list("first.start").alias("firsts")))
    found = firsts.select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), "firsts")
    same = flagged["doc_id"].eqNullSafe(found["_id"]) & (flagged["key"] == found["_key"])
    return flagged.join(found, same, "left").select("doc_id", "text", "copy", "firsts").mapInArrow(
        _remove(marks), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string")
