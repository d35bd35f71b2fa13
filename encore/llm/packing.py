"""Documents tokenized and packed into training sequences of a fixed length, with little padding.

A document's ids are cut at every full sequence; each full piece is a sequence of its own. The remainders are dealt
at random into blocks of about `BLOCK_TOKENS`, and each block is divided into nearly equal windows by multiway
differencing: every remainder starts as a partial partition that loads one window, and the two partials with the
largest spread are merged again and again, heavy windows of one onto light windows of the other. If a window ends up
beyond the capacity, the block is divided anew into more windows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.token_ids import token_ids
from encore.llm.word_arrays import text_slices, whole_groups
from encore.session import ship_package
from encore.sources.tables import written

BLOCK_TOKENS = 1_000_000


def _pieces(definition: str, capacity: int, end_id: int,
            with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(definition)
        for part in text_slices(batches, "text", 1_000_000):
            rows, start, length, total, crc, kept = [], [], [], [], [], []
            for row, ids in enumerate(encode([t or "" for t in part.column("text").to_pylist()])):
                ids = ids.tobytes() + end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append(row)
                    start.append(at // 4)
                    length.append(len(piece) // 4)
                    total.append(len(ids) // 4)
                    crc.append(zlib.crc32(piece))
                    kept.append(piece if with_ids else None)
            longs = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            doc_ids = part.column("doc_id").take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([doc_ids, *longs, pa.array(kept, pa.binary())],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return cut


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item when `windows` nearly equal ones are made by largest differencing."""
    partials = [(-int(size), i) for i, size in enumerate(sizes)]
    heapq.heapify(partials)
    loads = {i: np.concatenate([[size], np.zeros(windows - 1, np.int64)]) for i, size in enumerate(sizes)}
    merges = []
    while len(partials) > 1:
        (_, a), (_, b) = heapq.heappop(partials), heapq.heappop(partials)
        both = loads.pop(a) + loads.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        merged = len(sizes) + len(merges)
        merges.append((a, b, order.astype(np.int32)))
        loads[merged] = both = both[order]
        heapq.heappush(partials, (int(both[-1] - both[0]), merged))
    places = {partials[0][1]: np.arange(windows)} if partials else {}
    for merged in range(len(sizes) + len(merges) - 1, len(sizes) - 1, -1):
        a, b, order = merges[merged - len(sizes)]
        place = np.empty(windows, np.int64)
        place[order] = places.pop(merged)
        places[a], places[b] = place, place[::-1]
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, with no window above `capacity`; items are at most that large."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, windows)
        fullest = int(np.bincount(window, sizes, windows).max())
        if fullest <= capacity:
            return window
        windows = min(len(sizes), max(windows + 1, windows * fullest // capacity))


def _pack(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block, length = table.column("block").to_numpy(), table.column("length").to_numpy()
            sequence, offset = np.empty(len(block), np.int64), np.empty(len(block), np.int64)
            for one in np.unique(block):
                own = np.flatnonzero(block == one)
                window = near_equal_windows(length[own], capacity)
                order = np.argsort(window, kind="stable")
                before = np.cumsum(length[own][order]) - length[own][order]
                heads = np.flatnonzero(np.diff(window[order], prepend=-1))
                sequence[own] = 2 * ((int(one) << 24) + window)
                offset[own[order]] = before - np.repeat(before[heads], np.diff(np.append(heads, len(own))))
            yield from (table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
                        .drop_columns(["block"]).to_batches())

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Cut and pack every document of (doc_id, text) into sequences of at most `capacity` tokens.

    `tokenizer` is the definition itself, the text of a `tokenizers` JSON file. A document is its ids and `end_id`; a
    null text is an empty one. One row per piece: doc_id, start (ids of the document before it), length, ids_crc32,
    doc_tokens, ids (unless `with_ids` is false: null), sequence_id and offset in the sequence.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = written(docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, capacity, end_id, with_ids),
        f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary")
        .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") == capacity
    loose = pieces.where(~full)
    blocks = max(1, round((loose.agg(F.sum("length")).first()[0] or 0) / BLOCK_TOKENS))
    dealt = (loose.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)).cast("bigint"))
             .repartition("block").sortWithinPartitions("block", "piece"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"]
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "piece")
    packed = dealt.select(*columns[:6], "block").mapInArrow(_pack(capacity), f"{kept}, sequence_id bigint, offset bigint")
    whole = pieces.where(full).withColumns({"sequence_id": 2 * F.col("piece") + 1, "offset": F.lit(0).cast("bigint")})
    return packed.select(columns).union(whole.select(columns))
