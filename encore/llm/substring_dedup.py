"""Passages that repeat anywhere in the corpus, removed to the byte.

A byte goes if a string of `LENGTH` bytes that covers it starts at another place too, in the same document or in any other.

Sorting every suffix of a corpus would move each byte hundreds of times, so only sampled suffixes are sorted. Each
string of `LENGTH` bytes is represented by one position inside it, its anchor: the first of the smallest hashes of
`GRAM` bytes. Equal strings have their anchors at the same place, so all copies of a string meet under the hash
at their anchor. There the suffixes that begin at the anchors, and the reversed text before them, are sorted by
deep-shallow sorting. Common prefixes to the right and to the left of two anchors give the whole stretch that both share.

Whole copies of a text are found first and take part once. Anchors that stand alone are dropped before any text moves,
equal contexts are counted as one, and a hash with very many different contexts is dealt over blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.suffix_sort import common_prefix, common_prefixes
from encore.llm.word_arrays import mixed, span_hashes, text_slices, utf8, whole_groups
from encore.llm.work_tables import broadcast_if_small, deal_pairs, text_key
from encore.session import ship_package
from encore.sources.tables import written

LENGTH, GRAM = 200, 32
BLOCK = 1_000  # contexts of one hash that a task compares with as many others
_PLACE_BITS = 30
_KEY = "key struct<k1:bigint,k2:bigint>"


def anchors(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of `LENGTH` bytes: text, hash, place, and the first and last string that each stands for.

    Places are byte offsets in the text.
    """
    data, offsets = utf8(texts)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    codes = mixed(np.arange(1, 257, dtype=np.uint64))[data]
    starts = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(codes, starts, starts + GRAM)
    # the hash and, below it, the place: the least of these is the first of the smallest hashes
    least = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | starts.astype(np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[1:][text_of])
    place, text_of = (least[whole] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64), text_of[whole]
    first = np.flatnonzero(np.diff(place, prepend=-1) != 0)
    last = np.append(first[1:], len(place)) - 1 if len(place) else first
    begin = offsets[:-1][text_of[first]]
    return text_of[first], hashes[place[first]].view(np.int64), place[first] - begin, whole[first] - begin, whole[last] - begin


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        text, gram, *places = anchors(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(text)), pa.array(gram), *map(pa.array, places)],
                                         ["key", "gram", "place", "first", "last"])


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        found = part.column("anchors")
        texts = part.column("text").cast(pa.large_binary()).to_pylist()
        rows = np.repeat(np.arange(part.num_rows), found.value_lengths().to_numpy())
        gram, place, first, last = (column.to_numpy() for column in found.flatten().flatten())
        context = [texts[row][a:b + LENGTH] for row, a, b in zip(rows.tolist(), first.tolist(), last.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(rows)), pa.array(gram), pa.array(place),
                                          pa.array(place - first), pa.array(context, pa.binary())],
                                         ["key", "gram", "place", "before", "context"])


def shared_stretch(before: list[int], contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How far the text around each anchor is shared with others, to the left and to the right.

    `before` is the place of the anchor in each context. Only stretches of at least `LENGTH` bytes count, and as all of
    them cover the anchor, the furthest ends in both directions bound their union.
    """
    right_texts = [text[at + GRAM:] for at, text in zip(before, contexts, strict=True)]
    left_texts = [text[:at][::-1] for at, text in zip(before, contexts, strict=True)]
    if len(contexts) == 2:
        left, right = common_prefix(*left_texts), GRAM + common_prefix(*right_texts)
        enough = left + right >= LENGTH
        return np.full(2, left * enough), np.full(2, right * enough)
    left, right = common_prefixes(left_texts), common_prefixes(right_texts) + GRAM
    enough = left + right >= LENGTH
    np.fill_diagonal(enough, False)
    return (left * enough).max(1), (right * enough).max(1)


def _compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        task = table.column("task").to_numpy()
        before, contexts = table.column("before").to_pylist(), table.column("context").to_pylist()
        left, right = np.zeros(len(task), np.int64), np.zeros(len(task), np.int64)
        starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
        for a, b in zip(starts.tolist(), np.append(starts[1:], len(task)).tolist(), strict=True):
            if b - a > 1:
                left[a:b], right[a:b] = shared_stretch(before[a:b], contexts[a:b])
        found = pa.array(right > 0)
        columns = [table.column("gram"), table.column("digest"), pa.chunked_array([left]), pa.chunked_array([right])]
        yield from pa.table(columns, ["gram", "digest", "left", "right"]).filter(found).to_batches()


def merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches joined into maximal ones."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        runs = [[{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in row])]
                for row in batch.column("found").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(runs, kind)], ["key", "runs"])


def _stretch(start: Column, end: Column) -> Column:
    return F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end")).alias("found")


def repeated_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The maximal runs of bytes to remove from each text that has any: key (see `text_key`) and runs of start and end."""
    ship_package(docs.sparkSession)
    texts = docs.where(F.octet_length(text) >= LENGTH).select(text_key(F.col(text)).alias("key"), F.col(text).alias("text"))
    copied = written(texts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size"))
                         .where("n > 1"), "copied_texts")
    flagged = texts.join(broadcast_if_small(copied.select("key", "n")), "key", "left")
    once = flagged.where("n is null").select("key", "text").union(
        flagged.where("n is not null").groupBy("key").agg(F.first("text").alias("text")))
    members = written(_members(once), "contexts")
    contexts = written(members.groupBy("gram", "digest").agg(
        F.count("*").alias("n"), F.first("before").alias("before"), F.first("context").alias("context")), "distinct_contexts")
    many = contexts.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    dealt = deal_pairs(contexts.join(many, "gram"), "gram", "digest", F.ceil(F.col("kinds") / BLOCK))
    compared = (dealt.select("task", "gram", "digest", "before", "context").repartition("task").sortWithinPartitions("task")
                .mapInArrow(_compare_contexts, "gram bigint, digest bigint, left bigint, right bigint"))
    equal = contexts.where("n > 1").select("gram", "digest", F.col("before").cast("bigint").alias("left"),
                                           (F.octet_length("context") - F.col("before")).alias("right"))
    found = (members.select("key", "gram", "digest", "place").join(compared.union(equal), ["gram", "digest"])
             .select("key", _stretch(F.col("place") - F.col("left"), F.col("place") + F.col("right"))))
    whole = copied.select("key", _stretch(F.lit(0), F.col("size")))
    return found.union(whole).groupBy("key").agg(F.collect_set("found").alias("found")).mapInArrow(
        _merge, f"{_KEY}, runs array<struct<start:bigint,end:bigint>>")


def _members(texts: DataFrame) -> DataFrame:
    """Every anchor whose hash stands elsewhere too, with the bytes of all strings that it stands for."""
    places = texts.mapInArrow(_find_anchors, f"{_KEY}, gram bigint, place bigint, first bigint, last bigint")
    shared = written(places.groupBy("gram").count().where("count > 1").select("gram"), "shared_anchors")
    by_text = places.join(shared, "gram").groupBy("key").agg(
        F.collect_list(F.struct("gram", "place", "first", "last")).alias("anchors"))
    cut = texts.join(by_text, "key").mapInArrow(
        _cut_contexts, f"{_KEY}, gram bigint, place bigint, before bigint, context binary")
    return cut.withColumn("digest", F.xxhash64("gram", "before", "context"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        kept, removed = [], []
        texts = part.column("text").cast(pa.large_binary()).to_pylist()
        for text, runs in zip(texts, part.column("runs").to_pylist(), strict=True):
            text, at, pieces = text or b"", 0, []
            for run in runs or []:
                pieces.append(text[at:run["start"]])
                at = run["end"]
            kept.append(b"".join([*pieces, text[at:]]))
            removed.append((len(text), len(text) - len(kept[-1]), len(runs or []), sha256(kept[-1]).hexdigest()))
        sizes, gone, spans, digests = zip(*removed, strict=True)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digests), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of (doc_id, text) without the bytes of repeated passages.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept, the remaining bytes. They
    are binary, because a run may begin or end inside a character. A null text is empty. Rows of equal text are copies
    of each other, also if they share a doc_id.
    """
    runs = written(repeated_runs(docs), "repeated_runs")
    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("key")).join(broadcast_if_small(runs), "key", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "runs").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
