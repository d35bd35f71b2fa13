"""Draw documents that resemble a target text, by importance resampling over hashed word features.

1. Features are all runs of one and two words, hashed to buckets. One count per bucket for the documents and one for
   the target text give the gain of each bucket: the logarithm of how much more often the target has it.
2. A document's weight is the mean gain of its features, looked up in one array. Its score adds Gumbel noise drawn
   from its id and the seed, so that the highest scores are a sample without replacement, in proportion to exp(weight).
3. The documents to draw end at some score, the cutoff. A quantile sketch of the scores gives a bracket that should
   hold it. Exact counts above and inside the bracket prove that it does, or widen it. Only the documents in the bracket
   are sorted to find the cutoff.

What travels to the driver is one count per bucket and a few numbers per bracket. The drawn documents are ranked in a
distributed sort.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.word_arrays import text_slices, utf8, words
from encore.operators.ordinal import with_position
from encore.session import ship_package
from encore.sources.tables import written

UNIT = 1_000  # gains, weights and scores are whole thousandths
_ACCURACY = 1_000  # of the quantile sketch: its ranks are off by at most one in so many rows
_SHORT = 64  # bytes of a word whose checksum is taken along with those of all others
_ALL = np.uint32(0xFFFFFFFF)


@cache
def _crc_table() -> np.ndarray:
    """The checksum step of every byte value."""
    return np.array([zlib.crc32(bytes([i])) ^ zlib.crc32(b"\0") for i in range(256)], np.uint32)


@cache
def _separators() -> np.ndarray:
    """Every ASCII byte that is no letter and no digit separates words."""
    table = np.ones(256, bool)
    table[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
    return table


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each span of bytes, or of the spans with checksums `before` continued by these."""
    crc = np.zeros(len(starts), np.uint32) if before is None else before.copy()
    sizes, table = ends - starts, _crc_table()
    long = np.flatnonzero(sizes > _SHORT)
    for i in long.tolist():
        crc[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes(), int(crc[i]))
    active = np.flatnonzero((sizes > 0) & (sizes <= _SHORT))
    state, at, left = ~crc[active], starts[active], sizes[active]
    while len(active):
        state = table[(state ^ data[at]) & np.uint32(255)] ^ (state >> np.uint32(8))
        at, left = at + 1, left - 1
        over = left == 0
        crc[active[over]] = ~state[over]
        active, state, at, left = active[~over], state[~over], at[~over], left[~over]
    return crc


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, the text of each, and the number of words in each text.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with A-Z as a-z.
    """
    data, offsets = utf8(texts)
    upper = (data >= 65) & (data <= 90)
    data = np.where(upper, data + np.uint8(32), data)
    starts, ends, first = words(data, offsets, _separators())
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    single = crc32_of_spans(data, starts, ends)
    follows = np.flatnonzero(text_of[1:] == text_of[:-1]) + 1
    space = np.array([32], np.uint8)
    zeros = np.zeros(len(follows), np.int64)
    spaced = crc32_of_spans(space, zeros, zeros + 1, single[follows - 1])
    double = crc32_of_spans(data, starts[follows], ends[follows], spaced)
    hashes = np.concatenate([single, double]) % np.uint32(buckets)
    return hashes.astype(np.int64), np.concatenate([text_of, text_of[follows]]), counts


def _count(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches, "text"):
            total += np.bincount(feature_buckets(part.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return count


def feature_counts(texts: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How often the features of all texts fall into each bucket; texts that are null have none."""
    ship_package(texts.sparkSession)
    counted = texts.select("text").mapInArrow(_count(buckets), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row per bucket
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of every bucket in thousandths: the logarithm of its share in the target over that in the source."""
    in_source, in_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(UNIT * math.log((t + 1) * in_source / ((s + 1) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            buckets, text_of, n_words = feature_buckets(part.column("text"), len(gain))
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, text_of, gain[buckets])
            features = np.bincount(text_of, minlength=part.num_rows)
            columns = n_words.astype(np.int64), features.astype(np.int64), total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def bracket(scores: DataFrame, wanted: int) -> tuple[int | None, int | None, int]:
    """Bounds between which the `wanted`-th highest `score` lies, and how many scores are above the upper one.

    A bound that is None is open. The bounds come from a quantile sketch and hold because the scores above and
    inside were counted; otherwise the bracket is made twice as wide.
    """
    n, margin = scores.count(), 2 / _ACCURACY
    while True:
        shares = [1 - wanted / n - margin, 1 - wanted / n + margin]
        low, high = scores.select(F.percentile_approx("score", [min(max(s, 0.0), 1.0) for s in shares], _ACCURACY)).first()[0]
        low, high = low if shares[0] > 0 else None, high if shares[1] < 1 else None
        above = F.lit(False) if high is None else F.col("score") > high
        below = F.lit(False) if low is None else F.col("score") < low
        n_above, n_below = scores.select(F.count_if(above), F.count_if(below)).first()
        if n_above < wanted <= n - n_below:
            return low, high, n_above
        margin *= 2


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = 10_000) -> DataFrame:
    """Draw `percent` % of the documents with at least `min_words` words, those most like the texts of `target` favoured.

    `docs` has (doc_id, text), `target` has text. One row per row of `docs`: doc_id, n_words, n_features, weight, score,
    and rank, which counts the drawn documents from the highest score on and is null for the others. The draw is rounded
    down. Equal scores are ranked by doc_id, a null one last; among rows that share a doc_id too, any order is right.
    A null text has no words, and a text without words has weight 0. Other columns are ignored.
    """
    gain = gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    weights = docs.select("doc_id", "text").mapInArrow(
        _weigh(gain), f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-UNIT * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = written(weights.withColumn("score", F.col("weight") + noise), "scores")
    wanted = scored.where(F.col("n_words") >= min_words).count() * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))

    low, high, n_above = bracket(scored.where(F.col("n_words") >= min_words), wanted)
    enough = F.col("n_words") >= min_words
    sure = F.lit(False) if high is None else enough & (F.col("score") > high)
    inside = enough & ~sure & (F.lit(True) if low is None else F.col("score") >= low)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    first = with_position(scored.where(sure), order, "rank")
    middle = with_position(scored.where(inside), order, "rank").withColumn("rank", F.col("rank") + n_above)
    middle = middle.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~sure & ~inside).withColumn("rank", F.lit(None).cast("bigint"))
    return first.unionByName(middle).unionByName(rest)
