"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model reads characters as they stand, in n-grams of `ORDER`, so it grows with the text it learns from. An n-gram is
two integers of three characters each; shorter ones have zeros in front.

Counts are summed per slice of text before the shuffle, then sharded by n-gram. Each lower order counts in how many contexts
an n-gram was seen, and joins of the counts of all orders on n-gram and context interpolate the probability of every
n-gram in the documents. Tasks get the most frequent n-grams whole; the others of a document are joined to the shards.

Half of the trusted texts are learned from. A document is kept if its perplexity is within a quantile of that of the other
half in its language, which the model has not seen either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.word_arrays import mixed, text_slices
from encore.session import ship_package
from encore.sources.tables import written

ORDER, BITS = 6, 21
HALF = ORDER // 2
SYMBOLS = 0x110000  # all code points
QUANTILE, SLACK = 0.995, 1.05  # kept: up to this quantile of trusted perplexities, and a little above it
PRIOR_CHARS = 200  # a short text counts as if it had so many more characters of the usual perplexity
SHARED = 1 << 21  # so many n-grams at most are sent to every task
GRAM = ["high", "low"]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of the n-gram that ends at each character, and the length of each text; texts begin after line ends."""
    lead = "\n" * (ORDER - 1)
    points = np.frombuffer("".join(lead + t for t in texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    size = np.array([len(t) for t in texts], np.int64)
    halves = np.zeros(max(0, len(points) - HALF + 1), np.int64)
    for k in range(HALF):
        halves = halves << BITS | points[k:k + len(halves)]
    starts = np.cumsum(size + ORDER - 1) - size - ORDER + 1
    inside = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    return halves[inside], halves[inside + HALF], size


def _keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram, never 0."""
    return mixed(mixed(high.view(np.uint64)) + low.view(np.uint64)) | np.uint64(1)


class _Places:
    """Finds keys in a sorted array of distinct ones: each stands in the first free slot from that of its leading bits on."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(1, (2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        order = np.arange(len(keys))
        slots = order + np.maximum.accumulate((keys >> self.shift).astype(np.int64) - order)
        n_slots = max(1 << bits, int(slots[-1]) + 1 if len(keys) else 0) + 1
        self.keys, self.places = np.zeros(n_slots, np.uint64), np.full(n_slots, -1, np.int32)
        self.keys[slots], self.places[slots] = keys, order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        slots = (keys >> self.shift).astype(np.int64)
        there = self.keys[slots]
        left = np.flatnonzero((there != keys) & (there != 0))
        while len(left):
            slots[left] += 1
            there = self.keys[slots[left]]
            left = left[(there != keys[left]) & (there != 0)]
        return self.places[slots]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        high, low, size = ngrams([t or "" for t in part.column("text").to_pylist()])
        keys = _keys(high, low)
        distinct = np.unique(keys)
        places = _Places(distinct).find(keys)
        one = np.zeros(len(distinct), np.int64)
        one[places] = np.arange(len(places))
        learned = np.repeat(part.column("learned").to_numpy(zero_copy_only=False).astype(bool), size)
        counts = [np.bincount(p, minlength=len(distinct)).astype(np.int64) for p in (places[learned], places)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, (high[one], low[one], *counts))], [*GRAM, "n", "n_all"])


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram of (text, learned) stands in the learned texts and in all: high, low, n and n_all."""
    found = texts.select("text", "learned").mapInArrow(_count, "high bigint, low bigint, n bigint, n_all bigint")
    return found.groupBy(GRAM).agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


def _last(order: int) -> list[Column]:
    """The n-gram of the last `order` characters."""
    sizes = {"high": max(0, order - HALF), "low": min(order, HALF)}
    return [F.col(c).bitwiseAND(F.lit((1 << BITS * n) - 1).cast("bigint")) for c, n in sizes.items()]


def probabilities(counts: DataFrame) -> DataFrame:
    """The interpolated probability of the last character of each counted n-gram given those before it: high, low, n_all and p."""
    levels = [written(counts, "ngram_counts")]
    for order in range(ORDER - 1, 0, -1):
        shorter = [c.alias(name) for c, name in zip(_last(order), GRAM, strict=True)]
        levels.append(written(levels[-1].groupBy(*shorter).agg(F.count_if(F.col("n") > 0).alias("n")), "ngram_counts"))
    p = levels[-1].select(*[F.lit(0).cast("bigint").alias(c) for c in GRAM], F.lit(1 / SYMBOLS).alias("p")).limit(1)
    for order, level in enumerate(reversed(levels), 1):
        p = _interpolated(order, level, p)
    return p


def _interpolated(order: int, level: DataFrame, lower: DataFrame) -> DataFrame:
    """Discount the counts of one order and give what is left to the order below."""
    one, two, three, four = level.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    ratio = one / (one + 2 * two) if one and two else 0.5
    discounts = [min(max(k - (k + 1) * ratio * b / a, 0.05), k - 0.05) if a and b else 0.5
                 for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
    taken = (F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1])
             .otherwise(discounts[2]))
    context = [F.col("high").alias("before"), F.shiftright("low", BITS).alias("between")]
    contexts = level.where("n > 0").groupBy(*context).agg(F.sum("n").alias("total"), F.sum(taken).alias("free"))
    shorter = [c.alias(f"shorter_{name}") for c, name in zip(_last(order - 1), GRAM, strict=True)]
    below = lower.select(*[F.col(c).alias(f"shorter_{c}") for c in GRAM], F.col("p").alias("below"))
    joined = (level.select("*", *context, *shorter, (F.col("n") - taken).alias("kept"))
              .join(contexts, ["before", "between"], "left").join(below, [f"shorter_{c}" for c in GRAM]))
    own = (F.col("kept") + F.col("free") * F.col("below")) / F.col("total")
    return joined.select(*GRAM, *[c for c in level.columns if c == "n_all"], F.coalesce(own, "below").alias("p"))


def _bits(keys: np.ndarray, bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, known = _Places(keys), np.append(bits, np.float32(0))  # the last one is for place -1
        for part in text_slices(batches, "text"):
            high, low, size = ngrams([t or "" for t in part.column("text").to_pylist()])
            places = shared.find(_keys(high, low))
            total = np.concatenate([[0], np.cumsum(known[places], dtype=np.float64)])
            ends = np.cumsum(size)
            rare = np.flatnonzero(places < 0)
            offsets = pa.array(np.searchsorted(rare, np.concatenate([[0], ends])).astype(np.int32))
            names = ["doc_id", "lang", "trusted", "learned"]
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, names), pa.array(size), pa.array(total[ends] - total[ends - size]),
                 *[pa.ListArray.from_arrays(offsets, pa.array(half[rare])) for half in (high, low)]],
                [*names, "n_chars", "bits", *GRAM])

    return measure


def perplexities(docs: DataFrame, trusted: Column, shared: int = SHARED) -> DataFrame:
    """Learn from half of the trusted rows of (doc_id, text, lang) and measure all.

    Returns doc_id, lang, trusted, learned, n_chars and bits in total. Equal texts are in the same half.
    At most about `shared` n-grams are sent to every task.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text", "lang", F.coalesce(trusted, F.lit(False)).alias("trusted"))
    rows = rows.withColumn("learned", F.col("trusted") & (F.pmod(F.xxhash64("text"), F.lit(2)) == 0))
    table = written(probabilities(count_ngrams(rows)).select(*GRAM, "n_all", (-F.log2("p")).alias("bits")), "ngram_bits")
    size = table.count()
    rare = table.agg(F.percentile_approx("n_all", F.lit(1 - shared / size), F.lit(10_000))).first()[0] if size > shared else 0
    found = table.where(F.col("n_all") > rare).select(*GRAM, "bits").toArrow()
    keys = _keys(*[found.column(c).to_numpy() for c in GRAM])
    order = np.argsort(keys)
    kinds = [docs.schema[c].dataType.simpleString() for c in ("doc_id", "lang")]
    measured = written(rows.mapInArrow(
        _bits(keys[order], found.column("bits").to_numpy()[order].astype(np.float32)),
        f"doc_id {kinds[0]}, lang {kinds[1]}, trusted boolean, learned boolean, n_chars bigint, bits double, "
        "high array<bigint>, low array<bigint>").withColumn("row", F.monotonically_increasing_id()), "measured")
    others = (measured.select("row", F.inline(F.arrays_zip(*GRAM))).join(table.where(F.col("n_all") <= rare), GRAM)
              .groupBy("row").agg(F.sum("bits").alias("other_bits")))
    return measured.join(others, "row", "left").select(
        "doc_id", "lang", "trusted", "learned", "n_chars", (F.col("bits") + F.coalesce("other_bits", F.lit(0.0))).alias("bits"))


def rate_perplexity(docs: DataFrame, trusted: Column, quantile: float = QUANTILE, slack: float = SLACK) -> DataFrame:
    """Keep the documents that read like the trusted ones of their language: doc_id, lang, perplexity, threshold, kept.

    `trusted` marks the good rows of (doc_id, text, lang). The threshold of a language is the `quantile` of its trusted
    perplexities times `slack`, over the half that was not learned from; a language without such text, or a null one, uses
    that of all languages. If all trusted text was learned from, the thresholds are taken over that.
    Perplexity is per character, with short texts drawn towards the usual value. Texts that are null or empty have none
    and are not kept. Without any trusted text every other document is kept.
    """
    rows = written(perplexities(docs, trusted), "perplexities")
    known = rows.where("trusted and n_chars > 0")
    fresh = ~F.col("learned") if known.where("not learned").limit(1).count() else F.lit(True)
    known = known.where(fresh)
    usual = known.groupBy("lang").agg((F.sum("bits") / F.sum("n_chars")).alias("usual"))
    overall = known.agg(F.sum("bits") / F.sum("n_chars")).first()[0]
    expected = F.coalesce("usual", F.lit(overall).cast("double"), F.lit(0.0))
    smooth = (F.col("bits") + PRIOR_CHARS * expected) / (F.col("n_chars") + PRIOR_CHARS)
    scored = rows.join(usual, "lang", "left").withColumn("perplexity", F.when(F.col("n_chars") > 0, F.pow(F.lit(2.0), smooth)))
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * slack
    known = scored.where("trusted and n_chars > 0").where(fresh)
    limits = known.groupBy("lang").agg(limit.alias("threshold"))
    general = F.lit(known.agg(limit).first()[0]).cast("double")
    judged = scored.join(limits, "lang", "left").withColumn("threshold", F.coalesce("threshold", general))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.select("doc_id", "lang", "perplexity", "threshold", kept.alias("kept"))
