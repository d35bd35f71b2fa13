"""Benchmark decontamination by winnowing: which words of a document stand in passages of a test set.

A passage is `SPAN` consecutive words of a test item. Both sides hash every run of half as many words and keep,
for each window of `SPAN` words, the smallest hash in it. Equal windows keep the same hash, so a passage that
stands in a document is certain to share a fingerprint with it, while about three in ten hashes are enough. A shared
fingerprint is a hit, which is then extended: the windows around it that chose it are compared one by one.

Words are runs of a-z, 0-9 and characters beyond ASCII, with A-Z lower-cased. An item of fewer than `SPAN` words is
one passage of its own length. Everything is SQL expressions: texts are never shuffled, and the test set is
broadcast only when its written size is within the optimizer's threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.work_tables import broadcast_if_small, let, text_key
from encore.sources.tables import written

SPAN = 10
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_AT_BITS = 30  # a fingerprint carries its word position in the low bits, so that ties go to the first


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    text = F.coalesce(text, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    only_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _gram(span: int) -> int:
    """Words per hash: the first and the last hash in a window of `span` words cover it."""
    return (span + 1) // 2


def _at_bits(span: int) -> int:
    """Low bits of a hash that hold its word position; a window with a single hash has no ties to settle."""
    return _AT_BITS if span > _gram(span) else 0


def fingerprints(words: Column, span: int = SPAN) -> Column:
    """The winnowed hashes of a word array, each with the hashes in the windows that chose it.

    An array of (hash, at, grams): the windows of `span` words that chose `hash` begin at word `at` and after, and
    `grams` holds the hash at each word that these windows cover whole. Null if there are fewer than `span` words.
    """
    more, bits = span - _gram(span), _at_bits(span)

    def packed(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get(words, i + k) for k in range(_gram(span))])
        return F.shiftleft(hashed, bits).bitwiseOR(i) if bits else hashed

    def chosen(grams: Column) -> Column:
        def lowest(i: Column) -> Column:
            return F.least(*[F.get(grams, i + k) for k in range(more + 1)]) if more else F.get(grams, i)

        def runs(low: Column) -> Column:
            heads = F.filter(F.sequence(F.lit(0), F.size(low) - 1),
                             lambda i: (i == 0) | (F.get(low, i) != F.get(low, i - 1)))
            return let(heads, lambda h: F.transform(h, lambda at, n: F.struct(
                F.shiftright(F.get(low, at), bits).alias("hash"), at.alias("at"),
                F.slice(grams, at + 1, F.coalesce(F.get(h, n + 1), F.size(low)) - at + more).alias("grams"))))

        return let(F.transform(F.sequence(F.lit(0), F.size(words) - span), lowest), runs)

    grams = F.transform(F.sequence(F.lit(0), F.size(words) - _gram(span)), lambda i: packed(i).cast("bigint"))
    return F.when(F.size(words) >= span, let(grams, chosen))


def _windows(grams: str, span: int) -> Column:
    """One hash per window of a fingerprint, from the hashes of its first and its last words."""
    more = span - _gram(span)
    return F.transform(F.sequence(F.lit(0), F.size(grams) - 1 - more), lambda i: F.xxhash64(
        *[F.shiftright(F.get(F.col(grams), i + k), _at_bits(span)) for k in (0, more)]))


def _exploded(rows: DataFrame, keep: str, span: int) -> DataFrame:
    return rows.select(keep, F.explode(let(F.col("words"), lambda w: fingerprints(w, span))).alias("f")).select(keep, "f.*")


def _hits(texts: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Windows of the texts that also stand in an item: key, item_id, span, starts."""
    tests = written(_exploded(items, "item_id", span).select(
        "item_id", "hash", _windows("grams", span).alias("tested")), "fingerprints")
    shared = _exploded(texts, "key", span).join(tests, "hash")
    starts = F.filter(F.transform(_windows("grams", span), lambda w, i: F.when(F.array_contains("tested", w), F.col("at") + i)),
                      lambda start: start.isNotNull())
    return shared.select("key", "item_id", F.lit(span).alias("span"), starts.alias("starts")).where(F.size("starts") > 0)


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The documents with n_words, n_hit, item_ids and contaminated.

    `n_hit` counts the words of the whole text inside any passage of a test item; `item_ids` are the ids, as sorted
    distinct strings, of the items with such a passage; a document with a hit is `contaminated`. Null texts and
    items have no words. Items that share an id count once, and items with a null id have hits but no entry in
    `item_ids`. Other columns pass through, except input columns named as the new ones.
    """
    items = written(benchmark.select(F.col(item_id).cast("string").alias("item_id"), words_of(F.col(item_text)).alias("words"))
                        .where(F.size("words") > 0), "items")
    lengths = [r.n for r in items.select(F.least(F.size("words"), F.lit(SPAN)).alias("n")).distinct().collect()]
    texts = docs.select(text_key(F.col(text)).alias("key"), words_of(F.col(text)).alias("words"))
    found = [_hits(texts, items.where((F.size("words") == n) if n < SPAN else (F.size("words") >= n)), n)
             for n in sorted(lengths)]
    rows = docs.drop("n_words", "n_hit", "item_ids", "contaminated").withColumns({
        "_key": text_key(F.col(text)),
        "n_words": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD)).cast("bigint")})
    if not found:
        return rows.drop("_key").withColumns({
            "n_hit": F.lit(0).cast("bigint"), "item_ids": F.array().cast("array<string>"), "contaminated": F.lit(False)})
    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("span") - 1))))
    by_text = (reduce(DataFrame.union, found).select("key", "item_id", covered.alias("covered")).groupBy("key")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("n_hit"),
                    F.collect_set("item_id").alias("item_ids")))
    by_text = written(by_text.withColumnRenamed("key", "_key"), "benchmark_hits")
    return (rows.join(broadcast_if_small(by_text), "_key", "left").drop("_key")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("bigint"),
                          "item_ids": F.sort_array(F.coalesce("item_ids", F.array().cast("array<string>"))),
                          "contaminated": F.col("n_hit").isNotNull()}))
