import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import ngram_quality as q


def kneser_ney(grams):
    """The probability of an n-gram by the textbook recursion over dictionaries of tuples."""
    levels = [Counter(grams)]
    for _ in range(q.ORDER - 1):
        levels.append(Counter(g[1:] for g in levels[-1]))
    levels = levels[::-1]

    def discounts(counts):
        n = [0, *[sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        return [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) if n[k] and n[k + 1] else 0.5 for k in (1, 2, 3)]

    tables = []
    for counts in levels:
        d, total, free = discounts(counts), defaultdict(float), defaultdict(float)
        for gram, c in counts.items():
            total[gram[:-1]] += c
            free[gram[:-1]] += d[min(c, 3) - 1]
        tables.append((counts, d, total, free))

    def p(gram):
        if not gram:
            return 1 / q.SYMBOLS
        counts, d, total, free = tables[len(gram) - 1]
        below = p(gram[1:]) if len(gram) > 1 else 1 / q.SYMBOLS
        if gram[:-1] not in total:
            return below
        c = counts.get(gram, 0)
        return (c - (d[min(c, 3) - 1] if c else 0) + free[gram[:-1]] * below) / total[gram[:-1]]

    return p


def unpack(high, low):
    return tuple(half >> q.BITS * k & (1 << q.BITS) - 1 for half in (high, low) for k in range(q.HALF - 1, -1, -1))


@pytest.fixture()
def prose():
    rng = random.Random(7)
    words = ["the", "stone", "Äpfel", "reads", "note,", "on", "tea!"]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


def test_probabilities_equal_the_textbook_recursion(spark, prose):
    texts = [prose(30) for _ in range(10)] + ["", None]
    others = ["The stone 石 reads #1", prose(5).upper(), "tea tea"]
    high, low, size = q.ngrams([t or "" for t in texts])
    assert size.tolist() == [len(t or "") for t in texts]
    grams = [unpack(int(a), int(b)) for a, b in zip(high, low, strict=True)]
    p = kneser_ney(grams)
    contexts = random.Random(1).sample(sorted({g[:-1] for g in grams}), 30)
    letters = {g[-1] for g in grams}
    for context in contexts:
        unseen = (q.SYMBOLS - len(letters)) * p((*context, 0))
        assert abs(sum(p((*context, c)) for c in letters) + unseen - 1) < 1e-9
    rows = [(t, True) for t in texts] + [(t, False) for t in others]
    found = q.probabilities(q.count_ngrams(spark.createDataFrame(rows, "text string, learned boolean"))).collect()
    more = [unpack(int(a), int(b)) for a, b in zip(*q.ngrams(others)[:2], strict=True)]
    assert {unpack(r.high, r.low): r.n_all for r in found} == Counter(grams + more)
    for r in found:
        expected = p(unpack(r.high, r.low))
        assert abs(r.p - expected) < 1e-12


def test_ngrams_left_in_the_shards_count_like_shared_ones(spark, prose):
    rows = [(i, prose(40), "en") for i in range(30)] + [(30, None, "en"), (None, "Tea 石", None), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")

    def bits(**options):
        found = q.perplexities(docs, F.col("doc_id") < 20, **options).collect()
        return sorted((r.doc_id is None, r.doc_id or 0, r.n_chars, r.bits) for r in found)

    whole, parted = bits(), bits(shared=50)
    assert [r[:3] for r in whole] == [r[:3] for r in parted] and len(whole) == len(rows)
    assert np.allclose([r[3] for r in whole], [r[3] for r in parted], rtol=1e-5)


def test_spelling_and_longer_contexts_count(spark, prose):
    """Capitals inside words, and pieces of four characters in another order, are unlike the trusted text."""
    rng = random.Random(3)
    good = [prose(60) for _ in range(120)]
    capitals = ["".join(c.upper() if i % 2 else c for i, c in enumerate(t)) for t in good[:10]]
    pieces = [[t[i:i + 4] for i in range(0, len(t), 4)] for t in good[:10]]
    mixed = ["".join(rng.sample(p, len(p))) for p in pieces]
    docs = spark.createDataFrame(list(enumerate(good + capitals + mixed)), "doc_id int, text string").withColumn("lang", F.lit("en"))
    kept = {r.doc_id for r in q.rate_perplexity(docs, F.col("doc_id") < 100).collect() if r.kept}
    assert len(kept & set(range(120))) >= 117 and not kept & set(range(120, 140))


def test_noise_is_dropped_and_prose_kept(spark, prose):
    rng = random.Random(2)
    noise = ["".join(rng.choice("xqj#|0 ;Zk") for _ in range(200)) for _ in range(20)]
    rows = [(i, prose(40), ("en", "de", None)[i % 3]) for i in range(120)]
    rows += [(200 + i, t, "en") for i, t in enumerate(noise)] + [(300, None, "en"), (301, "", None), (302, prose(40), "xx"), (None, "tea", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    trusted = F.col("doc_id") < 60
    got = {r.doc_id: r.kept for r in q.rate_perplexity(docs, trusted).collect()}
    assert len(got) == len(rows)
    assert not any(got[200 + i] for i in range(20)) and not got[300] and not got[301]
    assert all(got[i] for i in (*range(60), 302, None)) and sum(got[i] for i in range(120)) >= 115
    assert {r.kept for r in q.rate_perplexity(docs.where("doc_id < 9"), F.lit(None).cast("boolean")).collect()} == {True}
    assert q.rate_perplexity(docs.limit(0), trusted).count() == 0
