import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import target_sampling as ts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def brute_force(docs, target, percent=25):
    """Every value by plain loops and one sort of all documents."""
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(source.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    long = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(long[:percent * len(long) // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


@pytest.fixture()
def texts():
    rng = random.Random(5)
    words = [f"Wort{i}é" if i % 3 else f"w{i}" for i in range(300)] + ["x" * 200]
    odd = [None, "", " .,! ", "one", "É é e", "a" * 5_000, "x " * 3_000]
    return list(enumerate(odd + [", ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(600)]))


@pytest.fixture()
def target(spark):
    rng = random.Random(6)
    rows = [" ".join(f"w{rng.randrange(90)}" for _ in range(40)) for _ in range(30)] + [None, ""]
    return spark.createDataFrame([(t,) for t in rows], "text string"), rows


def result(df):
    return {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in df.collect()}


def test_draw_equals_plain_loops(documents, texts, target):
    assert result(ts.resample(documents(texts), target[0])) == brute_force(texts, target[1])
    assert result(ts.resample(documents(texts), target[0], percent=100)) == brute_force(texts, target[1], 100)


def test_a_bad_bracket_is_widened(documents, texts, target, monkeypatch):
    monkeypatch.setattr(ts, "_ACCURACY", 3)
    assert result(ts.resample(documents(texts), target[0])) == brute_force(texts, target[1])


def test_checksums_of_short_long_and_continued_spans():
    spans = [b"", b"a", b"abc" * 20, b"\x00" * 64, b"xyz" * 100]
    data, ends = np.frombuffer(b"".join(spans), np.uint8), np.cumsum([len(s) for s in spans])
    starts = ends - [len(s) for s in spans]
    one = ts.crc32_of_spans(data, starts, ends)
    assert one.tolist() == [zlib.crc32(s) for s in spans]
    assert ts.crc32_of_spans(data, starts, ends, one).tolist() == [zlib.crc32(s + s) for s in spans]


def test_repeated_and_null_ids_ties_clashing_columns_and_empty_tables(spark, documents, target):
    long = "w1 w2 w3 w4 " * 6
    docs = documents([(1, long)] * 6 + [(None, long), (None, None)]).selectExpr("*", "1 AS score", "2 AS rank", "3 AS n_words")
    rows = ts.resample(docs, target[0], percent=50).collect()
    assert len(rows) == 8 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert ts.resample(docs.limit(0), target[0]).count() == 0
    assert ts.resample(docs, target[0].limit(0)).count() == 8


def test_texts_beyond_one_slice_count_in_full():
    text = "ab cd " * 500_000
    buckets, _, n_words = ts.feature_buckets(pa.array([text]), 10_000)
    assert n_words.tolist() == [1_000_000] and len(buckets) == 1_999_999
