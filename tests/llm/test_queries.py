"""The corpus queries over a small data folder, each column against plain Python."""

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from encore.llm import queries

WORD, SPACED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), re.compile(r"[^\x20\x09-\x0D]+")
KEY = "AKIA" + "B7" * 8  # made up, like all credentials and passages here
PASSAGE = " ".join(f"passage{i}" for i in range(60))


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    words = [f"wort{i}" for i in range(300)]
    texts = [None, "", "short", f"before {PASSAGE} after", f"another {PASSAGE}", f"é token = {'ab' * 14} and {KEY}", "a b c " * 30]
    texts += [" ".join(rng.choices(words, k=rng.randint(12, 60))) for _ in range(60)]
    texts += [texts[10], texts[11] + " end"]
    docs = [(i * 3, t, "de" if i % 2 else None, f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    items = [(11, " ".join(PASSAGE.split()[5:25])), (2, " ".join(PASSAGE.split()[30:42])), (5, "nothing like it at all")]
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(16)], i % 3) for i in range(40)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (("documents", docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
                               ("benchmark", items, "item_id bigint, text string"),
                               ("embeddings", vectors, "vec_id bigint, embedding array<float>, label int"),
                               ("labels", [(d[0], 1, int(i % 9 == 0)) for i, d in enumerate(docs)], "doc_id bigint, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {d[0]: d[1] or "" for d in docs}, dict(items)


def rows_of(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_benchmark_passages(spark, corpus):
    folder, texts, items = corpus
    windows = {}
    for item, text in items.items():
        w = WORD.findall(text)
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    got = rows_of(queries.find_benchmark_passages(spark, folder))
    for doc_id, text in texts.items():
        words, hit, found = WORD.findall(text.lower()), set(), set()
        for i in range(len(words)):
            for n in (5, 10):
                if (names := windows.get(tuple(words[i:i + n]))) and len(words[i:i + n]) == n:
                    hit.update(range(i, i + n))
                    found |= names
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == digest(",".join(sorted(found)))


def test_secret_spans(spark, corpus):
    folder, texts, _ = corpus
    got = rows_of(queries.scan_secrets(spark, folder))
    text = texts[15]
    start, key = text.index("token"), text.index(KEY)
    value = text.index("abab")
    base = [f"assign:{start}:{value + 28}", f"hex:{value}:{value + 28}", f"access:{key}:{key + len(KEY)}"]
    assert (got[15].n_assign, got[15].n_access, got[15].n_hex) == (1, 1, 1)
    assert got[15].base_sha256 == digest(",".join(base)) and got[15].spans == ",".join(base)
    assert got[0].base_sha256 == digest("") and got[0].spans == ""


def test_held_out_documents_and_scores(spark, corpus):
    folder, texts, _ = corpus
    for query in (queries.identify_languages, queries.score_toxicity):
        got = rows_of(query(spark, folder))
        assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
        assert all(0 <= r.score <= 1 for r in got.values())
    assert all(r.predicted == (r.score >= 0.3) for r in got.values())


def test_near_duplicates_repeats_and_quality(spark, corpus):
    folder, texts, _ = corpus
    groups = rows_of(queries.group_near_duplicates(spark, folder))
    assert groups[67 * 3].component_id == 30 and not groups[67 * 3].kept and groups[30].kept
    quality = rows_of(queries.rate_quality(spark, folder))
    assert quality[18].base_failed and not quality[18].kept and quality[18].n_repeat_words == 90
    assert all(r.n_words == len(SPACED.findall(texts[i])) and r.word_chars == sum(map(len, SPACED.findall(texts[i]))) for i, r in quality.items())
    kept = rows_of(queries.remove_repeated_passages(spark, folder))
    shared = len(f" {PASSAGE}".encode())
    assert kept[12].n_removed == kept[9].n_removed == shared and kept[12].n_spans == 1
    assert kept[12].kept_sha256 == digest("another") and kept[9].kept_sha256 == digest("before after")


def test_repeated_windows(spark, corpus):
    folder, texts, _ = corpus
    seen = set()
    got = rows_of(queries.remove_repeated_windows(spark, folder))
    for doc_id, text in sorted(texts.items()):
        words, gone = SPACED.findall(text), set()
        for i in range(len(words) - 19):
            if (window := tuple(words[i:i + 20])) in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_sha256) == (len(words), len(gone), digest(left))


def test_shards_vectors_and_draw(spark, corpus):
    folder, texts, _ = corpus
    shards = rows_of(queries.assign_shards(spark, folder))
    assert all((r.size, r.text_crc32, r.law) == (len(texts[i].encode()) + 1, zlib.crc32(texts[i].encode()), "bytes") for i, r in shards.items())
    for shard in range(8):
        places = sorted(r.slot for r in shards.values() if r.shard == shard)
        assert places == list(range(len(places)))
    codes = queries.encode_embeddings(spark, folder).collect()
    _, books = queries.vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    assert {r.codebooks_sha256 for r in codes} == {digest(",".join(str(x) for part in books for entry in part for x in entry))}
    assert len(codes) == 40 and all(len(r.code) == 16 for r in codes) and np.all(books >= -4096)
    draw = rows_of(queries.sample_like_benchmark(spark, folder))
    long = sum(len(WORD.findall(t.lower())) >= 20 for t in texts.values())
    assert sorted(r["rank"] for r in draw.values() if r["rank"]) == list(range(1, long // 4 + 1))
