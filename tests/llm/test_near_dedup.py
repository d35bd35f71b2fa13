import random
import re

import numpy as np
import pytest

from encore.llm import near_dedup as nd
from encore.llm.work_tables import broadcast_if_small

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def shingles(text):
    words = WORD.findall(lowered(text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows, percent=85):
    """Component and set size of every row by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), doc_id), doc_id)
    return {doc_id: (len(sets[i]), smallest[root(i)]) for i, (doc_id, _) in enumerate(rows)}


def near_copies(rng, n_bases=12, copies=12, words=80):
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = []
    for _ in range(n_bases):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, words))]
        for _ in range(rng.randint(1, copies)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy).upper() if rng.random() < 0.1 else "\t".join(copy))
    rng.shuffle(rows)
    return rows


@pytest.fixture()
def texts():
    rng = random.Random(11)
    odd = [None, "", " \n ", "one", "one", "one two", "One\ttwo", "one two three", "É a b c", "é a b c", "x " * 3_000, "x x x x"]
    rows = odd + near_copies(rng)
    return list(zip(rng.sample(range(10_000), len(rows)), rows, strict=True))


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_equal_all_pairs(documents, texts):
    assert result(nd.near_duplicates(documents(texts))) == brute_force(texts)


def test_groups_do_not_depend_on_how_large_ones_are_dealt(documents, texts, monkeypatch):
    monkeypatch.setattr(nd, "BUCKET_BLOCK", 3)
    monkeypatch.setattr(nd, "FAMILY_BLOCK", 2)
    assert result(nd.near_duplicates(documents(texts))) == brute_force(texts)


def test_signatures_within_the_guarantee_share_a_bucket():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 16, (500, nd.VALUES)).astype("<u2")
    other = one.copy()
    for row in other:
        row[rng.choice(nd.VALUES, nd.GUARANTEED, replace=False)] ^= 1
    assert (nd.bucket_keys(one) == nd.bucket_keys(other)).any(1).all()


def test_repeated_and_null_ids_and_an_empty_table(spark, documents):
    docs = documents([(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "z"), (3, None)])
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == [(3, 0, 3), (7, 3, 7), (7, 3, 7), (None, 1, None), (None, 3, 7)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(documents, texts):
    groups = {}
    for doc_id, text in texts:
        groups.setdefault(frozenset(shingles(text)), []).append(doc_id)
    docs = documents([*texts, *texts[:20], (None, texts[-1][1]), (None, "only here"), (None, "only here")])
    kept = nd.drop_near_duplicates(docs, words=3, percent=85)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    want = brute_force(texts)
    wordless = [i for i, t in [*texts, *texts[:20]] if not shingles(t)]
    expected = [i for i, (size, component) in want.items() if size and i == component] + wordless + [None]
    assert sorted(map(str, expected)) == sorted(str(r.doc_id) for r in kept.collect())


def test_small_tables_are_told_by_their_bytes(spark):
    few = spark.createDataFrame([(1, "x" * 1_000, [1, 2]), (2, None, None)], "a int, b string, c array<int>")
    assert "broadcast" in broadcast_if_small(few, 2_000)._jdf.queryExecution().toString()
    assert "broadcast" not in broadcast_if_small(few, 1_000)._jdf.queryExecution().toString()
    assert "broadcast" in broadcast_if_small(few.limit(0), 0)._jdf.queryExecution().toString()
