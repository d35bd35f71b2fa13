import random
import re

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import repeated_windows as rw

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    """Every document in order, with all earlier windows remembered."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        result[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return result


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in df.collect()}


@pytest.fixture()
def texts():
    rng = random.Random(9)
    words = [f"w{i}é" for i in range(500)] + ["W1é", "x"]
    passages = [rng.choices(words, k=rng.randint(15, 70)) for _ in range(12)]
    rows = [None, "", " \n", "one", "x " * 19, "x " * 20, "x " * 21, "x y " * 400, "X " * 25, " ".join(words[:20]), "\t".join(words[:20])]
    for _ in range(250):
        pieces = [rng.choice(passages) if rng.random() < 0.4 else rng.choices(words, k=rng.randint(1, 30)) for _ in range(rng.randint(1, 5))]
        rows.append("\n".join(" ".join(p) for p in pieces))
    rows += rng.choices(rows, k=40)
    return list(zip(rng.sample(range(9_000), len(rows)), rows, strict=True))


def test_what_is_left_equals_one_pass_in_order(documents, texts):
    assert result(rw.remove_repeated_windows(documents(texts))) == brute_force(texts)


def test_a_full_sketch_only_costs_time(documents, texts, monkeypatch):
    monkeypatch.setattr(rw, "repeated_runs", lambda texts: np.full((rw.DEPTH, 1 << (rw.MARK_BITS - 3)), 255, np.uint8))
    assert result(rw.remove_repeated_windows(documents(texts))) == brute_force(texts)


def test_sketches_merge_in_any_pieces():
    runs = np.random.default_rng(2).integers(0, 1 << 60, 3_000).astype(np.uint64)
    repeated = np.concatenate([runs, runs[:50], runs[:20]])

    def merged(pieces):
        rows = pa.Table.from_batches([b for p in pieces for b in rw._sketches(p)]).sort_by("slice")
        return {r["slice"]: r["bits"] for b in rw._merge(rows.to_batches(max_chunksize=7)) for r in b.to_pylist()}

    one, many = merged([repeated]), merged(np.array_split(repeated, 9))
    assert one == many
    marks = np.zeros((rw.DEPTH << rw.SLICE_BITS, 1 << (rw.MARK_BITS - rw.SLICE_BITS - 3)), np.uint8)
    for place, bits in one.items():
        marks[place] = np.frombuffer(rw.zlib.decompress(bits), np.uint8)
    found = rw.estimated_repeated(runs, marks.reshape(rw.DEPTH, -1))
    assert found[:50].all() and found[50:].mean() < 0.01


def test_repeated_and_null_ids_clashing_columns_and_an_empty_table(documents):
    text = " ".join(f"w{i}" for i in range(25))
    docs = documents([(7, text), (7, text), (None, text), (7, text + " z"), (3, None)]).selectExpr("*", "1 AS key", "2 AS copy", "3 AS firsts")
    got = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in rw.remove_repeated_windows(docs).collect())
    assert got == [("3", 0, 0, ""), ("7", 25, 25, ""), ("7", 25, 25, ""), ("7", 26, 25, "z"), ("None", 25, 0, text)]
    assert rw.remove_repeated_windows(docs.limit(0)).count() == 0


def test_a_text_beyond_one_slice(documents):
    long = " ".join(f"w{i}" for i in range(400_000))
    rows = [(1, "w5 " + " ".join(f"w{i}" for i in range(1_000, 1_030))), (2, long)]
    got = result(rw.remove_repeated_windows(documents(rows)))
    assert got[1][1] == 0 and got[2][:2] == (400_000, 30)
