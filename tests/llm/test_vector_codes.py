import random

import numpy as np
import pytest

from encore.llm import vector_codes as vc

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, parts, entries=16, rounds=6):
    """Lloyd's rounds with plain integers, all distances computed."""
    kept = sorted((i, [int(np.floor(np.float32(x) * 4096.0)) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(book, v[p])[1], []).append(v[p])
            for j, members in groups.items():
                book[j] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(books[p], v[p]) for p in range(parts)] for v in cut]
    total = {}
    for (_, _, label), best in zip(kept, found):
        total[label] = total.get(label, 0) + sum(d for d, _ in best)
    return sorted((i, "".join(f"{j:02x}" for _, j in best), sum(d for d, _ in best), total[label])
                  for (i, _, label), best in zip(kept, found)), books


@pytest.fixture()
def rows():
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(9)]
    near = [[c + rng.gauss(0, 0.05) for c in rng.choice(centres)] for _ in range(700)]
    odd = [None, [None] + [0.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.0] * 12, [0.0] * 12, [-0.0001] * 12]
    vectors = near + odd + near[:40]
    return [(i, v, rng.choice([None, 1, 2, 3])) for i, v in zip(rng.sample(range(5_000), len(vectors)), vectors)]


def test_codes_and_codebooks_equal_plain_loops(spark, rows, monkeypatch):
    for block in (1 << 19, 600):
        monkeypatch.setattr(vc, "BLOCK_VALUES", block)
        table, books = vc.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4)
        want, want_books = brute_force(rows, 4)
        assert books.tolist() == want_books
        assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in table.collect()) == want


def test_trees_assign_whole_nodes_and_ties_to_the_first_entry():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.integers(0, 9, (500, 3)), rng.integers(1_000, 1_009, (500, 3))])
    entries = np.array([[4, 4, 4], [1_004, 1_004, 1_004], [4, 4, 4], [4, 4, 6]])
    order, tree = vc.PointTree.build(points)
    codes = np.full(1_000, -1)
    counts, sums = vc.assign(tree, vc.EntryTree(entries), codes)
    distance = ((points[order][:, None] - entries[None]) ** 2).sum(2)
    assert codes.tolist() == distance.argmin(1).tolist()
    assert counts.tolist() == np.bincount(codes, minlength=4).tolist() and counts[2] == 0
    assert sums[1].tolist() == points[500:].sum(0).tolist()


def test_few_vectors_null_and_repeated_ids_other_lengths_and_columns(spark):
    vectors = [(1, [0.5, 0.5], None), (1, [0.5, 0.5], None), (None, [0.25, -1.0], 4), (7, [0.5], 4), (8, [], 4)]
    table = spark.createDataFrame(vectors, SCHEMA).selectExpr("*", "1 AS code", "2 AS error", "3 AS size")
    codes, books = vc.compress(table, parts=2)
    assert books.shape == (2, 3, 1)
    assert sorted((str(r.vec_id), r.code, r.error) for r in codes.collect()) == [("1", "0000", 0), ("1", "0000", 0), ("None", "0202", 0)]
    assert vc.compress(table.limit(0))[0].count() == 0


def test_vectors_that_cannot_be_cut_or_measured_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vc.compress(spark.createDataFrame([(1, [0.5, 0.5, 0.5], None)], SCHEMA), parts=2)
    with pytest.raises(Exception, match="exact distances"):
        vc.compress(spark.createDataFrame([(1, [0.5, 1e30], None)], SCHEMA), parts=2)
