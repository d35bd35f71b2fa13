"""Top-k scoring: the broadcast and blocked paths against a brute-force ranking."""

import numpy as np
from pyspark.sql import functions as F

from encore.operators import topk
from encore.operators.topk import Items, prepare_catalog, scored_share, top_k_block, top_k_items


def brute_force(users, items, k):
    out = []
    for uid, u in users:
        scored = []
        for iid, a in items:
            s = 0.0
            for x, y in zip(u, a):
                s += float(np.float32(x)) * float(np.float32(y))
            scored.append((-s, iid))
        scored.sort()
        out += [(uid, r + 1, iid, -ns) for r, (ns, iid) in enumerate(scored[:k])]
    return sorted(out)


def make(spark, seed=3, n_users=40, n_items=57, rank=4):
    rng = np.random.default_rng(seed)
    users = [(int(i), [float(v) for v in rng.normal(size=rank).astype(np.float32)]) for i in range(n_users)]
    items = [(int(1000 - i), [float(v) for v in rng.normal(size=rank).astype(np.float32)]) for i in range(n_items)]
    # Two items with equal vectors tie on every score; the smaller id must win.
    items.append((5, items[0][1]))
    u = spark.createDataFrame(users, "user_id int, features array<float>")
    a = spark.createDataFrame(items, "id int, features array<float>")
    return users, items, u, a


def rows(df):
    return sorted((r.user_id, r.rank, r.artist_id, r.score) for r in df.collect())


def test_broadcast_path_matches_brute_force(spark):
    users, items, u, a = make(spark)
    assert rows(top_k_items(u, a, 7)) == brute_force(users, items, 7)


def test_a_catalog_of_many_blocks_matches_brute_force(spark):
    users, items, u, a = make(spark)
    assert len(prepare_catalog(a, 1_500).longest) == 3
    assert rows(top_k_items(u, a, 7, max_broadcast_bytes=1_500)) == brute_force(users, items, 7)
    assert rows(top_k_items(u, a, 7, max_broadcast_bytes=200)) == brute_force(users, items, 7)  # blocks of fewer than 7


def test_catalog_smaller_than_k(spark):
    users, items, u, a = make(spark, n_items=3)
    got = rows(top_k_items(u, a, 10))
    assert got == brute_force(users, items, 10) and len(got) == len(users) * 4


def long_tailed(rng, n, rank=5):
    return rng.normal(size=(n, rank)) * np.exp(rng.normal(size=(n, 1)))


def test_the_bound_leaves_out_pairs_but_changes_no_list():
    rng = np.random.default_rng(0)
    u, a = long_tailed(rng, 700), long_tailed(rng, 9_000)
    u[3], a[5], a[6] = 0, 0, a[7]
    ids = rng.permutation(9_000)
    full = np.zeros((700, 9_000))
    for j in range(5):
        full += np.multiply.outer(u[:, j], a[:, j])
    expect = np.stack([np.lexsort((ids, -row))[:10] for row in full])
    s, i, open_, n_scored = top_k_block(u, Items.sort(ids, a), 10)
    assert (i == ids[expect]).all() and not open_.any()
    assert np.array_equal(s, np.take_along_axis(full, expect, axis=1))
    assert n_scored < 0.5 * full.size


def test_share_of_pairs_scored(spark):
    rng = np.random.default_rng(1)
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(long_tailed(rng, n))], "id int, features array<double>")
              for n in (50, 4_000)]
    assert 0 < scored_share(*tables) < 0.6
    assert scored_share(tables[0].limit(0), tables[1]) == 0


def test_scores_equal_left_to_right_dot_product(spark):
    users, items, u, a = make(spark, n_users=5, n_items=9)
    top = top_k_items(u, a, 3)
    joined = (top.join(u.withColumnRenamed("features", "uf"), "user_id")
              .join(a.select(F.col("id").alias("artist_id"), F.col("features").alias("af")), "artist_id"))
    from encore.functions import dot
    assert joined.where(F.col("score") != dot("uf", "af")).count() == 0


def test_equal_listener_rows_keep_a_list_each_on_both_paths(spark):
    _, _, u, a = make(spark, n_users=3)
    twice = u.unionAll(u.where("user_id = 1"))
    small, large = rows(top_k_items(twice, a, 5)), rows(top_k_items(twice, a, 5, max_broadcast_bytes=900))
    assert len(small) == 20 and small == large


def test_only_pairs_that_may_enter_a_list_are_scored_exactly(monkeypatch):
    rng, exact = np.random.default_rng(5), []
    users, vectors = rng.normal(size=(300, 8)), rng.normal(size=(20_000, 8))
    vectors[10_000:10_050] = vectors[:50] * (1 + 1e-12)  # differ less than single precision can tell
    scores = topk._scores
    monkeypatch.setattr(topk, "_scores", lambda u, a: exact.append(len(u) * len(a)) or scores(u, a))
    found, ids, _, n_met = top_k_block(users, Items.sort(np.arange(20_000), vectors), 10)
    monkeypatch.undo()
    every = scores(users, vectors)
    best = np.argsort(-every, axis=1, kind="stable")[:, :10]
    assert np.array_equal(ids, best) and np.array_equal(found, np.take_along_axis(every, best, axis=1))
    assert sum(exact) < n_met / 4


def test_vectors_take_half_the_memory_if_single_precision_holds_them():
    vectors = np.random.default_rng(6).normal(size=(50, 4))
    assert Items.sort(np.arange(50), vectors.astype(np.float32).astype(np.float64)).vectors.dtype == np.float32
    assert Items.sort(np.arange(50), vectors).vectors.dtype == np.float64


def test_artists_in_other_directions_are_left_out_even_if_all_are_equally_long():
    rng = np.random.default_rng(7)
    users, vectors = rng.normal(size=(3_000, 4)), rng.normal(size=(20_000, 4))
    vectors /= np.sqrt((vectors * vectors).sum(1, keepdims=True))
    users[5], users[6] = 0, np.nan
    found, ids, _, n_met = top_k_block(users, Items.sort(np.arange(20_000), vectors), 10)
    checked = np.r_[0:6, 7:200]
    every = topk._scores(users[checked], vectors)
    best = np.argsort(-every, axis=1, kind="stable")[:, :10]
    assert np.array_equal(ids[checked], best) and np.array_equal(found[checked], np.take_along_axis(every, best, axis=1))
    assert n_met < 0.3 * len(users) * len(vectors)
