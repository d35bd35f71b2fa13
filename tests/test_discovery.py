"""Listings beyond the batch report and merges for good, on small tables made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.snapshots import SnapshotStore
from encore.operators.recommend import recommend_unheard
from encore.plans import discovery, rebuild
from encore.sources.plays import load_play_files
from fixtures import java_hash, write_tables

PLAYS = "user_name string, artist_mbid string, artist_name string, plays bigint"
FACTORS = "id int, features array<float>"
LOG = "log_id bigint, epoch int, batch_id bigint, line string"
ARTISTS = [f"artist {i}" for i in range(14)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    items = [(java_hash(a), [float(x) for x in np.float32(rng.normal(size=3))]) for a in ARTISTS]
    items[1] = (items[1][0], [2 * x for x in items[0][1]])
    items[2] = (items[2][0], [0.0, 0.0, 0.0])
    plays = [("known", None, ARTISTS[0], 4), ("known", None, ARTISTS[3], 2), (" new ", None, ARTISTS[4], 8), ("new", None, ARTISTS[5], 2),
             ("new", None, ARTISTS[5], 2), ("new", None, "not in the model", 3), ("silent", None, ARTISTS[1], 0)]
    log = [(i, i % 3, i, f"known:##:1:##:{ARTISTS[i % 4]}:##:2:##:1") for i in range(9)]
    requests = [(i, None, None, f"known::d::1::{ARTISTS[i]}") for i in range(8)] + [(99, None, None, "new::d::1::x")]
    return write_tables(spark, str(tmp_path_factory.mktemp("listings")), {
        "play_counts": (plays, PLAYS), "artist_factors": (items, FACTORS), "request_log": (log, LOG),
        "user_factors": ([(java_hash("known"), [1.0, 0.5, -0.25])], FACTORS),
        "request_events": (requests, "request_id bigint, received_at timestamp, sent_at timestamp, line string")})


def vectors(spark, folder):
    return {r.id: np.array(r.features) for r in spark.read.parquet(os.path.join(folder, "artist_factors.parquet")).collect()}


def best(items, x, played, k=10):
    ranked = sorted(items, key=lambda i: (-float(items[i] @ x), i))[:k]
    return [i for i in ranked if i not in played]


def test_new_listeners_get_the_vector_that_training_would_give(spark, folder):
    items = vectors(spark, folder)
    rated = [(items[java_hash(ARTISTS[a])], r) for a, r in [(4, 10.0), (5, 2.5), (5, 2.5)]]
    y, r = np.stack([v for v, _ in rated]), np.array([r for _, r in rated])
    x = np.linalg.solve(y.T @ y + 0.01 * 3 * np.eye(3), y.T @ r)
    got = discovery.recommend_new_listeners(spark, folder).orderBy("rank").collect()
    assert {g.user_name for g in got} == {"new"}
    played = {java_hash(ARTISTS[4]), java_hash(ARTISTS[5])}
    assert [g.artist_id for g in got] == best(items, x, played)
    assert np.allclose([g.score for g in got], [items[g.artist_id] @ x for g in got])


def test_similar_artists(spark, folder):
    items = {i: v / np.linalg.norm(v) for i, v in vectors(spark, folder).items() if v.any()}
    rows = discovery.similar_artists(spark, folder).orderBy("artist_id", "rank").collect()
    assert len(rows) == 10 * 13
    for one in items:
        own = [r for r in rows if r.artist_id == one]
        assert [r.rank for r in own] == list(range(1, 11))
        want = sorted((float(v @ items[one]) for i, v in items.items() if i != one), reverse=True)[:10]
        assert np.allclose([r.similarity for r in own], want) and one not in [r.similar_id for r in own]


def test_hits_of_recommended_artists(spark, folder):
    items, played = vectors(spark, folder), {java_hash(ARTISTS[0]), java_hash(ARTISTS[3])}
    listed = best(items, np.array([1.0, 0.5, -0.25]), played)
    targets = {java_hash(a) for a in ARTISTS[:8]} - played
    for r in discovery.evaluate_recommendations(spark, folder).collect():
        hits = len(targets.intersection(listed[:r.k]))
        assert (r.n_listeners, r.n_recommended, r.n_hits) == (1, min(r.k, len(listed)), hits)
        assert r.precision == hits / min(r.k, len(listed)) and r.recall == hits / len(targets)


def test_each_epoch_is_merged_once_onto_the_last_snapshot(spark, folder, tmp_dir):
    store = SnapshotStore(os.path.join(tmp_dir, "versions"))
    first = {(r.user_name, r.artist_name): r.plays for r in rebuild.merge_epochs(spark, folder, store).collect()}
    assert first["known", ARTISTS[0]] == 4 + 3 and sum(first.values()) == 21 + 9
    assert store.committed(spark) == [0, 1, 2] and rebuild.held_epochs(spark, store) == {0, 1, 2}
    again = rebuild.merge_epochs(spark, folder, store)
    assert {(r.user_name, r.artist_name): r.plays for r in again.collect()} == first and store.committed(spark) == [0, 1, 2]
    assert store.read(0, "plays", spark).agg(F.sum("plays")).first()[0] == 21 + 3


def test_play_files_load_from_a_file_a_folder_and_prepared_output(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "raw"))
    for name, text in (("a.tsv", "u\tm\tA\t0042\r\nu\tm\tB\tx\n"), ("b c.tsv", " v \t\t A\t-1\textra")):
        with open(os.path.join(tmp_dir, "raw", name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    plays, rejects = load_play_files(spark, tmp_dir)
    assert sorted(map(tuple, plays.collect())) == [("raw/a.tsv", "u", "A", 42), ("raw/b c.tsv", "v", "A", -1)]
    assert [(r.file, r.line) for r in rejects.collect()] == [("raw/a.tsv", "u\tm\tB\tx")]
    assert load_play_files(spark, os.path.join(tmp_dir, "raw", "a.tsv"))[0].count() == 1


def test_a_listener_with_two_factor_rows_gets_one_list(spark):
    users = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "user_name string, user_id int")
    factors = spark.createDataFrame([(1, [0.0, 1.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "id int, features array<float>")
    items = spark.createDataFrame([(i, [float(i), float(-i)]) for i in range(20)], "id int, features array<float>")
    played = spark.createDataFrame([(1, 0), (2, 19)], "user_id int, artist_id int")
    names = spark.createDataFrame([], "artist_id int, artist_name string")
    lists = {}
    for r in recommend_unheard(users, factors, items, played, names, 3).orderBy("user_name", "rank").collect():
        lists.setdefault(r.user_name, []).append((r["rank"], r.artist_id))
    assert lists == {"a": [(1, 1), (2, 2)], "b": [(1, 1), (2, 2)], "c": [(1, 18), (2, 17)]}
