"""Model jobs without check SQL: checked by their laws, round trips and brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators import ratings as rating_ops
from encore.plans import ingest, models, ratings
from encore.plans.ingest import read_exported_ratings, stored_plays
from encore.session import new_work_dir
from encore.sources.text import write_lines


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def normal_equation_error(factors, triples):
    items = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.kind == "artist"}
    users = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.kind == "user"}
    worst = 0.0
    for uid, g in triples.groupby("user_id"):
        y = np.stack([items[a] for a in g.artist_id])
        r = g.rating.to_numpy(np.float32).astype(np.float64)
        a = y.T @ y + 0.01 * len(g) * np.eye(y.shape[1])
        b = y.T @ r
        worst = max(worst, np.linalg.norm(a @ users[uid] - b) / max(np.linalg.norm(b), 1e-9))
    return worst


def test_als_train_solves_normal_equations(spark, sf0001):
    factors = models.als_train(spark, sf0001).collect()
    triples = ratings.rating_triples(spark, sf0001).toPandas()
    assert {r.kind for r in factors} == {"user", "artist"}
    assert all(len(r.features) == 10 for r in factors)
    assert len({r.id for r in factors if r.kind == "user"}) == triples.user_id.nunique()
    assert normal_equation_error(factors, triples) < 1e-3


def test_train_from_rating_lines_skips_malformed_and_nan(spark, sf0001):
    factors = models.train_from_rating_lines(spark, sf0001).collect()
    from encore.sources.ratings import ingest_rating_triples
    from encore.operators.model import finite_ratings

    lines = spark.read.parquet(os.path.join(sf0001, "rating_lines.parquet"))
    triples = finite_ratings(ingest_rating_triples(lines, mode="drop")).toPandas()
    assert {r.id for r in factors if r.kind == "user"} == set(triples.user_id)
    assert normal_equation_error(factors, triples) < 1e-3


def test_als_recommend_laws(spark, sf0001):
    recs = models.als_recommend(spark, sf0001).toPandas()
    plays = rating_ops.play_history(stored_plays(spark, sf0001)).toPandas()
    played = set(zip(plays.user_id, plays.artist_id))
    from encore.functions import java_hash

    names = spark.createDataFrame([(n,) for n in recs.user_name.unique()], "user_name string")
    ids = {r.user_name: r.id for r in names.select("user_name", java_hash("user_name").alias("id")).collect()}
    assert len(recs) > 0
    for user, g in recs.groupby("user_name"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert (np.diff(g.score.to_numpy()) <= 0).all()
        assert not any((ids[user], a) in played for a in g.artist_id)


def test_model_errors_are_those_of_the_fitted_factors(spark, sf0001):
    from encore.operators.model import CANDIDATE_SETTINGS, train_factor_model
    from encore.plans.splits import split_ratings

    rated = split_ratings(spark, sf0001).where("rating is not null").toPandas()
    train = spark.createDataFrame(rated[rated.split == "train"][["user_id", "artist_id", "rating"]])
    compared = models.compare_models(spark, sf0001).orderBy("model_index").collect()
    final = models.evaluate_final(spark, sf0001, choice=1).first()
    for row, (rank, iters, reg) in zip(compared, CANDIDATE_SETTINGS, strict=True):
        assert (row.rank, row.max_iter, row.reg_param) == (rank, iters, reg)
        factors = train_factor_model(train, rank, iters, reg).factors().collect()
        vectors = {(f.kind, f.id): np.array(f.features, np.float64) for f in factors}

        def errors(split, vectors=vectors):
            return [(r.rating - vectors["user", r.user_id] @ vectors["artist", r.artist_id]) ** 2
                    for r in rated[rated.split == split].itertuples()
                    if ("user", r.user_id) in vectors and ("artist", r.artist_id) in vectors]

        found = errors("validation")
        assert row.n_scored == len(found) > 0 and row.val_mse == pytest.approx(np.mean(found), rel=0.02)
        if row.model_index == 1:
            assert final.n_scored == len(errors("test")) > 0 and final.test_mse == pytest.approx(np.mean(errors("test")), rel=0.02)


def test_training_leaves_the_callers_cache_alone(spark, sf0001):
    from encore.operators.model import train_factor_model

    triples = ratings.rating_triples(spark, sf0001).persist()
    train_factor_model(triples, max_iter=1)
    assert triples.storageLevel.useMemory
    triples.unpersist()


def test_model_roundtrip_is_exact(spark, sf0001):
    got = sorted((r.kind, r.id, tuple(r.features)) for r in models.model_roundtrip(spark, sf0001).collect())
    users = spark.read.parquet(os.path.join(sf0001, "user_factors.parquet")).select(F.lit("user"), "id", "features")
    items = spark.read.parquet(os.path.join(sf0001, "artist_factors.parquet")).select(F.lit("artist"), "id", "features")
    want = sorted((r[0], r[1], tuple(r[2])) for r in users.unionAll(items).collect())
    assert got == want


def test_retrain_after_merge_covers_merged_ids(spark, sf0001):
    factors = models.retrain_after_merge(spark, sf0001).collect()
    from encore.plans.feedback import merged_ratings

    rated = merged_ratings(spark, sf0001).where(F.col("rating").isNotNull()).toPandas()
    assert {r.id for r in factors if r.kind == "user"} == set(rated.user_id)
    assert {r.id for r in factors if r.kind == "artist"} == set(rated.artist_id)
    assert normal_equation_error(factors, rated[["user_id", "artist_id", "rating"]]) < 1e-3


def test_export_ratings_round_trip(spark, sf0001):
    out = ingest.export_ratings(spark, sf0001)
    path = os.path.join(new_work_dir(spark, "export-check"), "ratings")
    write_lines(out, path)
    back = read_exported_ratings(spark, path)
    got = sorted((r.user_name, r.user_id, r.artist_name, r.artist_id, r.rating) for r in back.collect())
    want = sorted((r.user_name, r.user_id, r.artist_name, r.artist_id, r.rating) for r in out.collect())
    assert got == want


def test_export_plays_round_trip(spark, sf0001):
    from encore.sources.plays import ingest_plays

    lines = ingest.export_plays(spark, sf0001)
    again = ingest_plays(lines.withColumn("file", F.lit("prepared/part-00000")))
    first = ingest.ingest_plays(spark, sf0001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_als_recommend_trains_on_stored_ratings(spark, sf0001, monkeypatch):
    plans, train = [], models.train_factor_model

    def watched(triples, **settings):
        plans.append(triples._jdf.queryExecution().executedPlan().toString())
        return train(triples, **settings)

    monkeypatch.setattr(models, "train_factor_model", watched)
    assert models.als_recommend(spark, sf0001).count() > 0
    assert len(plans) == 1 and "Join" not in plans[0] and "Exchange" not in plans[0]
