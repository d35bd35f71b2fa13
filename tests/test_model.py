"""Explicit ALS: the normal equations of the trained listeners, seeds, and the saved model format."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.model import FactorModel, train_als, train_factor_model
from encore.operators.scoring import score_pairs


def planted(spark, n_users=60, n_items=40, rank=3, seed=1):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(n_users, rank)), rng.normal(size=(n_items, rank))
    rows = [(int(i) - 30, int(j) * 7 - 100, float(u[i] @ v[j])) for i in range(n_users) for j in range(n_items)
            if rng.random() < 0.5]
    rows += rows[:20]  # repeated rating rows are separate observations
    return spark.createDataFrame(rows, "user_id int, artist_id int, rating double")


def test_user_factors_solve_normal_equations(spark):
    triples = planted(spark)
    model = train_factor_model(triples, rank=3, max_iter=10, reg_param=0.01)
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.item_factors.collect()}
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.user_factors.collect()}
    data = triples.toPandas()
    for uid, g in data.groupby("user_id"):
        y = np.stack([items[a] for a in g.artist_id])
        r = g.rating.to_numpy(np.float32).astype(np.float64)
        lhs = (y.T @ y + 0.01 * len(g) * np.eye(3)) @ users[uid]
        assert np.linalg.norm(lhs - y.T @ r) <= 1e-3 * max(np.linalg.norm(y.T @ r), 1.0)


def test_learns_a_planted_low_rank_matrix(spark):
    triples = planted(spark)
    model = train_factor_model(triples, rank=3, max_iter=15, reg_param=0.01)
    scored = score_pairs(triples, model.user_factors, model.item_factors)
    mse = scored.select(F.avg((F.col("rating") - F.col("prediction")) ** 2)).first()[0]
    var = triples.select(F.variance("rating")).first()[0]
    assert mse < 0.1 * var


def test_same_seed_same_factors(spark):
    triples = planted(spark)
    a = sorted((r.id, tuple(r.features)) for r in train_als(triples, rank=3, seed=5).userFactors.collect())
    b = sorted((r.id, tuple(r.features)) for r in train_als(triples.repartition(3), rank=3, seed=5).userFactors.collect())
    assert a == b


def test_save_replaces_and_load_is_exact(spark, tmp_dir):
    users = spark.createDataFrame([(1, [0.1, 0.2]), (-5, [1e-30, 3.4e38])], "id int, features array<float>")
    items = spark.createDataFrame([(7, [0.5, -0.25])], "id int, features array<float>")
    path = os.path.join(tmp_dir, "model")
    FactorModel(users.limit(1), items, 2).save(path)
    FactorModel(users, items, 2).save(path)
    loaded = FactorModel.load(spark, path)
    assert loaded.rank == 2
    assert sorted(map(tuple, loaded.factors().collect())) == sorted(map(tuple, FactorModel(users, items, 2).factors().collect()))


@pytest.mark.parametrize("choice", [None, 0])
def test_choose_model(choice):
    from encore.plans.models import choose_model

    rows = [(0, 10, 10, 0.01, 5, 3.0), (1, 10, 10, 0.1, 5, 2.0), (2, 5, 10, 0.1, 5, 2.0)]
    assert choose_model(rows, choice) == (1 if choice is None else 0)
    assert choose_model([(0, 10, 10, 0.01, 0, None)]) == 0
