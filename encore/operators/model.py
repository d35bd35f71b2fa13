"""Explicit alternating-least-squares models and a portable factor-model format.

Training uses `pyspark.ml.recommendation.ALS` with explicit feedback: the regularisation
is scaled by each listener's or artist's number of ratings, so a trained listener's
vector x solves (YᵀY + λ·n·I) x = Yᵀr over its n ratings. Repeated rating rows are
separate observations. The production setting is rank 10, 10 iterations, λ = 0.01; a
fixed seed makes the factors reproducible.

A `FactorModel` is the two factor tables `id int, features array<float>` plus the rank.
Trained models and factors saved by other tools share it, so scoring, top-k and saving
never depend on how the factors were made.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.commits import CommitLog, new_attempt
from encore.session import checkpoint_root

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.01
SEED = 0

# The settings compared on the validation split: (rank, iterations, regularisation).
CANDIDATE_SETTINGS = [(10, 10, 0.01), (10, 10, 0.1), (5, 10, 0.1)]


@dataclass
class FactorModel:
    """Listener and artist factor tables of one model."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int

    @classmethod
    def from_als(cls, model: ALSModel) -> "FactorModel":
        return cls(model.userFactors, model.itemFactors, model.rank)

    def factors(self) -> DataFrame:
        """Both tables as one: `kind` ('user' or 'artist'), `id`, `features`."""
        return (self.user_factors.select(F.lit("user").alias("kind"), "id", "features")
                .unionByName(self.item_factors.select(F.lit("artist").alias("kind"), "id", "features")))

    def save(self, path: str) -> None:
        """Save the model at `path`; a later save there replaces it for readers.

        Each save is a new attempt folder under `path`, made visible by a commit record,
        so replacing a model never deletes the earlier files.
        """
        spark = self.user_factors.sparkSession
        attempt = new_attempt()
        self.factors().write.mode("errorifexists").partitionBy("kind").parquet(
            os.path.join(path, f"attempt={attempt}", "factors"))
        spark.range(1).select(F.lit(self.rank).alias("rank")).write.mode("errorifexists").parquet(
            os.path.join(path, f"attempt={attempt}", "metadata"))
        CommitLog(os.path.join(path, "_commits")).commit(spark, 0, attempt)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """The model last saved at `path`."""
        records = CommitLog(os.path.join(path, "_commits")).records(spark)
        if records is None:
            raise FileNotFoundError(f"no model saved at {path}")
        base = os.path.join(path, f"attempt={records.first().attempt}")
        rank = int(spark.read.parquet(os.path.join(base, "metadata")).first()["rank"])
        factors = spark.read.parquet(os.path.join(base, "factors"))
        user = factors.where(F.col("kind") == "user").select("id", "features")
        artist = factors.where(F.col("kind") == "artist").select("id", "features")
        return cls(user, artist, rank)


NUM_BLOCKS = 10


def train_als(triples: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
              seed: int = SEED, num_blocks: int = NUM_BLOCKS) -> ALSModel:
    """Fit explicit ALS on `user_id, artist_id, rating` rows (null or non-finite ratings must be removed).

    Listeners and artists are each dealt over `num_blocks` blocks. The blocks decide the starting factors, so
    the number is fixed and never taken from the data or the cluster: one seed gives one model everywhere.
    Raise it for large catalogs, so that a block's factors and ratings fit in a task.
    """
    checkpoint_root(triples.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, implicitPrefs=False, nonnegative=False,
              userCol="user_id", itemCol="artist_id", ratingCol="rating", coldStartStrategy="drop", seed=seed)
    return als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks).fit(triples)


def train_factor_model(triples: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER,
                       reg_param: float = REG_PARAM, seed: int = SEED, num_blocks: int = NUM_BLOCKS) -> FactorModel:
    return FactorModel.from_als(train_als(triples, rank, max_iter, reg_param, seed, num_blocks))


def finite_ratings(triples: DataFrame) -> DataFrame:
    """Rows with a usable rating: not null, not NaN and not infinite."""
    r = F.col("rating")
    return triples.where(r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf"))))


def load_or_train(spark: SparkSession, path: str, triples: DataFrame | None = None, retrain: bool = False,
                  **settings) -> FactorModel:
    """Load the model saved at `path`, or train one on `triples` and save it there.

    Training happens when no model is saved yet or `retrain` is set; the saved model is
    replaced. `settings` go to `train_factor_model` (rank, max_iter, reg_param, seed).
    """
    if not retrain:
        try:
            return FactorModel.load(spark, path)
        except FileNotFoundError:
            pass
    if triples is None:
        raise ValueError(f"no model at {path} and no ratings to train one")
    model = train_factor_model(triples, **settings)
    model.save(path)
    return FactorModel.load(spark, path)
