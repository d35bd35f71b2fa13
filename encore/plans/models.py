"""Model jobs: training, comparison on splits, final evaluation, saving and recommending."""

from __future__ import annotations

import os
import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import with_ids
from encore.operators import ratings as rating_ops
from encore.operators.model import NUM_BLOCKS, CANDIDATE_SETTINGS, FactorModel, finite_ratings, train_factor_model
from encore.operators.recommend import TOP_K, recommend_unheard
from encore.operators.scoring import mean_squared_error, score_pairs
from encore.operators.snapshots import SnapshotStore
from encore.operators.split import SPLITS
from encore.plans.feedback import merged_by_listener
from encore.plans.ingest import stored_plays
from encore.plans.splits import split_ratings_df
from encore.session import at_once, new_work_dir
from encore.sources import ratings as rating_src
from encore.sources.tables import read_table, written


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.rating_triples(rating_ops.compute_ratings(stored_plays(spark, data_dir)))


def als_train(spark: SparkSession, data_dir: str, num_blocks: int = NUM_BLOCKS) -> DataFrame:
    """The production model (rank 10, 10 iterations, λ 0.01) trained on all ratings and saved.

    Returns the saved model's factors, read back from where it was written.
    """
    model = train_factor_model(_triples(spark, data_dir), num_blocks=num_blocks)
    path = os.path.join(new_work_dir(spark, "als_train"), "model")
    model.save(path)
    return FactorModel.load(spark, path).factors()


def als_recommend(spark: SparkSession, data_dir: str, k: int = TOP_K, num_blocks: int = NUM_BLOCKS) -> DataFrame:
    """The production model trained on all ratings and saved, then up to k unplayed artists for every trained listener.

    The stored plays are trimmed and hashed once and kept for the ratings, listeners,
    history and dictionary; the recommendations are written once as a report.
    """
    plays = with_ids(stored_plays(spark, data_dir)).persist()
    triples = written(rating_ops.rating_triples(rating_ops.scale_ratings(plays)), "ratings")  # training reads them more than once
    model = train_factor_model(triples, num_blocks=num_blocks)
    work = new_work_dir(spark, "als_recommend")
    model.save(os.path.join(work, "model"))
    users = plays.select("user_name", "user_id").distinct()
    recs = recommend_unheard(users, model.user_factors, model.item_factors, rating_ops.play_history(plays),
                             rating_ops.artist_dictionary(plays), k)
    recs.select("user_name", "rank", "artist_id", "artist_name", "score").write.parquet(os.path.join(work, "report"))
    plays.unpersist()
    return spark.read.parquet(os.path.join(work, "report"))


def _split_triples(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rated rows of each split, parsed and rated once."""
    ratings = split_ratings_df(spark, data_dir).where(F.col("rating").isNotNull())
    stored = written(ratings.select("split", "user_id", "artist_id", "rating"), "split_ratings")
    return {split: stored.where(F.col("split") == split).drop("split") for split in SPLITS}


def _evaluate(model: FactorModel, rows: DataFrame) -> tuple[int, float | None]:
    r = mean_squared_error(score_pairs(rows, model.user_factors, model.item_factors)).first()
    return int(r.n), (None if r.mse is None else float(r.mse))


_COMPARE_SCHEMA = T.StructType([
    T.StructField("model_index", T.IntegerType()), T.StructField("rank", T.IntegerType()),
    T.StructField("max_iter", T.IntegerType()), T.StructField("reg_param", T.DoubleType()),
    T.StructField("n_scored", T.LongType()), T.StructField("val_mse", T.DoubleType()),
])


def _comparison(parts: dict[str, DataFrame]) -> tuple[list[FactorModel], list[tuple]]:
    """A model for each setting and its validation error; the settings are trained side by side."""
    def compared(rank: int, iters: int, reg: float) -> tuple[FactorModel, tuple]:
        model = train_factor_model(parts["train"], rank, iters, reg)
        return model, (rank, iters, float(reg), *_evaluate(model, parts["validation"]))

    found = at_once(parts["train"].sparkSession, [partial(compared, *setting) for setting in CANDIDATE_SETTINGS])
    return [model for model, _ in found], [(i, *row) for i, (_, row) in enumerate(found)]


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three settings trained on the train split and compared by validation mean squared error."""
    _, rows = _comparison(_split_triples(spark, data_dir))
    return spark.createDataFrame(rows, _COMPARE_SCHEMA)


def choose_model(rows: list[tuple], choice: int | None = None) -> int:
    """The index to keep: `choice` if given, else the lowest validation error (ties: lowest index)."""
    if choice is not None:
        return choice
    scored = [(r[5], r[0]) for r in rows if r[5] is not None]
    return min(scored)[1] if scored else 0


def als_block_scaling(spark: SparkSession, data_dir: str, blocks: tuple[int, ...] = (1, 2, 4, 8, 16)) -> DataFrame:
    """Fit time and validation error of the production setting for several numbers of listener and artist blocks."""
    parts = _split_triples(spark, data_dir)
    n_ratings, rows = parts["train"].count(), []
    for n in blocks:
        begun = time.perf_counter()
        model = train_factor_model(parts["train"], num_blocks=n)
        seconds = time.perf_counter() - begun
        rows.append((n, n_ratings, seconds, *_evaluate(model, parts["validation"])))
    return spark.createDataFrame(rows, "num_blocks int, n_ratings bigint, fit_seconds double, n_scored bigint, val_mse double")


def evaluate_final(spark: SparkSession, data_dir: str, choice: int | None = None) -> DataFrame:
    """The chosen model's test mean squared error, without refitting it."""
    parts = _split_triples(spark, data_dir)
    models, rows = _comparison(parts)
    index = choose_model(rows, choice)
    n, err = _evaluate(models[index], parts["test"])
    schema = "model_index int, n_scored bigint, test_mse double"
    return spark.createDataFrame([(index, n, err)], schema)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved factors written as one model (twice, replacing), then loaded back unchanged."""
    users, items = read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "artist_factors")
    rank = items.select(F.max(F.size("features"))).first()[0] or 0
    model = FactorModel(users, items, int(rank))
    path = os.path.join(new_work_dir(spark, "model_roundtrip"), "model")
    model.save(path)
    model.save(path)
    return FactorModel.load(spark, path).factors()


def train_from_rating_lines(spark: SparkSession, data_dir: str, num_blocks: int = NUM_BLOCKS) -> DataFrame:
    """The production model trained directly on stored rating lines; malformed lines are reported, not trained on."""
    lines = read_table(spark, data_dir, "rating_lines")
    work = new_work_dir(spark, "train_from_rating_lines")
    rating_src.rating_line_rejects(lines).write.parquet(os.path.join(work, "rejects"))
    triples = finite_ratings(rating_src.ingest_rating_triples(lines, mode="drop"))
    model = train_factor_model(triples.select("user_id", "artist_id", "rating"), num_blocks=num_blocks)
    model.save(os.path.join(work, "model"))
    return FactorModel.load(spark, os.path.join(work, "model")).factors()


def retrain_after_merge(spark: SparkSession, data_dir: str, epoch: int | None = None, num_blocks: int = NUM_BLOCKS) -> DataFrame:
    """One epoch's feedback merged, ratings recomputed, the model retrained and the dictionary rebuilt.

    Plays, model and dictionary are published together as one snapshot version. The plays are merged and written once, in
    buckets by listener, so that rating them shuffles nothing; the model and the dictionary are made from what was written.
    """
    def retrained(stored: dict[str, DataFrame]) -> FactorModel:
        return train_factor_model(rating_ops.rating_triples(rating_ops.scale_ratings(stored["plays"])), num_blocks=num_blocks)

    store, n_buckets = SnapshotStore(new_work_dir(spark, "retrain_after_merge")), int(spark.conf.get("spark.sql.shuffle.partitions"))
    version = store.publish(
        {"plays": merged_by_listener(spark, data_dir, epoch, n_buckets), "dictionary": lambda stored: rating_ops.artist_dictionary(stored["plays"])},
        models={"model": retrained}, bucket_by={"plays": ["user_name"]}, n_buckets=n_buckets)
    return FactorModel.load(spark, store.model_path(version)).factors()
