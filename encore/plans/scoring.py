"""Jobs that score with a saved factor model: pair predictions, error, coverage and recommendations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import java_hash, with_ids
from encore.operators import ratings as rating_ops
from encore.operators.recommend import TOP_K, recommend_unheard
from encore.operators.scoring import coverage, mean_squared_error, score_pairs
from encore.operators.store import CellStore
from encore.operators.topk import top_k_items
from encore.plans import sql_fragments as q
from encore.plans.ingest import stored_plays
from encore.session import new_work_dir
from encore.sources.requests import requesters
from encore.sources.tables import read_table

_CLEAN = q.clean_plays()
_RATINGS = q.ratings(_CLEAN)
_DOT = q.dot("u.features", "a.features")


def _factors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_factors"), read_table(spark, data_dir, "artist_factors")


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.rating_triples(rating_ops.compute_ratings(stored_plays(spark, data_dir)))


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated (listener, artist) pair scored with the saved factors; unknown pairs dropped."""
    users, items = _factors(spark, data_dir)
    return score_pairs(_rated(spark, data_dir), users, items).select("user_id", "artist_id", "rating", "prediction")


PREDICT_PAIRS_SQL = (
    f"SELECT r.user_id, r.artist_id, r.rating, {_DOT} AS prediction FROM ({_RATINGS}) r "
    "JOIN user_factors u ON u.id = r.user_id JOIN artist_factors a ON a.id = r.artist_id WHERE r.rating IS NOT NULL")


def mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the saved factors over every rated pair they can score."""
    users, items = _factors(spark, data_dir)
    return mean_squared_error(score_pairs(_rated(spark, data_dir), users, items))


MSE_SQL = f"SELECT avg(pow(rating - prediction, 2)) AS mse, count(*)::BIGINT AS n FROM ({PREDICT_PAIRS_SQL})"


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener and artist ids known to the data but not the model, and the reverse."""
    users, items = _factors(spark, data_dir)
    plays = with_ids(stored_plays(spark, data_dir))
    u = coverage(plays.select(F.col("user_id").alias("id")), users).select(F.lit("user").alias("kind"), "*")
    a = coverage(plays.select(F.col("artist_id").alias("id")), items).select(F.lit("artist").alias("kind"), "*")
    return u.unionByName(a)


def _coverage_sql(kind: str, col: str, table: str) -> str:
    d = f"(SELECT DISTINCT {q.jhash(col)} AS id FROM ({_CLEAN}))"
    m = f"(SELECT DISTINCT id FROM {table})"
    return (f"SELECT '{kind}' AS kind, count(d.id) FILTER (WHERE m.id IS NOT NULL)::BIGINT AS n_both, "
            f"count(d.id) FILTER (WHERE m.id IS NULL)::BIGINT AS n_data_only, "
            f"count(m.id) FILTER (WHERE d.id IS NULL)::BIGINT AS n_model_only FROM {d} d FULL OUTER JOIN {m} m "
            f"ON d.id = m.id")


MODEL_COVERAGE_SQL = (f"{_coverage_sql('user', 'user_name', 'user_factors')} UNION ALL "
                      f"{_coverage_sql('artist', 'artist_name', 'artist_factors')}")


def top_k(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every listener row of the saved model, the k artists with the highest score."""
    users, items = _factors(spark, data_dir)
    return top_k_items(users.select(F.col("id").alias("user_id"), "features"), items, k)


TOP_K_SQL = (
    f"SELECT user_id, rank::INTEGER AS rank, artist_id, score FROM (SELECT u.id AS user_id, a.id AS artist_id, {_DOT} "
    "AS score, row_number() OVER (PARTITION BY u.id, u.features ORDER BY score DESC, a.id) AS rank "
    "FROM user_factors u CROSS JOIN artist_factors a) WHERE rank <= 10")


def _recommend(spark: SparkSession, data_dir: str, users: DataFrame | None, k: int, name: str) -> DataFrame:
    """Recommend `users` (all listeners with plays when None), write the report and its cells, return the report.

    The stored plays are trimmed and hashed once and kept for the listeners, their history
    and the artist dictionary.
    """
    plays = with_ids(stored_plays(spark, data_dir)).persist()
    if users is None:
        users = plays.select("user_name", "user_id").distinct()
    else:
        users = users.withColumn("user_id", java_hash("user_name"))
    user_factors, items = _factors(spark, data_dir)
    recs = recommend_unheard(users, user_factors, items, rating_ops.play_history(plays),
                             rating_ops.artist_dictionary(plays), k)
    report = store_recommendations(spark, recs.select("user_name", "rank", "artist_id", "artist_name", "score"), name)
    plays.unpersist()
    return report


def store_recommendations(spark: SparkSession, recs: DataFrame, name: str) -> DataFrame:
    """Write the recommendation report once, store its rows as score cells, and return the report.

    The report is written to the work folder first, so the cells and the returned rows
    come from one computation of the recommendations.
    """
    work = new_work_dir(spark, name)
    recs.write.parquet(os.path.join(work, "recommendations"))
    report = spark.read.parquet(os.path.join(work, "recommendations"))
    store_cells(report, CellStore(os.path.join(work, "cells")))
    return report


def store_cells(recs: DataFrame, store: CellStore) -> CellStore:
    """Write recommendation rows as (listener, artist) score cells of one commit."""
    cells = recs.select("user_name", "artist_name", "score", F.lit(0).alias("epoch"),
                        F.lit(0).cast("bigint").alias("batch_id"), F.col("rank").cast("bigint").alias("seq"),
                        F.lit(0).alias("commit"))
    store.write(cells)
    return store


def recommend_unheard_for_requesters(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Up to k unplayed artists, named and ranked, for each listener in the request stream; stored as cells."""
    return _recommend(spark, data_dir, requesters(read_table(spark, data_dir, "request_events")), k,
                      "recommend_unheard")


def recommend_all_unheard(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Up to k unplayed artists for every listener with plays and factors, in one batch; stored as cells."""
    return _recommend(spark, data_dir, None, k, "recommend_all_unheard")


def recommend_sql(users_sql: str) -> str:
    hist = f"(SELECT DISTINCT {q.jhash('user_name')} AS user_id, {q.jhash('artist_name')} AS artist_id FROM ({_CLEAN}))"
    dic = (f"(SELECT {q.jhash('artist_name')} AS artist_id, max(artist_name) AS artist_name FROM "
           f"(SELECT DISTINCT artist_name FROM ({_CLEAN})) GROUP BY 1)")
    ids = f"(SELECT DISTINCT {q.jhash('user_name')} AS user_id FROM ({users_sql}))"
    one_each = "(SELECT id, min(features) AS features FROM user_factors GROUP BY id)"
    top = (f"(SELECT * FROM (SELECT i.user_id, a.id AS artist_id, {_DOT} AS score, row_number() OVER "
           f"(PARTITION BY i.user_id ORDER BY {_DOT} DESC, a.id) AS r0 FROM {ids} i JOIN {one_each} u "
           "ON u.id = i.user_id CROSS JOIN artist_factors a) WHERE r0 <= 10)")
    kept = (f"(SELECT t.*, row_number() OVER (PARTITION BY t.user_id ORDER BY t.r0) AS rank FROM {top} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM {hist} h WHERE h.user_id = t.user_id AND h.artist_id = t.artist_id))")
    return (f"SELECT n.user_name, k.rank::INTEGER AS rank, k.artist_id, d.artist_name, k.score FROM "
            f"(SELECT DISTINCT user_name, {q.jhash('user_name')} AS user_id FROM ({users_sql})) n JOIN {kept} k "
            f"ON k.user_id = n.user_id LEFT JOIN {dic} d ON d.artist_id = k.artist_id")


RECOMMEND_UNHEARD_SQL = recommend_sql(f"SELECT user_name FROM ({q.requests()}) WHERE valid")
RECOMMEND_ALL_UNHEARD_SQL = recommend_sql(f"SELECT user_name FROM ({_CLEAN})")
