"""Listings beyond the batch report: one listener on demand, new listeners, similar artists, and how good lists were."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import java_hash, jtrim, with_ids
from encore.operators import ratings as rating_ops
from encore.operators.model import REG_PARAM, FactorModel
from encore.operators.recommend import TOP_K, recommend_unheard
from encore.operators.snapshots import SnapshotStore
from encore.operators.topk import top_k_items
from encore.plans import sql_fragments as q
from encore.plans.ingest import stored_plays
from encore.plans.scoring import recommend_sql
from encore.sources.requests import distinct_requests, parse_requests
from encore.sources.tables import read_table, written

_CLEAN = q.clean_plays()
_LIST_COLUMNS = ["user_name", "rank", "artist_id", "artist_name", "score"]


def recommend_for_listener(spark: SparkSession, data_dir: str, listener: str | None = None,
                           versions: SnapshotStore | None = None) -> DataFrame:
    """Up to 10 unplayed artists of one named listener, from the newest version that a refresh committed.

    Plays, model and names all come from that one version; without `versions`, or before the first refresh, from the
    given tables. The default listener is the first by name whose id has exactly one factor row.
    """
    latest = versions.latest(spark) if versions else None
    if latest is None:
        plays = with_ids(stored_plays(spark, data_dir))
        users, items = (read_table(spark, data_dir, name) for name in ("user_factors", "artist_factors"))
        names = rating_ops.artist_dictionary(plays)
    else:
        model = FactorModel.load(spark, versions.model_path(latest, spark=spark))
        users, items = model.user_factors, model.item_factors
        plays, names = (versions.read(latest, name, spark) for name in ("plays", "dictionary"))
    if listener is None:
        single = users.groupBy("id").count().where("count = 1").select(F.col("id").alias("user_id"))
        listener = plays.select("user_name", "user_id").distinct().join(single, "user_id").agg(F.min("user_name")).first()[0]
    one = spark.createDataFrame([(listener,)], "user_name string").select(jtrim("user_name").alias("user_name"))
    one = one.withColumn("user_id", java_hash("user_name"))
    played = plays.join(F.broadcast(one.select("user_id")), "user_id").select("user_id", "artist_id").distinct()
    return recommend_unheard(one, users, items, played, names).select(_LIST_COLUMNS)


def _one_listener_sql() -> str:
    least = (f"SELECT min(user_name) AS user_name FROM ({_CLEAN}) WHERE {q.jhash('user_name')} IN "
             "(SELECT id FROM user_factors GROUP BY id HAVING count(*) = 1)")
    return recommend_sql(least)


RECOMMEND_FOR_LISTENER_SQL = _one_listener_sql()


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """Factors `id, features` of listeners that the model doesn't know, from their `user_id, artist_id, rating` rows.

    A listener's vector solves the model's own condition, (YᵀY + λ·n·I) x = Yᵀr, over the n ratings of artists with
    factors. The sums are aggregated before the shuffle, so a listener of any size is one row of `r² + r` numbers when
    the small systems are solved. Listeners without such ratings, or with zeros only, get no factors.
    """
    rank = int(item_factors.agg(F.max(F.size("features"))).first()[0] or 0)
    known = item_factors.select(F.col("id").alias("artist_id"), F.col("features").cast("array<double>").alias("y"))
    y = [F.get("y", i) for i in range(rank)]
    sums = [F.sum(y[i] * y[j]) for i in range(rank) for j in range(i, rank)]
    systems = ratings.join(known, "artist_id").groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("n"), F.array(*sums).alias("products"),
        F.array(*[F.sum(v * F.col("rating")) for v in y]).alias("target"),
        F.max(F.abs("rating")).alias("largest")).where("largest > 0").drop("largest")

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(rank)
        for rows in batches:
            if len(rows):
                left = np.zeros((len(rows), rank, rank))
                left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = np.stack(rows["products"])
                left += reg_param * rows["n"].to_numpy()[:, None, None] * np.eye(rank)
                features = np.linalg.solve(left, np.stack(rows["target"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"id": rows["id"], "features": list(features)})

    return systems.mapInPandas(solve, "id int, features array<double>")


def recommend_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplayed artists for listeners who came after the model was trained, without training it again."""
    plays = written(with_ids(stored_plays(spark, data_dir)), "plays")
    users, items = (read_table(spark, data_dir, name) for name in ("user_factors", "artist_factors"))
    new = plays.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    ratings = rating_ops.rating_triples(rating_ops.scale_ratings(new))
    names = new.select("user_name", "user_id").distinct()
    recs = recommend_unheard(names, fold_in(ratings, items), items, rating_ops.play_history(new),
                             rating_ops.artist_dictionary(plays))
    return recs.select(_LIST_COLUMNS)


def similar_artists(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The k artists most like each artist of the saved model, by the cosine of their factors."""
    items = read_table(spark, data_dir, "artist_factors").select("id", F.col("features").cast("array<double>").alias("f"))
    length = F.sqrt(F.aggregate("f", F.lit(0.0), lambda total, v: total + v * v))
    unit = items.withColumn("length", length).where("length > 0").select(
        "id", F.transform("f", lambda v: v / F.col("length")).alias("features"))
    near = top_k_items(unit.withColumnRenamed("id", "artist_id"), unit, k + 1, "similar_id").where("artist_id <> similar_id")
    place = F.row_number().over(Window.partitionBy("artist_id").orderBy("rank"))
    names = written(rating_ops.artist_dictionary(stored_plays(spark, data_dir)), "names")
    other = names.select(F.col("artist_id").alias("similar_id"), F.col("artist_name").alias("similar_name"))
    return (near.withColumn("rank", place).where(F.col("rank") <= k)
            .join(names, "artist_id", "left").join(other, "similar_id", "left")
            .select("artist_id", "rank", "artist_name", "similar_id", "similar_name", F.col("score").alias("similarity")))


def evaluate_recommendations(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """How many recommended artists listeners asked for later: precision and recall of the saved model for 1 to k ranks.

    Targets are artists requested but never played before. All matching is by id.
    """
    plays = written(with_ids(stored_plays(spark, data_dir)).select("user_id", "artist_id").distinct(), "past")
    requests = parse_requests(distinct_requests(read_table(spark, data_dir, "request_events"))).where("valid")
    later = with_ids(requests.select("user_name", "artist_name")).select("user_id", "artist_id").distinct()
    users, items = (read_table(spark, data_dir, name) for name in ("user_factors", "artist_factors"))
    single = users.groupBy("id").count().where("count = 1").select(F.col("id").alias("user_id"))
    targets = written(later.join(plays, ["user_id", "artist_id"], "left_anti").join(single, "user_id"), "targets")
    listeners = targets.select(F.col("user_id").cast("string").alias("user_name"), "user_id").distinct()
    no_names = spark.createDataFrame([], "artist_id int, artist_name string")
    lists = recommend_unheard(listeners, users, items, plays, no_names, k)
    hits = lists.join(targets.withColumn("hit", F.lit(1)), ["user_id", "artist_id"], "left")
    by_rank = hits.groupBy("rank").agg(F.count("*").alias("n"), F.count("hit").alias("hits"))
    n_listeners, n_targets = targets.agg(F.count_distinct("user_id"), F.count("*")).first()
    ranks = spark.range(1, k + 1).select(F.col("id").cast("int").alias("k"))
    totals = ranks.join(by_rank, F.col("rank") <= F.col("k"), "left").groupBy("k").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_recommended"), F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"))
    return totals.select("k", F.lit(n_listeners).cast("bigint").alias("n_listeners"), "n_recommended", "n_hits",
                         (F.col("n_hits") / F.nullif("n_recommended", F.lit(0))).alias("precision"),
                         (F.col("n_hits") / F.nullif(F.lit(n_targets), F.lit(0))).alias("recall"))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with all spellings of a catalogued artist under its most frequent one.

    A name belongs to the catalog id it carries most often; names of one id are one artist. Ties go to the smallest.
    """
    plays = stored_plays(spark, data_dir)
    catalogued = read_table(spark, data_dir, "play_counts").where("artist_name is not null and plays is not null").select(
        jtrim("artist_name").alias("artist_name"), F.nullif("artist_mbid", F.lit("")).alias("mbid"))
    pairs = catalogued.groupBy("artist_name", "mbid").count()
    names = pairs.groupBy("artist_name").agg(F.sum("count").alias("n"), F.min_by(
        "mbid", F.when(F.col("mbid").isNotNull(), F.struct(-F.col("count"), "mbid"))).alias("mbid")).where("mbid is not null")
    common = names.groupBy("mbid").agg(F.min_by("artist_name", F.struct(-F.col("n"), "artist_name")).alias("common"))
    spelling = written(names.join(common, "mbid").where("artist_name <> common").select("artist_name", "common"), "spellings")
    unified = plays.join(spelling, "artist_name", "left").select(
        "user_name", F.coalesce("common", "artist_name").alias("artist_name"), "plays")
    return unified.groupBy("user_name", "artist_name").agg(F.sum("plays").alias("plays"))


UNIFY_SPELLINGS_SQL = f"""
WITH p AS (SELECT {q.jtrim('user_name')} AS user_name, {q.jtrim('artist_name')} AS artist_name,
                  nullif(artist_mbid, '') AS mbid, plays
           FROM play_counts WHERE artist_name IS NOT NULL AND plays IS NOT NULL),
     c AS (SELECT artist_name, mbid, count(*) AS n FROM p WHERE mbid IS NOT NULL GROUP BY 1, 2),
     o AS (SELECT artist_name, mbid FROM (
               SELECT *, row_number() OVER (PARTITION BY artist_name ORDER BY n DESC, mbid) AS r FROM c) WHERE r = 1),
     t AS (SELECT artist_name, count(*) AS n FROM p GROUP BY 1),
     u AS (SELECT mbid, artist_name AS common FROM (
               SELECT o.mbid, o.artist_name, row_number() OVER (PARTITION BY o.mbid ORDER BY t.n DESC, o.artist_name) AS r
               FROM o JOIN t USING (artist_name)) WHERE r = 1)
SELECT p.user_name, coalesce(u.common, p.artist_name) AS artist_name, sum(p.plays)::BIGINT AS plays
FROM p LEFT JOIN o USING (artist_name) LEFT JOIN u ON u.mbid = o.mbid GROUP BY 1, 2"""
