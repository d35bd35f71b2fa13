"""What the tables say about the service: missing artists, daily charts, reasons for recommendations, and model drift."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import dot, java_hash, with_ids
from encore.operators import ratings as rating_ops
from encore.operators.ordinal import with_shared_position
from encore.operators.recommend import TOP_K, recommend_unheard
from encore.operators.topk import top_k_items
from encore.plans import sql_fragments as q
from encore.plans.ingest import stored_plays
from encore.plans.scoring import recommend_sql
from encore.plans.serving import requests_stream
from encore.session import new_work_dir, ship_package
from encore.sources.requests import distinct_requests, parse_requests
from encore.sources.tables import read_table, written
from encore.streaming.charts import DailyCharts
from encore.streaming.server import run_until_caught_up


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested artists that neither the plays nor the model know, by how many listeners ask for them."""
    events = read_table(spark, data_dir, "request_events").unionByName(read_table(spark, data_dir, "late_requests"))
    asked = parse_requests(distinct_requests(events)).where("valid").groupBy("artist_name").agg(
        F.count_distinct("user_name").alias("n_listeners"), F.count("*").alias("n_requests"))
    played = stored_plays(spark, data_dir).select("artist_name").distinct()
    modelled = read_table(spark, data_dir, "artist_factors").select(F.col("id").alias("artist_id"))
    missing = (asked.join(played, "artist_name", "left_anti").withColumn("artist_id", java_hash("artist_name"))
               .join(modelled, "artist_id", "left_anti"))
    return with_shared_position(missing, "n_listeners").select("artist_name", "artist_id", "n_listeners", "n_requests", "position")


CATALOG_GAPS_SQL = f"""
SELECT artist_name, {q.jhash('artist_name')} AS artist_id, count(DISTINCT user_name) AS n_listeners, count(*) AS n_requests,
       rank() OVER (ORDER BY count(DISTINCT user_name) DESC) AS position
FROM ({q.requests('(SELECT * FROM request_events UNION ALL SELECT * FROM late_requests)')})
WHERE valid AND artist_name NOT IN (SELECT artist_name FROM ({q.clean_plays()}))
  AND {q.jhash('artist_name')} NOT IN (SELECT id FROM artist_factors)
GROUP BY artist_name"""


def daily_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists by listeners for each day of listening, kept from the request stream; see `encore.streaming.charts`."""
    work = new_work_dir(spark, "daily_charts")
    charts = DailyCharts(os.path.join(work, "state"))
    run_until_caught_up(requests_stream(spark, data_dir), charts, os.path.join(work, "checkpoint"))
    return charts.charts(spark)


DAILY_CHARTS_SQL = f"""
WITH d AS (SELECT r.*, CAST(coalesce(e.sent_at, e.received_at) AS DATE) AS day
           FROM ({q.requests()}) r JOIN (SELECT DISTINCT request_id, sent_at, received_at FROM request_events) e USING (request_id)),
     c AS (SELECT day, artist_name, count(DISTINCT user_name) AS n_listeners, count(*) AS n_requests,
                  rank() OVER (PARTITION BY day ORDER BY count(DISTINCT user_name) DESC) AS position
           FROM d WHERE valid GROUP BY day, artist_name)
SELECT c.*, p.position AS previous_position FROM c LEFT JOIN c p ON p.artist_name = c.artist_name AND p.day + 1 = c.day"""


def once(factors: DataFrame) -> DataFrame:
    """The factor rows whose id stands in one row only."""
    return factors.groupBy("id").agg(F.count("*").alias("n"), F.min("features").alias("features")).where("n = 1").drop("n")


def explain_recommendations(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Every listener's unplayed artists, each with the artist they already play that is most like it.

    Likeness is the cosine of the artists' factors. Each list of at most k artists meets the listener's own history only.
    """
    plays = written(with_ids(stored_plays(spark, data_dir)).select("user_name", "user_id", "artist_name", "artist_id").distinct(), "plays")
    users, items = once(read_table(spark, data_dir, "user_factors")), read_table(spark, data_dir, "artist_factors")
    names, played = rating_ops.artist_dictionary(plays), rating_ops.play_history(plays)
    listeners = plays.select("user_name", "user_id").distinct()
    lists = written(recommend_unheard(listeners, users, items, played, names, k).drop("score"), "lists")

    vectors = items.select("id", "features", F.sqrt(dot("features", "features")).alias("length")).where("length > 0")
    wanted = lists.select("user_id", "artist_id").distinct().join(vectors.withColumnRenamed("id", "artist_id"), "artist_id")
    heard = played.select("user_id", F.col("artist_id").alias("because_id")).join(
        vectors.select(F.col("id").alias("because_id"), F.col("features").alias("other"), F.col("length").alias("other_length")), "because_id")
    longest = items.agg(F.max(F.size("features"))).first()[0] or 0
    likeness = (dot("features", "other", longest) / (F.col("length") * F.col("other_length"))).alias("similarity")
    best = (wanted.join(heard, "user_id").select("user_id", "artist_id", "because_id", likeness)
            .groupBy("user_id", "artist_id").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "because_id")).alias("best")))
    reasons = best.select("user_id", "artist_id", "best.because_id", (-F.col("best.less")).alias("similarity"))
    other_names = names.select(F.col("artist_id").alias("because_id"), F.col("artist_name").alias("because_name"))
    return (lists.join(reasons, ["user_id", "artist_id"], "left").join(other_names, "because_id", "left")
            .select("user_name", "rank", "artist_id", "artist_name", "because_id", "because_name", "similarity"))


_SINGLE = (f"SELECT user_name FROM ({q.clean_plays()}) WHERE {q.jhash('user_name')} IN "
           "(SELECT id FROM user_factors GROUP BY id HAVING count(*) = 1)")
EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH l AS (SELECT *, {q.jhash('user_name')} AS user_id FROM ({recommend_sql(_SINGLE)})),
     h AS (SELECT DISTINCT {q.jhash('user_name')} AS user_id, {q.jhash('artist_name')} AS artist_id FROM ({q.clean_plays()})),
     v AS (SELECT id, features, sqrt({q.dot('features', 'features')}) AS length FROM artist_factors),
     s AS (SELECT l.user_name, l.rank, b.id AS because_id, {q.dot('a.features', 'b.features')} / (a.length * b.length) AS similarity
           FROM l JOIN h USING (user_id) JOIN v a ON a.id = l.artist_id JOIN v b ON b.id = h.artist_id
           WHERE a.length > 0 AND b.length > 0),
     t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_name, rank ORDER BY similarity DESC, because_id) AS r FROM s)
           WHERE r = 1),
     d AS (SELECT {q.jhash('artist_name')} AS because_id, max(artist_name) AS because_name FROM
           (SELECT DISTINCT artist_name FROM ({q.clean_plays()})) GROUP BY 1)
SELECT l.user_name, l.rank, l.artist_id, l.artist_name, t.because_id, d.because_name, t.similarity
FROM l LEFT JOIN t USING (user_name, rank) LEFT JOIN d USING (because_id)"""


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for rows in batches:
        if len(rows):
            both = np.stack(rows["both"]).astype(np.float64)
            total = total + both.T @ both
    if np.ndim(total):
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})


def listener_drift(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """How far each listener's scores moved between two model versions, and how many new artists their list would have.

    The mean squared difference of a listener's scores over all artists is a quadratic form of both their vectors, whose
    matrix is the same for everybody: one pass over the artists replaces all pairs of listeners and artists. It doesn't change
    when training turns the axes of a version.
    """
    ship_package(spark)
    users, items, new_users, new_items = (once(read_table(spark, data_dir, name)) for name in (
        "user_factors", "artist_factors", "next_user_factors", "next_artist_factors"))
    old, new = F.col("features"), F.col("later")

    def paired(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b.select("id", F.col("features").alias("later")), "id")

    shared = written(paired(items, new_items).select("id", F.concat(new, old).alias("both")), "shared_artists")
    sums = shared.select("both").mapInPandas(_products, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    cells, n_artists = sums.orderBy("place").collect(), shared.count()  # one number per pair of dimensions
    form = np.array([r["value"] for r in cells]).reshape(int(len(cells) ** 0.5), -1) / max(n_artists, 1)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                both = np.stack(rows["both"]).astype(np.float64)
                square = np.einsum("ij,jk,ik->i", both, form, both) if n_artists else np.full(len(rows), np.nan)
                yield pd.DataFrame({"user_id": rows["id"], "drift": np.sqrt(np.maximum(square, 0))})

    listeners = written(paired(users, new_users), "shared_listeners")
    moved = listeners.select("id", F.concat(new, F.transform(old, lambda v: -v)).alias("both")).mapInPandas(
        measure, "user_id int, drift double")

    played = rating_ops.play_history(stored_plays(spark, data_dir))
    before = top_k_items(listeners.select(F.col("id").alias("user_id"), "features"), items, k).select("user_id", "artist_id")
    after = top_k_items(listeners.select(F.col("id").alias("user_id"), new.alias("features")), new_items, k).select("user_id", "artist_id")
    fresh = after.join(before.union(played.select("user_id", "artist_id")), ["user_id", "artist_id"], "left_anti")
    counts = fresh.groupBy("user_id").agg(F.count("*").cast("int").alias("n_new"))
    return moved.join(counts, "user_id", "left").select(
        "user_id", F.nanvl("drift", F.lit(None).cast("double")).alias("drift"), F.coalesce("n_new", F.lit(0)).alias("n_new"))
