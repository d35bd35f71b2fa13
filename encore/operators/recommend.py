"""Unheard-artist recommendations: the k best artists first, then the ones already played removed.

The order matters: a listener gets the top k artists by score and then loses those they
have played, so a list holds 0 to k artists. Recommendations are computed once per
listener id (names that share an id share factors and history) and joined back to names.
A listener gets one list, also if the model has several factor rows for the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.topk import DEFAULT_BROADCAST_BYTES, Catalog, top_k_items
from encore.sources.tables import written

TOP_K = 10


def factors_by_id(user_ids: DataFrame, user_factors: DataFrame) -> DataFrame:
    """One factor row for each of the given listener ids that has any; of several rows the smallest by its features."""
    f = user_factors.select(F.col("id").alias("user_id"), "features")
    return user_ids.select("user_id").distinct().join(f, "user_id").groupBy("user_id").agg(F.min("features").alias("features"))


def recommend_unheard(users: DataFrame, user_factors: DataFrame, item_factors: DataFrame | Catalog, history: DataFrame,
                      dictionary: DataFrame, k: int = TOP_K,
                      max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Up to k unplayed artists per listener: `user_name, user_id, rank, artist_id, artist_name, score`.

    `users` holds `user_name, user_id`; `history` holds played `(user_id, artist_id)` pairs;
    `dictionary` names artist ids (a missing name stays null). Listeners without factors
    get no rows.
    """
    top = written(top_k_items(factors_by_id(users, user_factors), item_factors, k, "artist_id", max_broadcast_bytes), "top_k")
    pair = ["user_id", "artist_id"]
    heard = history.select(pair).join(top.select(pair), pair, "left_semi")  # few candidates, so the history isn't shuffled
    kept = top.join(heard, pair, "left_anti")
    w = Window.partitionBy("user_id").orderBy("rank")
    ranked = kept.withColumn("rank", F.row_number().over(w).cast("int"))
    named = ranked.join(dictionary.select("artist_id", "artist_name"), "artist_id", "left")
    return (users.select("user_name", "user_id").distinct().join(named, "user_id")
            .select("user_name", "user_id", "rank", "artist_id", "artist_name", "score"))
