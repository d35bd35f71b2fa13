"""Feedback merge: logged requests added to the stored play counts.

Each logged request is one play of its (listener, artist). Merging sums stored and logged
plays per pair, which also collapses repeated pairs of the stored table; new listeners
and artists enter here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import java_hash, with_ids

PAIR = ["user_name", "artist_name"]
PLAY_COLS = [*PAIR, "plays"]


def union_plays(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Stored and logged plays stacked into one table, tagged by `source`."""
    return (stored.select(F.lit("plays").alias("source"), *PLAY_COLS)
            .unionByName(logged.select(F.lit("log").alias("source"), *PLAY_COLS)))


def sum_plays(plays: DataFrame) -> DataFrame:
    """Plays summed per `(user_name, artist_name)` with ids; partial sums map-side."""
    summed = plays.groupBy("user_name", "artist_name").agg(F.sum("plays").cast("bigint").alias("plays"))
    return with_ids(summed).select("user_name", "user_id", "artist_name", "artist_id", "plays")


def count_requests(logged: DataFrame) -> DataFrame:
    """Logged plays counted per `(user_name, artist_name)`."""
    return sum_plays(logged)


def collapse_duplicate_pairs(plays: DataFrame) -> DataFrame:
    """Repeated `(user_name, artist_name)` rows summed into one, with their row count."""
    summed = plays.groupBy("user_name", "artist_name").agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count("*").alias("n_rows"))
    return with_ids(summed).select("user_name", "user_id", "artist_name", "artist_id", "plays", "n_rows")


def merge_plays(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Stored plays plus logged plays, one row per pair: `user_name, user_id, artist_name, artist_id, plays`."""
    return sum_plays(stored.select(*PLAY_COLS).unionByName(logged.select(*PLAY_COLS)))


def merge_by_listener(stored: DataFrame, logged: DataFrame, n_parts: int) -> DataFrame:
    """The same rows as `merge_plays`, with all of a listener in one of `n_parts` partitions.

    Stored in as many buckets by listener, they can be rated without another shuffle. A listener has one row per artist at most,
    so a partition can't outgrow the catalog by much.
    """
    return sum_plays(stored.select(*PLAY_COLS).unionByName(logged.select(*PLAY_COLS)).repartition(n_parts, "user_name"))


def add_plays(summed: DataFrame, logged: DataFrame) -> DataFrame:
    """Logged plays added to a table that already has one row per pair; the same result as `merge_plays`.

    Only the log is shuffled if `summed` is stored in buckets by listener and artist: each bucket is joined where it is read.
    """
    added = logged.groupBy(*PAIR).agg(F.sum("plays").alias("added"))
    plays = F.coalesce("plays", F.lit(0)) + F.coalesce("added", F.lit(0))
    return summed.join(added, PAIR, "full_outer").select(
        "user_name", F.coalesce("user_id", java_hash("user_name")).alias("user_id"),
        "artist_name", F.coalesce("artist_id", java_hash("artist_name")).alias("artist_id"), plays.cast("bigint").alias("plays"))
