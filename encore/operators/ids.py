"""Listener and artist ids and the names that collide on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import java_hash


def names_by_kind(plays: DataFrame) -> DataFrame:
    """Distinct `(kind, name)` pairs: kind 'user' for listeners, 'artist' for artists."""
    users = plays.select(F.lit("user").alias("kind"), F.col("user_name").alias("name"))
    artists = plays.select(F.lit("artist").alias("kind"), F.col("artist_name").alias("name"))
    return users.unionByName(artists).distinct()


def assign_ids(plays: DataFrame) -> DataFrame:
    """Every distinct listener and artist name with its id: `kind, name, id`.

    Names are deduplicated before hashing, so the hash runs once per name.
    """
    return names_by_kind(plays).withColumn("id", java_hash("name"))


def id_collisions(plays: DataFrame) -> DataFrame:
    """Ids shared by two or more distinct names of one kind: `kind, id, n_names, names`."""
    return (assign_ids(plays)
            .groupBy("kind", "id")
            .agg(F.count("*").alias("n_names"), F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("n_names") > 1))
