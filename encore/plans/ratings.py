"""Jobs over the play counts: ids, per-listener maxima, ratings, the artist dictionary and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import java_hash
from encore.operators import ids as id_ops
from encore.operators import ratings as rating_ops
from encore.operators.ordinal import with_position
from encore.plans import sql_fragments as q
from encore.plans.ingest import stored_plays
from encore.sources.requests import requesters
from encore.sources.tables import read_table

_CLEAN = q.clean_plays()
_RATINGS = q.ratings(_CLEAN)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct listener and artist name with its 32-bit id."""
    return id_ops.assign_ids(stored_plays(spark, data_dir))


ASSIGN_IDS_SQL = (
    f"SELECT kind, name, {q.jhash('name')} AS id FROM (SELECT DISTINCT 'user' AS kind, user_name AS name FROM "
    f"({_CLEAN}) UNION SELECT DISTINCT 'artist' AS kind, artist_name AS name FROM ({_CLEAN}))")


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listener or artist ids shared by two or more distinct names."""
    return id_ops.id_collisions(stored_plays(spark, data_dir))


ID_COLLISIONS_SQL = (
    f"SELECT kind, id, count(*)::BIGINT AS n_names, list_sort(list(name)) AS names FROM ({ASSIGN_IDS_SQL}) "
    f"GROUP BY kind, id HAVING count(*) > 1")


def user_max_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's largest play count, the scale of their ratings."""
    return rating_ops.user_max_plays(stored_plays(spark, data_dir))


USER_MAX_PLAYS_SQL = f"SELECT user_name, max(plays) AS max_plays FROM ({_CLEAN}) GROUP BY user_name"


def compute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-10 ratings relative to each listener's most-played artist, with name hashes as ids."""
    return rating_ops.compute_ratings(stored_plays(spark, data_dir))


COMPUTE_RATINGS_SQL = f"SELECT user_name, user_id, artist_name, artist_id, rating FROM ({_RATINGS})"


def ratings_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings ordered by listener name, descending, with each row's 1-based position.

    Rows of one listener follow artist name, then rating, so positions are repeatable.
    """
    ratings = rating_ops.compute_ratings(stored_plays(spark, data_dir))
    order = [F.col("user_name").desc(), F.col("artist_name").asc(), F.col("rating").asc_nulls_first()]
    return with_position(ratings, order, "pos")


RATINGS_SORTED_SQL = (
    "SELECT user_name, user_id, artist_name, artist_id, rating, "
    f"row_number() OVER (ORDER BY user_name DESC, artist_name ASC, rating ASC NULLS FIRST) AS pos FROM ({_RATINGS})")


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (user id, artist id, rating) triples a model trains on; null ratings dropped."""
    return rating_ops.rating_triples(rating_ops.compute_ratings(stored_plays(spark, data_dir)))


RATING_TRIPLES_SQL = f"SELECT user_id, artist_id, rating FROM ({_RATINGS}) WHERE rating IS NOT NULL"


def artist_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist id to name; on a collision the greatest name wins."""
    return rating_ops.artist_dictionary(stored_plays(spark, data_dir))


ARTIST_DICTIONARY_SQL = (
    f"SELECT {q.jhash('artist_name')} AS artist_id, max(artist_name) AS artist_name "
    f"FROM (SELECT DISTINCT artist_name FROM ({_CLEAN})) GROUP BY 1")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listener in the request stream, the artist ids they have already played."""
    users = requesters(read_table(spark, data_dir, "request_events")).withColumn("user_id", java_hash("user_name"))
    history = rating_ops.play_history(stored_plays(spark, data_dir))
    return users.join(history, "user_id").select("user_name", "user_id", "artist_id")


USER_HISTORY_SQL = (
    f"SELECT DISTINCT r.user_name, r.user_id, h.artist_id FROM (SELECT DISTINCT user_name, "
    f"{q.jhash('user_name')} AS user_id FROM ({q.requests()}) WHERE valid) r JOIN (SELECT DISTINCT "
    f"{q.jhash('user_name')} AS user_id, {q.jhash('artist_name')} AS artist_id FROM ({_CLEAN})) h USING (user_id)")
