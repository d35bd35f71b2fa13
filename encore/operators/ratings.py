"""Ratings: play counts scaled to 0-10 by each listener's most-played artist.

rating = plays * 10.0 / m in double precision, where m is the listener's largest count
over their rows (repeated pairs are separate rows, not summed). A listener whose
largest count is 0 gets null ratings instead of NaN, and those rows are left out before
a model is trained. Negative counts are not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import java_hash, with_ids

MAX_RATING = 10.0


def user_max_plays(plays: DataFrame, user_col: str = "user_name") -> DataFrame:
    """Each listener's largest play count: `user_name, max_plays`."""
    return plays.groupBy(user_col).agg(F.max("plays").alias("max_plays"))


def scale_ratings(plays: DataFrame, user_col: str = "user_name", keep: list[str] | None = None) -> DataFrame:
    """Add `rating` to every play row, relative to the listener's largest count.

    The maxima are a partial aggregate joined back on the listener, so a listener with
    very many rows is split by adaptive skew-join handling rather than buffered in one
    window partition.
    """
    maxima = user_max_plays(plays, user_col)
    joined = plays.join(maxima, user_col)
    rating = F.when(F.col("max_plays") != 0, F.col("plays") * F.lit(MAX_RATING) / F.col("max_plays"))
    return joined.withColumn("rating", rating.cast("double")).drop("max_plays")


def compute_ratings(plays: DataFrame) -> DataFrame:
    """Ratings `user_name, user_id, artist_name, artist_id, rating`, one per play row."""
    return with_ids(scale_ratings(plays)).select("user_name", "user_id", "artist_name", "artist_id", "rating")


def rating_triples(ratings: DataFrame) -> DataFrame:
    """The `(user_id, artist_id, rating)` triples a model trains on; null ratings dropped."""
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "artist_id", "rating")


def artist_dictionary(plays: DataFrame) -> DataFrame:
    """One name per artist id: the greatest name (code-point order) among those sharing it."""
    names = plays.select("artist_name").distinct()
    return (names.withColumn("artist_id", java_hash("artist_name"))
            .groupBy("artist_id").agg(F.max("artist_name").alias("artist_name")))


def play_history(plays: DataFrame) -> DataFrame:
    """Distinct `(user_id, artist_id)` pairs of play rows, matched by id."""
    if "user_id" not in plays.columns or "artist_id" not in plays.columns:
        plays = with_ids(plays)
    return plays.select("user_id", "artist_id").distinct()
