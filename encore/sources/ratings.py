"""Stored rating lines: `user:##:user_id:##:artist:##:artist_id:##:rating`.

A line is well-formed when at least five fields remain after trailing empty fields are
dropped, fields 1 and 3 are 32-bit integers written without spaces, and field 4 is a
Java double literal. Stored ids are trusted even when they are not the names' hash, and
names are read as stored. A malformed line becomes a zero row in `sentinel` mode, is left
out in `drop` mode, and stops the job in `fail` mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import RATING_SEP, field, int32, java_double, split_fields

MODES = ("sentinel", "drop", "fail")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add `well_formed` and the five typed fields to a frame of rating lines."""
    f = split_fields("line", RATING_SEP)
    user_id, artist_id, rating = int32(field(f, 1)), int32(field(f, 3)), java_double(field(f, 4))
    ok = (F.size(f) >= 5) & user_id.isNotNull() & artist_id.isNotNull() & rating.isNotNull()
    return lines.withColumns({
        "well_formed": F.coalesce(ok, F.lit(False)),
        "user_name": field(f, 0),
        "user_id": user_id,
        "artist_name": field(f, 2),
        "artist_id": artist_id,
        "rating": rating,
    })


def ingest_ratings(lines: DataFrame, mode: str = "sentinel") -> DataFrame:
    """Named ratings `line_id, user_name, user_id, artist_name, artist_id, rating`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    p = parse_rating_lines(lines)
    cols = ["line_id", "user_name", "user_id", "artist_name", "artist_id", "rating"]
    if mode == "drop":
        return p.where("well_formed").select(*cols)
    if mode == "fail":
        p = p.withColumn("well_formed", F.when(p.well_formed, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed rating line "), F.col("line_id").cast("string")))))
        return p.where("well_formed").select(*cols)
    ok = F.col("well_formed")
    return p.select(
        "line_id",
        F.when(ok, F.col("user_name")).otherwise(F.lit("")).alias("user_name"),
        F.when(ok, F.col("user_id")).otherwise(F.lit(0)).alias("user_id"),
        F.when(ok, F.col("artist_name")).otherwise(F.lit("")).alias("artist_name"),
        F.when(ok, F.col("artist_id")).otherwise(F.lit(0)).alias("artist_id"),
        F.when(ok, F.col("rating")).otherwise(F.lit(0.0)).alias("rating"),
    )


def ingest_rating_triples(lines: DataFrame, mode: str = "sentinel") -> DataFrame:
    """Rating triples `line_id, user_id, artist_id, rating`; names are not read."""
    return ingest_ratings(lines, mode).select("line_id", "user_id", "artist_id", "rating")


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """The malformed rating lines: `line_id, line`."""
    return parse_rating_lines(lines).where(~F.col("well_formed")).select("line_id", "line")
