"""Jobs that read the stored play, rating and request-log data and write text exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import with_ids
from encore.operators.ratings import compute_ratings
from encore.plans import sql_fragments as q
from encore.session import new_work_dir
from encore.sources import plays as play_src
from encore.sources import ratings as rating_src
from encore.sources.request_log import ingest_request_log as parse_log
from encore.sources.tables import read_table, set_aside, written
from encore.sources.text import play_line, rating_line, write_lines


def stored_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, trimmed rows of the play-count export."""
    return play_src.clean_play_counts(read_table(spark, data_dir, "play_counts"))


def ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays from raw or prepared tab-separated play lines; invalid lines are set aside."""
    lines = read_table(spark, data_dir, "play_lines")
    set_aside(play_src.play_line_rejects(lines), "ingest_plays")
    return play_src.ingest_plays(lines)


INGEST_PLAYS_SQL = f"SELECT line_id, user_name, artist_name, plays FROM ({q.parsed_play_lines()}) WHERE valid"


def clean_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play-count export with trimmed names, rows without an artist or count set aside."""
    set_aside(play_src.play_count_rejects(read_table(spark, data_dir, "play_counts")), "clean_play_counts")
    return stored_plays(spark, data_dir)


CLEAN_PLAY_COUNTS_SQL = q.clean_plays()


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating lines with names and ids; malformed lines become zero rows and are reported."""
    return rating_src.ingest_ratings(_reported_rating_lines(spark, data_dir, "ingest_ratings"), mode="sentinel")


def _reported_rating_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored rating lines, after the malformed ones were written to a report."""
    lines = read_table(spark, data_dir, "rating_lines")
    set_aside(rating_src.rating_line_rejects(lines), name)
    return lines


def _rating_fields_sql() -> str:
    f = "string_split(line, ':##:')"
    num = f"regexp_replace({q.jtrim(f + '[5]')}, '[fFdD]$', '')"
    dbl = (f"CASE WHEN regexp_full_match({q.jtrim(f + '[5]')}, "
           f"'[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') "
           f"THEN TRY_CAST({num} AS DOUBLE) END")
    ok = (f"coalesce(len({f}) >= 5 AND {q.int32(f + '[2]')} IS NOT NULL AND {q.int32(f + '[4]')} IS NOT NULL "
          f"AND ({dbl}) IS NOT NULL, false)")
    return (f"SELECT line_id, line, {ok} AS ok, {f}[1] AS user_name, {q.int32(f + '[2]')} AS user_id, "
            f"{f}[3] AS artist_name, {q.int32(f + '[4]')} AS artist_id, {dbl} AS rating FROM rating_lines")


INGEST_RATINGS_SQL = (
    "SELECT line_id, CASE WHEN ok THEN user_name ELSE '' END AS user_name, CASE WHEN ok THEN user_id ELSE 0 END "
    "AS user_id, CASE WHEN ok THEN artist_name ELSE '' END AS artist_name, CASE WHEN ok THEN artist_id ELSE 0 END "
    f"AS artist_id, CASE WHEN ok THEN rating ELSE 0.0 END AS rating FROM ({_rating_fields_sql()})")


def ingest_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rating lines as (user id, artist id, rating) triples; zeros for malformed lines, which are reported."""
    return rating_src.ingest_rating_triples(_reported_rating_lines(spark, data_dir, "ingest_rating_triples"), mode="sentinel")


INGEST_RATING_TRIPLES_SQL = f"SELECT line_id, user_id, artist_id, rating FROM ({INGEST_RATINGS_SQL})"


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table: play lines and rating lines that fail to parse."""
    plays = play_src.play_line_rejects(read_table(spark, data_dir, "play_lines"))
    ratings = rating_src.rating_line_rejects(read_table(spark, data_dir, "rating_lines"))
    return (plays.select(F.lit("play_lines").alias("source"), "line_id", "line")
            .unionByName(ratings.select(F.lit("rating_lines").alias("source"), "line_id", "line")))


INGEST_REJECTS_SQL = (
    f"SELECT 'play_lines' AS source, line_id, line FROM ({q.parsed_play_lines()}) WHERE NOT valid "
    f"UNION ALL SELECT 'rating_lines' AS source, line_id, line FROM ({_rating_fields_sql()}) WHERE NOT ok")


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log as one play per logged request, with ids rehashed from the trimmed names."""
    return parse_log(read_table(spark, data_dir, "request_log"))


INGEST_REQUEST_LOG_SQL = (
    f"SELECT log_id, epoch, batch_id, user_name, {q.jhash('user_name')} AS user_id, artist_name, "
    f"{q.jhash('artist_name')} AS artist_id, plays FROM ({q.logged_plays()})")


def export_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed play lines written back as prepared lines (artist id in field 1) to a new text folder."""
    plays = with_ids(play_src.ingest_plays(read_table(spark, data_dir, "play_lines")))
    lines = written(plays.select("line_id", play_line().alias("line")), "export_plays")
    write_lines(lines, os.path.join(new_work_dir(spark, "export_plays"), "plays"))
    return lines


EXPORT_PLAYS_SQL = (
    f"SELECT line_id, user_name || chr(9) || CAST({q.jhash('artist_name')} AS VARCHAR) || chr(9) || artist_name "
    f"|| chr(9) || CAST(plays AS VARCHAR) AS line FROM ({q.parsed_play_lines()}) WHERE valid")


def export_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed ratings written as five-field rating lines to a new text folder; null ratings are skipped."""
    ratings = compute_ratings(stored_plays(spark, data_dir)).where(F.col("rating").isNotNull())
    out = written(ratings.withColumn("line", rating_line(F.col("rating").cast("string"))), "export_ratings")
    write_lines(out, os.path.join(new_work_dir(spark, "export_ratings"), "ratings"))
    return out


def read_exported_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a rating text folder back with the rating loader (used to check a round trip)."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                         F.col("value").alias("line"))
    return rating_src.ingest_ratings(lines, mode="sentinel")

