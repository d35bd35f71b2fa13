"""Split jobs: parsed play lines divided 60/20/20 (seed 0), written and rated per part."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import with_ids
from encore.operators.ratings import scale_ratings
from encore.operators.scoring import score_pairs
from encore.operators.split import SPLITS, split_rows
from encore.plans import sql_fragments as q
from encore.session import new_work_dir
from encore.sources.plays import ingest_plays, load_play_files, play_line_rejects
from encore.sources.tables import read_table, set_aside, written
from encore.sources.text import play_line, write_lines

SEED = 0


def _split_sql() -> str:
    u = "(('0x' || substr(md5(concat_ws('|', '0', CAST(line_id AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0)"
    return (f"SELECT line_id, user_name, artist_name, plays, CASE WHEN {u} < 0.6 THEN 'train' WHEN {u} < 0.8 "
            f"THEN 'validation' ELSE 'test' END AS split FROM ({q.parsed_play_lines()}) WHERE valid")


def split_plays_df(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    plays = ingest_plays(read_table(spark, data_dir, "play_lines"))
    return split_rows(plays, key="line_id", seed=seed)


def split_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed play lines assigned at random to train, validation and test (60/20/20, seed 0)."""
    return split_plays_df(spark, data_dir)


SPLIT_PLAYS_SQL = _split_sql()


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play lines parsed, split 60/20/20 and written as one prepared text folder per part.

    One write produces `split=train`, `split=validation` and `split=test` folders. The result has one row per
    play, also where a name contains a line break; lines that cannot be parsed are set aside.
    """
    set_aside(play_line_rejects(read_table(spark, data_dir, "play_lines")), "prepare_splits")
    out = written(with_ids(split_plays_df(spark, data_dir)).select("split", play_line().alias("line")), "prepare_splits")
    write_lines(out, os.path.join(new_work_dir(spark, "prepare_splits"), "plays"), partition_by=["split"])
    return out


PREPARE_SPLITS_SQL = (
    f"SELECT split, user_name || chr(9) || CAST({q.jhash('artist_name')} AS VARCHAR) || chr(9) || artist_name || "
    f"chr(9) || CAST(plays AS VARCHAR) AS line FROM ({_split_sql()})")


def split_ratings_df(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Ratings computed inside each split, each scaled by the listener's maximum in that split."""
    parts = split_plays_df(spark, data_dir, seed)
    rated = scale_ratings(parts.withColumn("_key", F.struct("split", "user_name")), user_col="_key")
    return with_ids(rated).select("line_id", "split", "user_id", "artist_id", "rating")


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings inside each split, each part scaled by its own per-listener maximum."""
    return split_ratings_df(spark, data_dir)


def _split_ratings_sql() -> str:
    s = _split_sql()
    return (f"SELECT p.line_id, p.split, {q.jhash('p.user_name')} AS user_id, {q.jhash('p.artist_name')} AS artist_id, "
            f"CASE WHEN m.mx <> 0 THEN p.plays * 10.0::DOUBLE / m.mx END AS rating FROM ({s}) p JOIN "
            f"(SELECT split, user_name, max(plays) AS mx FROM ({s}) GROUP BY 1, 2) m USING (split, user_name)")


SPLIT_RATINGS_SQL = _split_ratings_sql()


def split_mse_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A saved factor model evaluated on each of the train, validation and test splits."""
    ratings = split_ratings_df(spark, data_dir).where(F.col("rating").isNotNull())
    scored = score_pairs(ratings, read_table(spark, data_dir, "user_factors"),
                         read_table(spark, data_dir, "artist_factors"))
    err = (F.col("rating") - F.col("prediction"))
    errors = scored.groupBy("split").agg(F.count("*").alias("n_scored"), F.avg(err * err).alias("mse"))
    splits = spark.createDataFrame([(name,) for name in SPLITS], "split string")
    return splits.join(errors, "split", "left").select(
        "split", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"), "mse")


SPLIT_MSE_FIXED_SQL = (
    "SELECT n.split, coalesce(e.n_scored, 0)::BIGINT AS n_scored, e.mse "
    "FROM (VALUES ('train'), ('validation'), ('test')) n(split) LEFT JOIN ("
    f"SELECT r.split, count(*)::BIGINT AS n_scored, avg(pow(r.rating - {q.dot('u.features', 'a.features')}, 2)) AS mse "
    f"FROM ({_split_ratings_sql()}) r JOIN user_factors u ON u.id = r.user_id JOIN artist_factors a "
    f"ON a.id = r.artist_id WHERE r.rating IS NOT NULL GROUP BY r.split) e USING (split)")


def rate_play_folder(spark: SparkSession, folder: str, out: str | None = None, seed: int = SEED) -> DataFrame:
    """From a folder of play files to train, validation and test folders, and the ratings of each.

    The valid lines are split 60/20/20 and written as prepared text to `<out>/split=<name>` (default: a new work folder); lines
    that cannot be parsed are set aside with their file. The ratings come from the written folders, each scaled by the
    listener's maximum there: split, user_name, user_id, artist_name, artist_id, plays, rating. The draw depends on the seed and on
    what a line says, with copies of a line numbered, so a rerun over the same files gives the same splits.
    """
    out = out or os.path.join(new_work_dir(spark, "rate_play_folder"), "plays")
    plays, rejects = load_play_files(spark, folder)
    set_aside(rejects, "rate_play_folder")
    said = ["file", "user_name", "artist_name", "plays"]
    copies = plays.groupBy(*said).count().withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "count")))
    parts = split_rows(copies.withColumn("key", F.to_json(F.struct(*said, "copy"))), key="key", seed=seed)
    write_lines(with_ids(parts).select("split", play_line().alias("line")), out, partition_by=["split"])
    rated = []
    for split in SPLITS:
        part = spark.read.option("lineSep", "\n").text(out).where(F.col("split") == split)
        own = ingest_plays(part.select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))).drop("line_id")
        rated.append(with_ids(scale_ratings(own)).select(
            F.lit(split).alias("split"), "user_name", "user_id", "artist_name", "artist_id", "plays", "rating"))
    return reduce(DataFrame.unionByName, rated)
