"""Jobs over the recommendation cell store: current scores, the wide view and newest lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.store import CellStore, fold_cells, latest_lists, wide_view
from encore.session import new_work_dir
from encore.sources.tables import read_table

_WRITE_ORDER = ["batch_id", "cell_id"]


def load_cell_writes(spark: SparkSession, data_dir: str) -> CellStore:
    """The stored cell writes loaded into a cell store, one partition per write batch.

    The batch is the commit, so writing a batch again replaces only that batch.
    """
    cells = read_table(spark, data_dir, "rec_cells")
    store = CellStore(new_work_dir(spark, "cells"))
    store.write(cells.withColumn("seq", F.col("cell_id")).withColumn("commit", F.col("batch_id")), cluster=True)
    return store


def upsert_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cell writes folded into the current store: one score per listener and artist, newest write wins."""
    store = load_cell_writes(spark, data_dir)
    return store.current(spark).withColumn("epoch", F.col("epoch").cast("int"))


UPSERT_RECOMMENDATIONS_SQL = (
    "SELECT user_name, artist_name, arg_max(score, batch_id * 4294967296 + cell_id) AS score, "
    "arg_max(epoch, batch_id * 4294967296 + cell_id) AS epoch, max(batch_id) AS batch_id "
    "FROM rec_cells GROUP BY user_name, artist_name")


def recommendations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current store as one row per listener holding an artist-to-score map."""
    return wide_view(fold_cells(read_table(spark, data_dir, "rec_cells"), _WRITE_ORDER))


RECOMMENDATIONS_WIDE_SQL = (
    "SELECT user_name, map_from_entries(list(struct_pack(k := artist_name, v := score))) AS recs, "
    f"count(*)::BIGINT AS n_artists FROM ({UPSERT_RECOMMENDATIONS_SQL}) GROUP BY user_name")


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's list from their newest model generation, ranked by score."""
    return latest_lists(read_table(spark, data_dir, "rec_cells"), _WRITE_ORDER)


LATEST_RECOMMENDATIONS_SQL = (
    "WITH per_epoch AS (SELECT user_name, artist_name, epoch, arg_max(score, batch_id * 4294967296 + cell_id) "
    "AS score FROM rec_cells GROUP BY user_name, artist_name, epoch), newest AS (SELECT user_name, max(epoch) AS "
    "epoch FROM rec_cells GROUP BY user_name) SELECT p.user_name, p.artist_name, (row_number() OVER (PARTITION BY "
    "p.user_name ORDER BY p.score DESC, p.artist_name ASC))::INTEGER AS rank, p.score, p.epoch FROM per_epoch p "
    "JOIN newest n USING (user_name, epoch)")
