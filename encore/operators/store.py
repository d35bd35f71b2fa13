"""The recommendation store: one score cell per (listener, artist), newest write wins.

Writes are kept as they come, in one partition per commit (a batch of writes), and the
current store is a fold over them. Cells are never deleted, so a listener keeps artists
from earlier model generations. A replayed batch is written as a new attempt that
replaces the earlier one for readers, so replaying a batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.commits import CommitLog, new_attempt, read_committed, write_attempt

CELL_COLS = ["user_name", "artist_name", "score", "epoch", "batch_id"]


class CellStore:
    """Cell writes under `<root>/cells/`, each with `seq`, its order inside the commit.

    They are partitioned by epoch and commit unless `partition_by` names other columns of theirs.

    Writes are appended as attempts of a unit of work and become visible when the unit's
    commit record is written. By default the store keeps its own commit log; a stream
    shares the log of its micro-batches, so cells appear together with the request log.
    """

    def __init__(self, root: str, commits: CommitLog | None = None, partition_by: list[str] | None = None):
        self.root = root
        self.partition_by = partition_by or ["epoch", "commit"]
        self.data_path = os.path.join(root, "cells")
        self.owns_commits = commits is None
        self.commits = commits or CommitLog(os.path.join(root, "_commits"))

    def write(self, cells: DataFrame, unit: int = 0, attempt: str | None = None, commit_col: str = "commit",
              cluster: bool = False, again: bool = True) -> None:
        """Write cells (`CELL_COLS`, `seq` and a commit column) as one attempt of `unit`.

        Writing a unit again makes the new attempt visible instead of the old one.
        `cluster=True` gathers each commit into one task first, so a bulk load of many
        commits writes one file per commit instead of one per task and commit.
        """
        attempt = attempt or new_attempt()
        out = cells.select(
            F.col("user_name").cast("string"), F.col("artist_name").cast("string"), F.col("score").cast("double"),
            F.col("epoch").cast("bigint"), F.col("batch_id").cast("bigint"), F.col("seq").cast("bigint"),
            F.col(commit_col).cast("bigint").alias("commit"),
            *[c for c in self.partition_by if c not in (*CELL_COLS, "commit")])
        if cluster:
            out = out.repartition("commit")
        write_attempt(out, self.data_path, unit, attempt, partition_by=self.partition_by, again=again)
        if self.owns_commits:
            self.commits.commit(cells.sparkSession, unit, attempt)

    def writes(self, spark: SparkSession, pending: tuple[int, str] | None = None) -> DataFrame | None:
        writes = read_committed(spark, self.data_path, self.commits, pending)
        return None if writes is None else writes.withColumn("epoch", F.col("epoch").cast("bigint"))

    def last_commit(self, spark: SparkSession) -> int | None:
        w = self.writes(spark)
        if w is None:
            return None
        row = w.agg(F.max("commit").alias("c")).first()
        return None if row.c is None else int(row.c)

    def current(self, spark: SparkSession) -> DataFrame:
        writes = self.writes(spark)
        if writes is None:
            return spark.createDataFrame([], "user_name string, artist_name string, score double, epoch bigint, "
                                             "batch_id bigint")
        return fold_cells(writes, order=["commit", "seq"])


def fold_cells(writes: DataFrame, order: list[str]) -> DataFrame:
    """The latest write per `(user_name, artist_name)` by the `order` columns: its score, epoch and batch."""
    latest = F.max_by(F.struct("score", "epoch", "batch_id"), F.struct(*order))
    return (writes.groupBy("user_name", "artist_name").agg(latest.alias("_w"))
            .select("user_name", "artist_name", "_w.score", "_w.epoch", "_w.batch_id"))


def wide_view(current: DataFrame) -> DataFrame:
    """One row per listener with a map of named artists to scores and its size."""
    return (current.where(F.col("artist_name").isNotNull()).groupBy("user_name")
            .agg(F.map_from_entries(F.collect_list(F.struct("artist_name", "score"))).alias("recs"))
            .withColumn("n_artists", F.size("recs").cast("bigint")))


def latest_lists(writes: DataFrame, order: list[str]) -> DataFrame:
    """Each listener's list from their newest epoch, ranked by score (ties: artist name)."""
    per_epoch = (writes.groupBy("user_name", "artist_name", "epoch")
                 .agg(F.max_by("score", F.struct(*order)).alias("score")))
    newest = per_epoch.groupBy("user_name").agg(F.max("epoch").alias("epoch"))
    kept = per_epoch.join(newest, ["user_name", "epoch"])
    w = Window.partitionBy("user_name").orderBy(F.col("score").desc(), F.col("artist_name").asc())
    return kept.select("user_name", "artist_name", F.row_number().over(w).cast("int").alias("rank"),
                       "score", "epoch")

