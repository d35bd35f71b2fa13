"""Feedback merged for good: epoch after epoch onto the last snapshot, and the nightly rebuild of the whole service."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import ratings as rating_ops
from encore.operators.merge import PAIR, add_plays, count_requests, merge_plays, union_plays
from encore.operators.model import NUM_BLOCKS, train_factor_model
from encore.operators.recommend import recommend_unheard
from encore.operators.snapshots import SnapshotStore
from encore.operators.store import CellStore
from encore.plans import sql_fragments as q
from encore.plans.ingest import stored_plays
from encore.plans.scoring import store_cells
from encore.session import new_work_dir
from encore.sources.plays import ingest_plays, play_line_rejects
from encore.sources.request_log import logged_plays
from encore.sources.tables import read_table, set_aside, written


def held_epochs(spark: SparkSession, store: SnapshotStore) -> set[int]:
    """The epochs that the snapshots of a store already hold, also through a snapshot withdrawn since."""
    records = store.commits.records(spark, withdrawn=True)
    if records is None:
        return set()
    return {r.epoch for r in records.select(F.explode("epochs").alias("epoch")).distinct().collect()}


def merge_epoch(store: SnapshotStore, stored: DataFrame, logged: DataFrame, epoch: int) -> bool:
    """Merge one epoch's logged plays onto the newest snapshot, or onto `stored` if there is none.

    An epoch that a snapshot already holds is refused: nothing is published and False is returned. Snapshots are stored in
    buckets by listener and artist, so a merge shuffles the epoch's log and leaves the stored plays where they are.
    """
    spark = stored.sparkSession
    if epoch in held_epochs(spark, store):
        return False
    latest, added = store.latest(spark), logged.where(F.col("epoch") == epoch)
    merged = merge_plays(stored, added) if latest is None else add_plays(store.read(latest, "plays", spark), added)
    n_buckets = None if latest is None else store.layout(latest, spark)["n_buckets"]
    store.publish({"plays": merged}, bucket_by={"plays": PAIR}, n_buckets=n_buckets, epochs=[int(epoch)])
    return True


def merge_epochs(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """All logged epochs merged in turn, each onto the snapshot before it; returns the newest play counts."""
    store = store or SnapshotStore(new_work_dir(spark, "merge_epochs"))
    stored, logged = stored_plays(spark, data_dir), logged_plays(read_table(spark, data_dir, "request_log"))
    for row in logged.select("epoch").distinct().orderBy("epoch").collect():
        merge_epoch(store, stored, logged, row.epoch)
    latest = store.latest(spark)
    return merge_plays(stored, logged) if latest is None else store.read(latest, "plays", spark)


MERGE_EPOCHS_SQL = (
    f"SELECT user_name, {q.jhash('user_name')} AS user_id, artist_name, {q.jhash('artist_name')} AS artist_id, "
    "sum(plays)::BIGINT AS plays "
    f"FROM (SELECT user_name, artist_name, plays FROM ({q.clean_plays()}) UNION ALL SELECT user_name, artist_name, plays FROM "
    f"({q.logged_plays()})) GROUP BY user_name, artist_name")


def nightly_rebuild(spark: SparkSession, data_dir: str, root: str | None = None, num_blocks: int = NUM_BLOCKS) -> DataFrame:
    """Merge all logged requests into the play lines, rate, retrain, and list unplayed artists for every listener.

    `root` keeps the versions and the score cells from night to night. A version holds the summed feedback of closed epochs,
    each merged once. The newest epoch may still be written to: it is counted from the log every night until a later one
    exists. The play lines are read anew each time, so added lines enter. Plays, model and names are published together.
    """
    root = root or new_work_dir(spark, "nightly_rebuild")
    store, lines = SnapshotStore(os.path.join(root, "versions")), read_table(spark, data_dir, "play_lines")
    set_aside(play_line_rejects(lines), "nightly_rebuild")
    latest = store.latest(spark)
    logged = logged_plays(read_table(spark, data_dir, "request_log"))
    held, epochs = held_epochs(spark, store), sorted(r.epoch for r in logged.select("epoch").distinct().collect())
    closed = [epoch for epoch in epochs[:-1] if epoch not in held]
    added = logged.where(F.col("epoch").isin(closed))
    feedback = written(count_requests(added) if latest is None else merge_plays(store.read(latest, "feedback", spark), added), "feedback")
    still_open = logged.where(F.col("epoch").isin([epoch for epoch in epochs[-1:] if epoch not in held]))
    plays = written(merge_plays(ingest_plays(lines), union_plays(feedback, still_open)), "merged_plays")
    model = train_factor_model(rating_ops.rating_triples(rating_ops.scale_ratings(plays)), num_blocks=num_blocks)
    names = written(rating_ops.artist_dictionary(plays), "names")
    store.publish({"plays": plays, "dictionary": names, "feedback": feedback}, models={"model": model},
                  epochs=[int(e) for e in closed])
    users = plays.select("user_name", "user_id").distinct()
    recs = recommend_unheard(users, model.user_factors, model.item_factors, rating_ops.play_history(plays), names)
    report = written(recs.select("user_name", "rank", "artist_id", "artist_name", "score"), "recommendations")
    store_cells(report, CellStore(os.path.join(root, "cells")))
    return report
