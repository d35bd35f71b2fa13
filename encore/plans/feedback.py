"""Feedback jobs: the request log merged into the play counts, published as new snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.operators import merge as merge_ops
from encore.operators.ratings import scale_ratings
from encore.operators.snapshots import SnapshotStore
from encore.plans import sql_fragments as q
from encore.plans.ingest import stored_plays
from encore.session import new_work_dir
from encore.sources.plays import ingest_plays, play_line_rejects
from encore.sources.request_log import latest_epoch, logged_plays
from encore.sources.tables import read_table, set_aside, written
from encore.sources.text import play_line, write_lines

_CLEAN = q.clean_plays()
_MAX_EPOCH = "(SELECT max(epoch) FROM request_log)"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _epoch_plays(spark: SparkSession, data_dir: str, epoch: int | None) -> DataFrame:
    log = _log(spark, data_dir)
    e = latest_epoch(log) if epoch is None else epoch
    return logged_plays(log, -1 if e is None else e)


def collapse_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (listener, artist) rows of the stored plays summed into one row per pair."""
    return merge_ops.collapse_duplicate_pairs(stored_plays(spark, data_dir))


COLLAPSE_DUPLICATE_PAIRS_SQL = (
    f"SELECT user_name, {q.jhash('user_name')} AS user_id, artist_name, {q.jhash('artist_name')} AS artist_id, "
    f"sum(plays)::BIGINT AS plays, count(*)::BIGINT AS n_rows FROM ({_CLEAN}) GROUP BY user_name, artist_name")


def union_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plays and logged requests stacked into one play table, before aggregation."""
    return merge_ops.union_plays(stored_plays(spark, data_dir), logged_plays(_log(spark, data_dir)))


UNION_PLAYS_SQL = (
    f"SELECT 'plays' AS source, user_name, artist_name, plays FROM ({_CLEAN}) "
    f"UNION ALL SELECT 'log' AS source, user_name, artist_name, plays FROM ({q.logged_plays()})")


def count_requests(spark: SparkSession, data_dir: str, epoch: int | None = None) -> DataFrame:
    """Logged requests counted per listener and artist (all epochs unless one is given)."""
    return merge_ops.count_requests(logged_plays(_log(spark, data_dir), epoch))


COUNT_REQUESTS_SQL = (
    f"SELECT user_name, {q.jhash('user_name')} AS user_id, artist_name, {q.jhash('artist_name')} AS artist_id, "
    f"count(*)::BIGINT AS plays FROM ({q.logged_plays()}) GROUP BY user_name, artist_name")


def _merged_sql() -> str:
    logged = q.logged_plays(epoch_filter=f"epoch = {_MAX_EPOCH}")
    both = f"SELECT user_name, artist_name, plays FROM ({_CLEAN}) UNION ALL SELECT user_name, artist_name, plays FROM ({logged})"
    return (f"SELECT user_name, {q.jhash('user_name')} AS user_id, artist_name, {q.jhash('artist_name')} AS "
            f"artist_id, sum(plays)::BIGINT AS plays FROM ({both}) GROUP BY user_name, artist_name")


def merge_plays(spark: SparkSession, data_dir: str, epoch: int | None = None) -> DataFrame:
    """One epoch's logged requests added to the stored play counts, published as a new snapshot.

    The epoch defaults to the latest one in the log. The merged table is written as the
    next version of a snapshot store and read back from there; the inputs are not touched.
    """
    merged = merge_ops.merge_plays(stored_plays(spark, data_dir), _epoch_plays(spark, data_dir, epoch))
    store = SnapshotStore(new_work_dir(spark, "merge_plays"))
    version = store.publish({"plays": merged})
    return store.read(version, "plays")


MERGE_PLAYS_SQL = _merged_sql()


def merge_feedback(spark: SparkSession, data_dir: str, epoch: int | None = None) -> DataFrame:
    """The request log merged into the prepared play file, rewritten as a new folder of tab-separated lines."""
    lines = read_table(spark, data_dir, "play_lines")
    set_aside(play_line_rejects(lines), "merge_feedback")
    stored = ingest_plays(lines).select("user_name", "artist_name", "plays")
    merged = merge_ops.merge_plays(stored, _epoch_plays(spark, data_dir, epoch))
    out = written(merged.withColumn("line", play_line()), "merge_feedback")
    write_lines(out, os.path.join(new_work_dir(spark, "merge_feedback"), "plays"))
    return out


def _merge_feedback_sql() -> str:
    logged = q.logged_plays(epoch_filter=f"epoch = {_MAX_EPOCH}")
    stored = f"SELECT user_name, artist_name, plays FROM ({q.parsed_play_lines()}) WHERE valid"
    both = f"{stored} UNION ALL SELECT user_name, artist_name, plays FROM ({logged})"
    merged = (f"SELECT user_name, {q.jhash('user_name')} AS user_id, artist_name, {q.jhash('artist_name')} AS "
              f"artist_id, sum(plays)::BIGINT AS plays FROM ({both}) GROUP BY user_name, artist_name")
    return (f"SELECT *, user_name || chr(9) || CAST(artist_id AS VARCHAR) || chr(9) || artist_name || chr(9) || "
            f"CAST(plays AS VARCHAR) AS line FROM ({merged})")


MERGE_FEEDBACK_SQL = _merge_feedback_sql()


def merged_by_listener(spark: SparkSession, data_dir: str, epoch: int | None, n_parts: int) -> DataFrame:
    """The stored plays with one epoch's logged requests added, and all rows of a listener together."""
    return merge_ops.merge_by_listener(stored_plays(spark, data_dir), _epoch_plays(spark, data_dir, epoch), n_parts)


def merged_ratings(spark: SparkSession, data_dir: str, epoch: int | None = None) -> DataFrame:
    """Merged play counts of one epoch with ratings recomputed on the merged snapshot.

    The merged snapshot is written once and the ratings are computed from the written
    table, so the merge is not recomputed for the per-listener maxima.
    """
    merged = merge_ops.merge_plays(stored_plays(spark, data_dir), _epoch_plays(spark, data_dir, epoch))
    return scale_ratings(written(merged, "merged_plays"))


def merge_and_rate(spark: SparkSession, data_dir: str, epoch: int | None = None) -> DataFrame:
    """An epoch's feedback merged into the play counts, every rating recomputed on the merged snapshot."""
    return merged_ratings(spark, data_dir, epoch).select(
        "user_name", "user_id", "artist_name", "artist_id", "plays", "rating")


MERGE_AND_RATE_SQL = (
    "SELECT m.user_name, m.user_id, m.artist_name, m.artist_id, m.plays, CASE WHEN x.mx <> 0 THEN "
    f"m.plays * 10.0::DOUBLE / x.mx END AS rating FROM ({_merged_sql()}) m JOIN (SELECT user_name, max(plays) AS mx "
    f"FROM ({_merged_sql()}) GROUP BY 1) x USING (user_name)")
