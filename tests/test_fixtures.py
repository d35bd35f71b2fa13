"""The small worked cases: ratings, ids, rating lines, fixed-factor recommendations, statuses and the store."""

import math
import os

import pytest
from pyspark.sql import functions as F

from encore.operators import ratings as rating_ops
from encore.operators.recommend import recommend_unheard
from encore.operators.store import CellStore
from encore.plans import ingest, ratings, scoring
from encore.sources.plays import ingest_plays
from fixtures import (ARTIST_FACTORS, FACTORS, PLAY_COUNTS, PLAY_LINES, PLAYS, RATING_LINES, REC_CELLS,
                      USER_FACTORS, factor_rows, java_hash, write_folder)


@pytest.fixture(scope="module")
def small(spark):
    lines = [f"{u}\t{m}\t{a}\t{p:03d}" if p == 0 else f"{u}\t{m}\t{a}\t{'0' if p == 50 else ''}{p}"
             for u, m, a, p in PLAYS]
    # Deliberately malformed lines, made up for the test: three fields, and counts that are not 32-bit integers.
    bad = ["u1\tm1\tradiohead", "u1\tm1\tradiohead\tx", "u1\tm1\tradiohead\t1.5",
           "u1\tm1\tradiohead\t2147483648", "u1\tm1\tradiohead\t", ""]
    return write_folder(spark, {
        "play_counts": (PLAYS, PLAY_COUNTS),
        "play_lines": ([(i, "raw/part-00000", line) for i, line in enumerate(lines + bad)], PLAY_LINES),
        "rating_lines": ([(0, "u1:##:3676:##:muse:##:3363322:##:7.5"), (1, "u1:##:x")], RATING_LINES),
        "user_factors": (factor_rows(USER_FACTORS), FACTORS),
        "artist_factors": (factor_rows(ARTIST_FACTORS), FACTORS),
    })


def test_ratings_per_user_scale(spark, small):
    got = sorted((r.user_name, r.artist_name, r.rating) for r in ratings.compute_ratings(spark, small).collect())
    assert got == sorted([("u1", "radiohead", 10.0), ("u1", "björk", 2.5), ("u1", "muse", 1.0),
                          ("u2", "radiohead", 10.0), ("u2", "portishead", 5.0), ("u2", "portishead", 2.5),
                          ("u3", "muse", None)], key=lambda t: (t[0], t[1], t[2] or -1))


def test_play_lines_parse_and_reject(spark, small):
    plays = ingest.ingest_plays(spark, small).collect()
    assert len(plays) == 7 and sum(r.plays for r in plays) == 284
    assert {r.artist_name for r in plays} == {"radiohead", "björk", "muse", "portishead"}
    rejects = {(r.source, r.line_id) for r in ingest.ingest_rejects(spark, small).collect()}
    assert rejects == {("play_lines", i) for i in range(7, 13)} | {("rating_lines", 1)}


def test_strict_play_read_fails_on_bad_line(spark, small):
    lines = spark.read.parquet(os.path.join(small, "play_lines.parquet"))
    with pytest.raises(Exception, match="invalid play line"):
        ingest_plays(lines, on_error="fail").collect()


def test_ids_and_collision(spark, small):
    got = {(r.kind, r.name): r.id for r in ratings.assign_ids(spark, small).collect()}
    assert got[("user", "u1")] == 3676 and got[("artist", "radiohead")] == -969642917
    assert got[("artist", "björk")] == 93902951


def test_rating_lines_sentinel(spark):
    # Rating lines made up for the test, some deliberately malformed.
    lines = ["u1:##:3676:##:muse:##:3363322:##:7.5", "u1:##:1:##:muse:##:2:##:3", "u1:##:x:##:muse:##:2:##:3",
             "u1:##:1:##:muse", "u1:##:1:##:muse:##:2:##:NaN", "u1:##:1:##:muse:##:2:##:1,5"]
    folder = write_folder(spark, {"rating_lines": ([(i, s) for i, s in enumerate(lines)], RATING_LINES)})
    rows = {r.line_id: r for r in ingest.ingest_ratings(spark, folder).collect()}
    assert tuple(rows[0])[1:] == ("u1", 3676, "muse", 3363322, 7.5)
    assert tuple(rows[1])[1:] == ("u1", 1, "muse", 2, 3.0)
    assert tuple(rows[2])[1:] == ("", 0, "", 0, 0.0)
    assert tuple(rows[3])[1:] == ("", 0, "", 0, 0.0)
    assert math.isnan(rows[4].rating)
    assert tuple(rows[5])[1:] == ("", 0, "", 0, 0.0)


def test_top_k_first_then_unheard(spark, small):
    plays = ingest.stored_plays(spark, small)
    users = spark.createDataFrame([("u1", 3676), ("u2", 3677)], "user_name string, user_id int")
    uf = spark.read.parquet(os.path.join(small, "user_factors.parquet"))
    af = spark.read.parquet(os.path.join(small, "artist_factors.parquet"))
    recs = recommend_unheard(users, uf, af, rating_ops.play_history(plays), rating_ops.artist_dictionary(plays), k=2)
    assert [(r.user_name, r.rank, r.artist_name, r.score) for r in recs.collect()] == [("u1", 1, "portishead", 4.0)]


def test_mse_counts_each_rating_row_once(spark, small):
    row = scoring.mse(spark, small).first()
    assert row.n == 6 and row.mse == pytest.approx(1.875)


def test_cell_upsert_keeps_old_cells_and_replay_is_idempotent(spark, tmp_dir):
    store = CellStore(os.path.join(tmp_dir, "cells"))
    cols = "user_name string, artist_name string, score double, epoch int, batch_id bigint, seq bigint, commit bigint"
    b0 = spark.createDataFrame([("u1", "a", 4.0, 0, 0, 0, 0), ("u1", "b", 3.0, 0, 0, 1, 0)], cols)
    b1 = spark.createDataFrame([("u1", "b", 5.0, 0, 1, 0, 1), ("u1", "c", 1.0, 0, 1, 1, 1)], cols)
    store.write(b0, unit=0)
    store.write(b1, unit=1)
    first = sorted((r.artist_name, r.score) for r in store.current(spark).collect())
    store.write(b1, unit=1)
    again = sorted((r.artist_name, r.score) for r in store.current(spark).collect())
    assert first == again == [("a", 4.0), ("b", 5.0), ("c", 1.0)]
    assert store.writes(spark).count() == 4


def test_upsert_job_on_cell_table(spark):
    t = "2026-05-25 00:00:00"
    from datetime import datetime
    ts = datetime.fromisoformat(t)
    cells = [(0, "u1", "a", 4.0, 0, 0, ts), (1, "u1", "b", 3.0, 0, 0, ts), (2, "u1", "b", 5.0, 1, 1, ts),
             (3, "u1", "c", 1.0, 1, 1, ts), (4, "u1", "b", 5.0, 1, 1, ts)]
    folder = write_folder(spark, {"rec_cells": (cells, REC_CELLS)})
    from encore.plans import store as store_jobs
    current = {r.artist_name: (r.score, r.epoch, r.batch_id) for r in store_jobs.upsert_recommendations(spark, folder).collect()}
    assert current == {"a": (4.0, 0, 0), "b": (5.0, 1, 1), "c": (1.0, 1, 1)}
    latest = [(r.artist_name, r.rank) for r in store_jobs.latest_recommendations(spark, folder).orderBy("rank").collect()]
    assert latest == [("b", 1), ("c", 2)]


def test_hash_helper_agrees(spark):
    assert java_hash("radiohead") == -969642917
