"""Erased listeners leave every table and every published version; all else stays as it was. All names are made up."""

import os

import pytest

from encore.operators.merge import PAIR
from encore.operators.model import FactorModel
from encore.operators.snapshots import SnapshotStore
from encore.plans.erasure import erase_listeners
from fixtures import java_hash, write_tables

EVENTS = "request_id bigint, received_at timestamp, sent_at timestamp, line string"
FACTORS = "id int, features array<float>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    own = ["ann", " ann\t", "ann"]
    ids = [(java_hash("ann"), [1.0]), (java_hash("bob"), [2.0]), (java_hash("ann"), [3.0])]
    events = [(1, None, None, "ann"), (1, None, None, "ann"), (2, None, None, "Ann::d::1::x"), (3, None, None, "::ann"), (4, None, None, "")]
    return write_tables(spark, str(tmp_path_factory.mktemp("erasure")), {
        "play_counts": ([(n, None, None, None) for n in own] + [("bob", "m", "x", 1)], "user_name string, artist_mbid string, artist_name string, plays bigint"),
        "play_lines": ([(1, "f", "ann \tx\t1"), (2, "f", "ann x\t1"), (3, "f", "")], "line_id bigint, file string, line string"),
        "rating_lines": ([(1, "ann:##:1"), (2, "ann::1")], "line_id bigint, line string"),
        "request_log": ([(1, 0, 0, "ann:##:"), (2, 0, 0, "bob:##:ann")], "log_id bigint, epoch int, batch_id bigint, line string"),
        "request_events": (events, EVENTS), "late_requests": ([], EVENTS),
        "rec_cells": ([(1, "ann", "x", 1.0), (2, "bob", "ann", 1.0)], "cell_id bigint, user_name string, artist_name string, score double"),
        "user_factors": (ids, FACTORS), "next_user_factors": (ids[1:2], FACTORS)})


def _rows(df):
    return sorted(map(str, df.collect()))


def test_rows_go_and_the_rest_stays(spark, folder, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    named = spark.createDataFrame([("ann ",), ("ann",), ("nobody",), (None,)], "user_name string")
    report = {r.table_name: (r.n_rows, r.n_erased, r.n_left) for r in erase_listeners(spark, folder, named, out).collect()}
    assert report == {"play_counts": (4, 3, 1), "rec_cells": (2, 1, 1), "play_lines": (3, 1, 2), "rating_lines": (2, 1, 1),
                      "request_log": (2, 1, 1), "request_events": (5, 2, 3), "late_requests": (0, 0, 0), "user_factors": (3, 2, 1),
                      "next_user_factors": (1, 0, 1)}
    for name, (_, _, left) in report.items():
        before, after = (spark.read.parquet(os.path.join(root, f"{name}.parquet")) for root in (folder, out))
        assert after.schema == before.schema and after.count() == left
        assert set(_rows(after)) <= set(_rows(before))
    assert _rows(erase_listeners(spark, folder)) == _rows(erase_listeners(spark, folder, named))  # only ann left


def test_versions_that_hold_the_listener_are_withdrawn(spark, folder, tmp_dir):
    plays = spark.createDataFrame([("bob", "x", 1), ("ann", "y", 2)], "user_name string, artist_name string, plays bigint")
    factors = spark.createDataFrame([(java_hash("ann"), [1.0]), (java_hash("bob"), [2.0])], FACTORS)
    store, names = SnapshotStore(tmp_dir), plays.select("artist_name")
    store.publish({"plays": plays.where("user_name = 'bob'")}, epochs=[0])
    for epoch in (1, 2):
        store.publish({"plays": plays, "dictionary": names}, models={"model": FactorModel(factors, factors, 1)},
                      bucket_by={"plays": PAIR}, epochs=[epoch])
    erase_listeners(spark, folder, versions=store)
    reader = SnapshotStore(tmp_dir)
    assert reader.committed(spark) == [0, 2]
    assert reader.facts(2, spark) == {"epochs": [2]}
    assert [r.user_name for r in reader.read(2, "plays", spark).collect()] == ["bob"]
    assert _rows(reader.read(2, "dictionary", spark)) == _rows(names)
    model = FactorModel.load(spark, reader.model_path(2, spark=spark))
    assert [r.id for r in model.user_factors.collect()] == [java_hash("bob")] and model.item_factors.count() == 2
