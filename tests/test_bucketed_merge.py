"""Epochs merged onto bucketed plays: the same totals, without moving what is stored."""

from pyspark.sql import functions as F

from encore.operators.merge import PAIR, add_plays, merge_by_listener, merge_plays
from encore.operators.ratings import artist_dictionary, scale_ratings
from encore.operators.snapshots import SnapshotStore

SCHEMA = "user_name string, artist_name string, plays bigint"


def _tables(spark):
    stored = spark.range(3000).select(F.concat(F.lit("u"), F.col("id") % 97).alias("user_name"),
                                      F.concat(F.lit("a"), F.col("id") % 31).alias("artist_name"), F.col("id").alias("plays"))
    logged = spark.createDataFrame([("u1", "a1", 1), ("u1", "a1", 1), ("new", "a1", 1), ("u2", "neü", 1), ("", "a1", 1)], SCHEMA)
    return stored, logged


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_only_the_log_is_shuffled(spark, tmp_dir):
    stored, logged = _tables(spark)
    store = SnapshotStore(tmp_dir)
    first = store.publish({"plays": merge_plays(stored, logged)}, bucket_by={"plays": PAIR})
    merged = add_plays(SnapshotStore(tmp_dir).read(first, "plays", spark), logged)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Bucketed: true" in plan, plan
    again = store.publish({"plays": merged}, bucket_by={"plays": PAIR}, n_buckets=store.layout(first)["n_buckets"])
    twice = merge_plays(merge_plays(stored, logged), logged)
    assert _rows(store.read(again, "plays")) == _rows(twice)
    assert _rows(spark.read.parquet(store.model_path(again, "plays"))) == _rows(twice)
    assert len(store.read(again, "plays").inputFiles()) <= store.layout(again)["n_buckets"]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("encore_")]


def test_withdrawn_versions_are_hidden(spark, tmp_dir):
    stored, _ = _tables(spark)
    store = SnapshotStore(tmp_dir)
    for epoch in (0, 1):
        store.publish({"plays": stored}, epochs=[epoch])
    store.withdraw(1)
    reader = SnapshotStore(tmp_dir)
    assert reader.committed(spark) == [0]
    assert reader.facts(0, spark) == {"epochs": [0]}
    assert store.publish({"plays": stored.limit(1)}, epochs=[2]) == 1
    assert SnapshotStore(tmp_dir).read(1, "plays", spark).count() == 1


def test_plays_merged_by_listener_are_rated_without_a_shuffle(spark, tmp_dir):
    stored, logged = _tables(spark)
    store = SnapshotStore(tmp_dir)
    version = store.publish({"plays": merge_by_listener(stored, logged, 6), "names": lambda tables: artist_dictionary(tables["plays"])},
                            bucket_by={"plays": ["user_name"]}, n_buckets=6)
    plays = store.read(version, "plays", spark)
    assert _rows(plays) == _rows(merge_plays(stored, logged)) and len(plays.inputFiles()) <= 6
    assert _rows(store.read(version, "names", spark)) == _rows(artist_dictionary(merge_plays(stored, logged)))
    rated = scale_ratings(plays.hint("merge"))
    assert "Exchange" not in rated._jdf.queryExecution().executedPlan().toString()
    assert _rows(rated) == _rows(scale_ratings(merge_plays(stored, logged)))
