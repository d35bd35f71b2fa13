"""Global positions without a single-partition window, and the reproducible split."""

import os

from pyspark.sql import functions as F

from encore.operators.ordinal import with_position
from encore.operators.split import split_rows
from encore.plans.splits import split_plays


def test_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k")).repartition(5)
    got = [(r.k, r.pos) for r in with_position(df, ["k"], "pos").collect()]
    assert sorted(p for _, p in got) == list(range(1, 5001))
    assert all(p == k + 1 for k, p in got)


def test_split_ignores_partitioning_and_hits_weights(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    a = split_plays(spark, data_dir)
    n = a.count()
    assert n >= 10000
    shares = {r.split: r["count"] / n for r in a.groupBy("split").count().collect()}
    for name, w in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
        assert abs(shares[name] - w) <= 0.01, shares
    b = split_rows(a.drop("split").repartition(13), key="line_id")
    assert b.join(a, ["line_id", "split"], "left_anti").count() == 0


def test_split_parts_are_disjoint_and_complete(spark, sf001):
    a = split_plays(spark, sf001)
    assert a.select("line_id").distinct().count() == a.count()
    assert {r.split for r in a.select("split").distinct().collect()} == {"train", "validation", "test"}


def test_random_split_option_is_disjoint_and_complete(spark):
    from encore.operators.split import random_split_rows

    df = spark.range(0, 3000, 1, numPartitions=4)
    parts = random_split_rows(df, seed=0)
    assert parts.count() == 3000 and parts.select("id").distinct().count() == 3000
    shares = {r.split: r["count"] for r in parts.groupBy("split").count().collect()}
    assert set(shares) == {"train", "validation", "test"} and shares["train"] > shares["test"]
