"""A listener and an artist that each hold a third of all rows: results stay exact under skew handling."""

import random

import pytest

from encore.plans import feedback, ratings, scoring
from encore.testing.compare import diff, duckdb_views
from fixtures import FACTORS, PLAY_COUNTS, REQUEST_LOG, factor_rows, write_folder


@pytest.fixture(scope="module")
def skewed(spark):
    # Play rows made up for the test: listener "hot" and artist "Hit" each hold about a third of the rows.
    rng = random.Random(0)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(400)}"
        artist = "Hit" if i % 3 == 1 else f"a{rng.randrange(300)}"
        rows.append((user, None, artist, rng.randrange(0, 500)))
    log = [(i, i % 4, i // 10, f"{'hot' if i % 2 else 'u1'}:##:0:##:{'Hit' if i % 3 else 'a7'}:##:0:##:1")
           for i in range(400)]
    users = {f"u{i}": [rng.random(), rng.random()] for i in range(0, 400, 3)} | {"hot": [0.5, 0.5]}
    items = {f"a{i}": [rng.random(), rng.random()] for i in range(300)} | {"Hit": [0.9, 0.9]}
    return write_folder(spark, {
        "play_counts": (rows, PLAY_COUNTS), "request_log": (log, REQUEST_LOG),
        "user_factors": (factor_rows(users), FACTORS), "artist_factors": (factor_rows(items), FACTORS),
    })


@pytest.fixture()
def forced_skew_handling(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job, sql", [
    (ratings.compute_ratings, ratings.COMPUTE_RATINGS_SQL),
    (ratings.artist_dictionary, ratings.ARTIST_DICTIONARY_SQL),
    (feedback.merge_and_rate, feedback.MERGE_AND_RATE_SQL),
    (scoring.predict_pairs, scoring.PREDICT_PAIRS_SQL),
    (scoring.recommend_all_unheard, scoring.RECOMMEND_ALL_UNHEARD_SQL),
])
def test_exact_under_skew(spark, skewed, forced_skew_handling, job, sql):
    problem = diff(job(spark, skewed), duckdb_views(skewed), sql)
    assert problem is None, problem
