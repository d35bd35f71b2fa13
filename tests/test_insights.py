"""Missing artists, daily charts, reasons and drift against SQL and plain numpy."""

import datetime
import os

import numpy as np
import pytest

from encore.operators.ordinal import with_shared_position
from encore.plans import insights
from encore.sources.tables import read_table
from encore.streaming.charts import DailyCharts
from encore.testing.compare import diff, duckdb_views
from fixtures import REQUEST_EVENTS

CASES = {
    "catalog_gaps": (insights.catalog_gaps, insights.CATALOG_GAPS_SQL),
    "daily_charts": (insights.daily_charts, insights.DAILY_CHARTS_SQL),
    "explain_recommendations": (insights.explain_recommendations, insights.EXPLAIN_RECOMMENDATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    job, sql = CASES[name]
    problem = diff(job(spark, data_dir), duckdb_views(data_dir), sql)
    assert problem is None, problem


def test_drift_equals_all_pairs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")

    def factors(name):
        rows = read_table(spark, data_dir, name).toPandas()
        rows = rows[~rows["id"].duplicated(keep=False)].sort_values("id")
        return rows["id"].to_numpy(), np.stack(rows["features"]).astype(float)

    (users, u), (new_users, v), (items, a), (new_items, b) = map(factors, ("user_factors", "next_user_factors", "artist_factors",
                                                                           "next_artist_factors"))
    both, shared = np.intersect1d(users, new_users), np.intersect1d(items, new_items)
    u, v = u[np.searchsorted(users, both)], v[np.searchsorted(new_users, both)]
    moved = v @ b[np.searchsorted(new_items, shared)].T - u @ a[np.searchsorted(items, shared)].T
    drift = np.sqrt((moved ** 2).mean(1))
    played = {tuple(r) for r in insights.rating_ops.play_history(insights.stored_plays(spark, data_dir)).collect()}

    def best(x, ids, y):
        return ids[np.argsort(-(x @ y.T), kind="stable")[:, :10]]

    old, new = best(u, items, a), best(v, new_items, b)
    n_new = [sum(i not in set(o) and (user, i) not in played for i in n) for user, o, n in zip(both.tolist(), old.tolist(), new.tolist())]
    got = {r.user_id: r for r in insights.listener_drift(spark, data_dir).collect()}
    assert sorted(got) == both.tolist()
    assert np.allclose([got[i].drift for i in both.tolist()], drift, rtol=1e-6, atol=1e-9)
    assert [got[i].n_new for i in both.tolist()] == n_new


def test_charts_follow_late_requests_and_ignore_copies_and_replays(spark, tmp_dir):
    """Request lines made up for this test."""
    day = datetime.datetime(2026, 6, 1, 12)

    def event(i, user, artist, sent):
        return i, day + datetime.timedelta(days=sent + 1), None if sent is None else day + datetime.timedelta(days=sent), f"{user}::d::1::{artist}"

    first = spark.createDataFrame([event(1, "u1", "a", 0), event(2, "u1", "a", 0), event(3, "u2", "b", 1)], REQUEST_EVENTS)
    late = spark.createDataFrame([event(1, "u1", "a", 0), event(4, "u1", "b", 0), event(5, "u2", "b", 0)], REQUEST_EVENTS)
    keeper = DailyCharts(os.path.join(tmp_dir, "charts"))
    keeper(first.limit(0), 0)
    assert keeper.charts(spark).count() == 0
    keeper(first, 1)

    def rows():
        return sorted((r.day.day, r.artist_name, r.n_listeners, r.n_requests, r.position, r.previous_position)
                      for r in DailyCharts(os.path.join(tmp_dir, "charts")).charts(spark).collect())

    assert rows() == [(1, "a", 1, 2, 1, None), (2, "b", 1, 1, 1, None)]
    keeper(late, 2)
    keeper(late, 2)
    assert rows() == [(1, "a", 1, 2, 2, None), (1, "b", 2, 2, 1, None), (2, "b", 1, 1, 1, 1)]


def test_shared_positions(spark):
    rows = spark.createDataFrame([("x", 5), ("x", 5), ("x", 3), ("y", 1)], "g string, n int")
    assert sorted(tuple(r) for r in with_shared_position(rows, "n", ["g"]).collect()) == [("x", 3, 3), ("x", 5, 1), ("x", 5, 1), ("y", 1, 1)]
    assert sorted(r.position for r in with_shared_position(rows, "n").collect()) == [1, 1, 3, 4]
