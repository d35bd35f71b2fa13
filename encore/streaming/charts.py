"""Daily artist charts kept up to date while requests stream in.

A request counts for the UTC day on which it was sent, however late it arrives. Each micro-batch adds its requests to a
table partitioned by day and charts the days that it touched anew; readers see the newest chart of every day. Copies of a
request carry the same time, so they meet in the same day and count once. A replayed micro-batch is recognised by its commit
record.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.commits import CommitLog, new_attempt, read_committed, write_attempt
from encore.operators.ordinal import with_shared_position
from encore.sources.requests import distinct_requests, parse_requests

CHART_SCHEMA = "day date, artist_name string, n_listeners bigint, n_requests bigint, position bigint, previous_position bigint"


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def chart(listens: DataFrame) -> DataFrame:
    """Artists per day by listeners, from (request_id, day, user_name, artist_name): those with equally many share a position."""
    counted = distinct_requests(listens).groupBy("day", "artist_name").agg(
        F.count_distinct("user_name").alias("n_listeners"), F.count("*").alias("n_requests"))
    return with_shared_position(counted, "n_listeners", ["day"]).select("day", "artist_name", "n_listeners", "n_requests", "position")


class DailyCharts:
    """The `foreachBatch` handler that keeps the charts, with its state under `root`."""

    def __init__(self, root: str):
        self.listens, self.published = os.path.join(root, "listens"), os.path.join(root, "charts")
        self.commits = CommitLog(os.path.join(root, "commits"))
        self._attempt = new_attempt()

    def __call__(self, batch: DataFrame, stream_batch: int) -> None:
        spark = batch.sparkSession
        if stream_batch in self.commits.units(spark):
            return
        requests = parse_requests(batch).where("valid").select(
            "request_id", utc_day(F.coalesce("sent_at", "received_at")).alias("day"), "user_name", "artist_name")
        own = (stream_batch, self._attempt)
        write_attempt(requests.repartition("day"), self.listens, *own, ["day"])
        everything = read_committed(spark, self.listens, self.commits, own)
        if everything is not None:
            days = [r.day for r in everything.where(F.col("unit") == stream_batch).select("day").distinct().collect()]
            write_attempt(chart(everything.where(F.col("day").isin(days))).repartition("day"), self.published, *own, ["day"])
        self.commits.commit(spark, *own)

    def charts(self, spark: SparkSession) -> DataFrame:
        """The newest chart of every day, each artist with its position on the day before."""
        every = read_committed(spark, self.published, self.commits)
        if every is None:
            return spark.createDataFrame([], CHART_SCHEMA)
        now = every.join(every.groupBy("day").agg(F.max("unit").alias("unit")), ["day", "unit"]).drop("unit")
        before = now.select(F.date_add("day", 1).alias("day"), "artist_name", F.col("position").alias("previous_position"))
        return now.join(before, ["day", "artist_name"], "left").select(
            "day", "artist_name", "n_listeners", "n_requests", "position", "previous_position")
