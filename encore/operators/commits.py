"""Append-only tables with commit records: idempotent rewrites without deleting anything.

Every write of a unit of work (a stream micro-batch, a snapshot version, a model save)
goes to its own attempt folder, `.../unit=<u>/attempt=<id>/`, in append mode. When all
of the unit's tables are written, one record (unit, attempt) is appended to a commit log.
Readers join the data with the newest committed attempt of each unit, so an attempt that
failed half-way is invisible and a replayed unit replaces the earlier one for readers,
while the files of earlier attempts are left where they are.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_attempt() -> str:
    return "t" + uuid.uuid4().hex  # a leading letter keeps the folder value a string


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class CommitLog:
    """Records `(unit, attempt)` as committed, with optional extra values per record."""

    def __init__(self, path: str):
        self.path = path

    def commit(self, spark: SparkSession, unit: int, attempt: str, **extra) -> None:
        cols = [F.lit(unit).cast("bigint").alias("unit"), F.lit(attempt).alias("attempt"),
                F.current_timestamp().alias("committed_at")]
        cols += [(F.array(*map(F.lit, v)).cast("array<int>") if isinstance(v, list) else F.lit(v)).alias(k) for k, v in extra.items()]
        spark.range(1).select(*cols).write.mode("append").parquet(self.path)

    def records(self, spark: SparkSession, withdrawn: bool = False) -> DataFrame | None:
        """The newest commit record of each unit (records may carry different extra values).

        Units whose newest record is marked `withdrawn` are left out unless asked for.
        """
        try:
            log = spark.read.option("mergeSchema", "true").parquet(self.path)
        except AnalysisException:
            log = None
        if log is None:
            return None
        newest = F.max_by(F.struct(*[c for c in log.columns if c != "unit"]), F.struct("committed_at", "attempt"))
        records = log.groupBy("unit").agg(newest.alias("_r")).select("unit", "_r.*")
        if "withdrawn" not in records.columns:
            return records
        return (records if withdrawn else records.where("withdrawn is null")).drop("withdrawn")

    def units(self, spark: SparkSession) -> list[int]:
        recs = self.records(spark)
        return [] if recs is None else sorted(int(r.unit) for r in recs.select("unit").collect())


def write_attempt(df: DataFrame, path: str, unit: int, attempt: str, partition_by: list[str] | None = None,
                  again: bool = True) -> None:
    """Write `df` as one attempt of `unit` under `path`, partitioned by `partition_by` and then by unit and attempt.

    Partitions that the same attempt wrote before are replaced, by Spark's dynamic partition overwrite; all others stay. The
    name of an attempt is drawn by the process that writes it, so nothing of an earlier run is ever touched. Replacing takes
    one step after another for all partitions; a caller that knows it has written none of them says so by `again=False`.
    """
    rows = df.withColumn("unit", F.lit(unit).cast("bigint")).withColumn("attempt", F.lit(attempt))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") if again else rows.write.mode("append")
    writer.partitionBy(*(partition_by or []), "unit", "attempt").parquet(path)


def read_committed(spark: SparkSession, path: str, commits: CommitLog,
                   pending: tuple[int, str] | None = None) -> DataFrame | None:
    """The rows of the newest committed attempt of every unit (plus an uncommitted `pending` attempt)."""
    data = _read(spark, path)
    if data is None:
        return None
    visible = commits.records(spark)
    visible = None if visible is None else visible.select("unit", "attempt")
    if pending is not None:
        mine = spark.range(1).select(F.lit(pending[0]).cast("bigint").alias("unit"), F.lit(pending[1]).alias("attempt"))
        visible = mine if visible is None else visible.where(F.col("unit") != pending[0]).unionByName(mine)
    if visible is None:
        return None
    return data.join(visible, ["unit", "attempt"]).drop("attempt")

