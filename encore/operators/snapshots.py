"""Versioned snapshots: plays, model and dictionary published together as one version.

Each table of a version is written to `<root>/<table>/version=<n>/attempt=<id>`; the
version becomes visible when its commit record is appended to `<root>/_commits`, last.
A version whose writing failed half-way is invisible, and publishing a version again
makes the new attempt the visible one. Nothing is modified or deleted in place, so a
reader of version n is not disturbed by the writer of n + 1. A version can be withdrawn:
readers no longer see it, and its files stay until an operator removes them.

Tables can be stored in buckets of a key. A join on that key then reads each bucket where
it is needed, and only the other side is shuffled. The number of buckets is chosen at the
first version and kept by later ones.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from encore.operators.commits import CommitLog, new_attempt


def write_buckets(df: DataFrame, path: str, keys: list[str], n_buckets: int) -> None:
    """Write a table at `path` in buckets of `keys`. Spark does this for catalog tables only, so it has a name meanwhile."""
    name = f"encore_{uuid.uuid4().hex}"
    df.write.format("parquet").mode("errorifexists").bucketBy(n_buckets, *keys).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # an external table: its files stay


def read_buckets(spark: SparkSession, path: str, keys: list[str], n_buckets: int) -> DataFrame:
    """A table that `write_buckets` wrote with the same keys and number, with its buckets known to the optimizer."""
    name = f"encore_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(f'`{key}`' for key in keys)}) "
              f"INTO {int(n_buckets)} BUCKETS LOCATION :path", args={"path": path})
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _read_table(spark: SparkSession, path: str, name: str, layout: dict) -> DataFrame:
    if name in layout["bucket_by"]:
        return read_buckets(spark, path, layout["bucket_by"][name], layout["n_buckets"])
    return spark.read.parquet(path)


class SnapshotStore:
    """A folder of committed, immutable versions of named tables and models."""

    def __init__(self, root: str):
        self.root = root
        self.commits = CommitLog(os.path.join(root, "_commits"))
        self._records: dict[int, dict] = {}  # of versions this process wrote or looked up

    def _path(self, name: str, version: int, attempt: str) -> str:
        return os.path.join(self.root, name, f"version={version}", f"attempt={attempt}")

    def committed(self, spark: SparkSession) -> list[int]:
        return self.commits.units(spark)

    def latest(self, spark: SparkSession) -> int | None:
        versions = self.committed(spark)
        return versions[-1] if versions else None

    def publish(self, tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], version: int | None = None, models: dict | None = None,
                bucket_by: dict[str, list[str]] | None = None, n_buckets: int | None = None, **facts) -> int:
        """Write the tables (and models with a `save(path)` method) as one version, then commit it with `facts` about it.

        A later table, or a model, can be a function of the tables written before it: it is made from the stored rows, so the
        work behind them is done once.
        `bucket_by` gives the keys of tables to store in buckets, `n_buckets` their number; it defaults to the session's
        shuffle partitions. Give a later version the number of the one it was joined from, to write one file per bucket.
        """
        spark = next(iter(tables.values())).sparkSession
        if version is None:
            last = self.latest(spark)
            version = 0 if last is None else last + 1
        attempt, bucket_by = new_attempt(), bucket_by or {}
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        layout = {"tables": list(tables), "models": list(models or {}), "bucket_by": bucket_by, "n_buckets": n_buckets}
        stored: dict[str, DataFrame] = {}

        def made(part: Any) -> Any:
            return part(stored) if callable(part) else part

        for name, table in tables.items():
            path = self._path(name, version, attempt)
            if name in bucket_by:
                write_buckets(made(table), path, bucket_by[name], n_buckets)
            else:
                made(table).write.mode("errorifexists").parquet(path)
            stored[name] = _read_table(spark, path, name, layout)
        for name, model in (models or {}).items():
            made(model).save(self._path(name, version, attempt))
        self._commit(spark, version, attempt, {**facts, "layout": json.dumps(layout)})
        return version

    def _commit(self, spark: SparkSession, version: int, attempt: str, facts: dict) -> None:
        self.commits.commit(spark, version, attempt, **facts)
        self._records[version] = {"attempt": attempt, **facts}

    def withdraw(self, version: int, spark: SparkSession | None = None) -> None:
        """Hide a version from all readers. What its record says, such as the epochs merged, stays on record."""
        spark = spark or SparkSession.active()
        record = self._record(spark, version)
        self.commits.commit(spark, version, record["attempt"], **self.facts(version, spark), layout=record.get("layout") or "{}",
                            withdrawn=True)
        del self._records[version]

    def _record(self, spark: SparkSession, version: int) -> dict:
        if version not in self._records:
            records = self.commits.records(spark)
            row = None if records is None else records.where(f"unit = {int(version)}").first()
            if row is None:
                raise FileNotFoundError(f"version {version} is not committed in {self.root}")
            self._records[version] = row.asDict()
        return self._records[version]

    def facts(self, version: int, spark: SparkSession | None = None) -> dict:
        """What was published about a version, as given to `publish`."""
        own = {"unit", "attempt", "committed_at", "layout"}
        record = self._record(spark or SparkSession.active(), version)
        return {name: value for name, value in record.items() if name not in own and value is not None}

    def layout(self, version: int, spark: SparkSession | None = None) -> dict:
        """The names of a version's `tables` and `models`, and the bucket keys and number of its tables."""
        recorded = json.loads(self._record(spark or SparkSession.active(), version).get("layout") or "{}")
        return {"tables": [], "models": [], "bucket_by": {}, "n_buckets": None, **recorded}

    def read(self, version: int, name: str, spark: SparkSession | None = None) -> DataFrame:
        spark = spark or SparkSession.active()
        path = self._path(name, version, self._record(spark, version)["attempt"])
        return _read_table(spark, path, name, self.layout(version, spark))

    def model_path(self, version: int, name: str = "model", spark: SparkSession | None = None) -> str:
        spark = spark or SparkSession.active()
        return self._path(name, version, self._record(spark, version)["attempt"])
