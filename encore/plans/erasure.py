"""Erasing listeners: every table that holds their data written anew without them, and published versions withdrawn."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions import java_hash, jtrim
from encore.operators.model import FactorModel
from encore.operators.snapshots import SnapshotStore
from encore.plans import sql_fragments as q
from encore.session import at_once, new_work_dir
from encore.sources.tables import read_table, table_path, written

# What separates the listener's name from the rest of a line, in the tables that store lines.
LINE_SEPARATORS = {"play_lines": "\t", "rating_lines": ":##:", "request_log": ":##:", "request_events": "::", "late_requests": "::"}
NAMED_TABLES = ("play_counts", "rec_cells")
FACTOR_TABLES = ("user_factors", "next_user_factors")


def listeners_who_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """`user_name` of stored listeners whom the saved model knows and the next one doesn't."""
    names = read_table(spark, data_dir, "play_counts").select(jtrim("user_name").alias("user_name")).distinct()
    known, still = (read_table(spark, data_dir, name).select(F.col("id").alias("user_id")) for name in FACTOR_TABLES)
    return (names.withColumn("user_id", java_hash("user_name")).join(known, "user_id", "left_semi")
            .join(still, "user_id", "left_anti").select("user_name"))


def without_listeners(table: DataFrame, key: Column, erased: DataFrame, path: str) -> tuple[int, int]:
    """Write `table` to `path` without the rows whose `key` is in the one column of `erased`; returns rows before and erased.

    Both are counted while writing. Copies of a row count each, and rows with a null key stay.
    """
    row, counted = F.struct(*[F.col(f"`{name}`") for name in table.columns]), Observation()
    marks = erased.toDF("_key").distinct().withColumn("_erased", F.lit(True))
    marked = table.select(row.alias("_row"), key.alias("_key")).join(marks, "_key", "left")
    seen = marked.observe(counted, F.count(F.lit(1)).alias("n_rows"), F.count("_erased").alias("n_erased"))
    seen.where("_erased is null").select("_row.*").write.parquet(path)
    return counted.get["n_rows"], counted.get["n_erased"]


def erase_from_versions(versions: SnapshotStore, names: DataFrame) -> list[int]:
    """Withdraw every published version that holds one of the listeners; returns the versions concerned.

    The newest version is published again without them, under its number and with the same facts, so that the service goes on
    with everybody else's plays and factors. `names` has `user_name` (trimmed) and `user_id`.
    """
    spark, found = names.sparkSession, []
    committed = versions.committed(spark)
    for version in committed:
        layout = versions.layout(version, spark)
        tables = {name: versions.read(version, name, spark) for name in layout["tables"]}
        models = {name: FactorModel.load(spark, versions.model_path(version, name, spark)) for name in layout["models"]}
        held = [t.join(names, "user_name", "left_semi") for t in tables.values() if "user_name" in t.columns]
        ids = names.select(F.col("user_id").alias("id"))
        held += [m.user_factors.join(ids, "id", "left_semi") for m in models.values()]
        if all(rows.isEmpty() for rows in held):
            continue
        found.append(version)
        if version != committed[-1]:
            versions.withdraw(version, spark)
            continue
        kept = {name: t.join(names, "user_name", "left_anti") if "user_name" in t.columns else t for name, t in tables.items()}
        left = {name: FactorModel(m.user_factors.join(ids, "id", "left_anti"), m.item_factors, m.rank) for name, m in models.items()}
        versions.publish(kept, version, left, layout["bucket_by"], layout["n_buckets"], **versions.facts(version, spark))
    return found


def erase_listeners(spark: SparkSession, data_dir: str, listeners: DataFrame | None = None, out_dir: str | None = None,
                    versions: SnapshotStore | None = None) -> DataFrame:
    """Every table that holds listeners' data, written anew without the given ones; returns what was removed from each.

    `listeners` has a column `user_name`; the default is those who left (`listeners_who_left`). A stored row is a listener's if
    its name, or the first field of its line, is theirs after trimming, however malformed the rest is. Factors go by the id,
    also if another name shares it. The new tables are in `out_dir`, named as before; the given ones stay for the caller to
    replace. Published `versions` that hold the listeners are withdrawn.
    """
    out_dir = out_dir or new_work_dir(spark, "erase_listeners")
    given = listeners_who_left(spark, data_dir) if listeners is None else listeners
    names = given.select(jtrim("user_name").alias("user_name")).where("user_name is not null").distinct()
    names = written(names.withColumn("user_id", java_hash("user_name")), "erased_listeners")
    by_name, by_id = names.select("user_name"), names.select("user_id")
    keys = {name: (jtrim("user_name"), by_name) for name in NAMED_TABLES}
    keys |= {name: (jtrim(F.substring_index("line", sep, 1)), by_name) for name, sep in LINE_SEPARATORS.items()}
    keys |= {name: (F.col("id"), by_id) for name in FACTOR_TABLES}
    counts = at_once(spark, [partial(without_listeners, read_table(spark, data_dir, name), key, erased, table_path(out_dir, name))
                             for name, (key, erased) in keys.items()])
    if versions is not None:
        erase_from_versions(versions, names)
    rows = [(name, n, erased, n - erased) for name, (n, erased) in zip(keys, counts, strict=True)]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_erased bigint, n_left bigint")


def _erase_sql() -> str:
    names = {name: q.jtrim("user_name") for name in NAMED_TABLES}
    names |= {name: q.jtrim(f"split_part(line, '{sep}', 1)") for name, sep in LINE_SEPARATORS.items()}
    marks = {name: f"{key} IN (SELECT user_name FROM gone)" for name, key in names.items()}
    marks |= {name: f"id IN (SELECT {q.jhash('user_name')} FROM gone)" for name in FACTOR_TABLES}
    parts = [f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE {mark}) AS n_erased, "
             f"count(*) - count(*) FILTER (WHERE {mark}) AS n_left FROM {name}" for name, mark in marks.items()]
    return (f"WITH names AS (SELECT DISTINCT {q.jtrim('user_name')} AS user_name FROM play_counts), gone AS (SELECT user_name FROM names "
            f"WHERE {q.jhash('user_name')} IN (SELECT id FROM user_factors) AND {q.jhash('user_name')} NOT IN "
            f"(SELECT id FROM next_user_factors)) " + " UNION ALL ".join(parts))


ERASE_LISTENERS_SQL = _erase_sql()
