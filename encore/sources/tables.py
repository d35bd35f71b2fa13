"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.session import new_work_dir


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` of a data folder (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder on shared storage and read it back.

    Later uses reread the files instead of repeating the work, also after an executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(rejects: DataFrame, name: str) -> str:
    """Store rows that a job cannot use, for inspection; returns their folder."""
    path = os.path.join(new_work_dir(rejects.sparkSession, name), "rejects")
    rejects.write.parquet(path)
    return path
