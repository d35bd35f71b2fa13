"""Scoring rated pairs with a factor model and measuring the error.

A factor model is two tables `id int, features array<float>`, one for listeners and one
for artists. The score of a pair is the dot product of its two vectors in double
precision. A pair is scored only when both ids have factors; an id with two factor rows
(a hash collision) scores twice, and repeated rating rows are scored once each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import dot


def score_pairs(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, how: str = "inner",
                user_col: str = "user_id", item_col: str = "artist_id") -> DataFrame:
    """Add `prediction` to rating rows; with `how="left"` unscored rows stay with a null prediction."""
    users = user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_af"))
    joined = ratings.join(users, user_col, how).join(items, item_col, how)
    return joined.withColumn("prediction", dot("_uf", "_af")).drop("_uf", "_af")


def mean_squared_error(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """`mse` (not its root, predictions not clipped) and `n` scored rows; mse is null when n is 0."""
    err = F.col("rating") - F.col("prediction")
    aggs = [F.avg(err * err).alias("mse"), F.count("prediction").alias("n")]
    return scored.groupBy(*(group_cols or [])).agg(*aggs)


def coverage(data_ids: DataFrame, factors: DataFrame) -> DataFrame:
    """Counts of ids in both the data and the factors, in the data only, and in the factors only."""
    d = data_ids.select(F.col("id")).distinct().withColumn("_d", F.lit(True))
    m = factors.select("id").distinct().withColumn("_m", F.lit(True))
    both = d.join(m, "id", "full_outer")
    return both.agg(
        F.count(F.when(F.col("_d") & F.col("_m"), 1)).alias("n_both"),
        F.count(F.when(F.col("_d") & F.col("_m").isNull(), 1)).alias("n_data_only"),
        F.count(F.when(F.col("_m") & F.col("_d").isNull(), 1)).alias("n_model_only"),
    )
