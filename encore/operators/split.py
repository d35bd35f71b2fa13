"""Reproducible random split of rows into train, validation and test parts.

Each row gets a uniform number in [0, 1) from the MD5 digest of the seed and the row key,
so the assignment depends only on the seed and the row, never on partitioning, row order
or cluster size. The number is compared with the cumulative weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")
WEIGHTS = (0.6, 0.2, 0.2)


def uniform_draw(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of md5(seed|key)."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_column(key: Column, weights=WEIGHTS, names=SPLITS, seed: int = 0) -> Column:
    """The split name of each row for the given weights (normalised to sum to 1)."""
    total = float(sum(weights))
    u = uniform_draw(key, seed)
    expr = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), name) if expr is None else expr.when(u < F.lit(bound), name)
    return F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])


def split_rows(df: DataFrame, key: str = "line_id", weights=WEIGHTS, names=SPLITS, seed: int = 0) -> DataFrame:
    """Add a `split` column assigning each row to one part."""
    return df.withColumn("split", split_column(F.col(key), weights, names, seed))


def random_split_rows(df: DataFrame, weights=WEIGHTS, names=SPLITS, seed: int = 0) -> DataFrame:
    """`DataFrame.randomSplit` with the parts labelled in a `split` column.

    Its draws follow the row order within partitions, so the result changes when the
    input is partitioned or ordered differently; `split_rows` does not.
    """
    parts = df.randomSplit(list(weights), seed)
    labelled = [part.withColumn("split", F.lit(name)) for part, name in zip(parts, names)]
    out = labelled[0]
    for part in labelled[1:]:
        out = out.unionByName(part)
    return out
