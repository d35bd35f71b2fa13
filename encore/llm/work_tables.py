"""Small helpers shared by the corpus jobs: size-checked broadcasts, dealt groups, row-local names, text identity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 32 << 20


def size_in_bytes(value: Column, kind: T.DataType) -> Column:
    """About how much memory a value takes; strings in arrays are taken for short ones."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 16
    if isinstance(kind, T.StructType):
        return sum((size_in_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    if isinstance(kind, T.ArrayType):
        inner = kind.elementType
        width = 8 * (1 + len(inner.fields)) if isinstance(inner, T.StructType) else 48 if isinstance(inner, T.StringType) else 8
        return F.greatest(F.size(value), F.lit(0)) * width + 16
    return F.lit(8)


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a written table for broadcast if its rows take at most `max_bytes` in memory; a larger one is shuffled."""
    row = sum((size_in_bytes(F.col(f"`{f.name}`"), f.dataType) for f in table.schema.fields), F.lit(16))
    return F.broadcast(table) if (table.agg(F.sum(row.cast("bigint"))).first()[0] or 0) <= max_bytes else table


def deal_pairs(rows: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal each group over `blocks`, a row to every pair of blocks that its own is in; `task` names the pair.

    Every two rows of a group meet in at least one task. A group of one block is one task.
    """
    own = F.pmod(F.xxhash64(member), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda other: F.xxhash64(
        F.col(group), F.least(own, other), F.greatest(own, other)))
    return rows.withColumn("task", F.explode(F.when(blocks == 1, F.array(group)).otherwise(pairs)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` once and use it any number of times in `body`, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """A 128-bit identity of a text as a non-null struct; equal texts (and null with empty) share it."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("k1"), F.xxhash64(whole, F.lit(1)).alias("k2"))
