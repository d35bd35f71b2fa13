"""Removing copies of requests of any age from a stream, at about one bit of state per request id.

Request ids are dealt into ranges of 32,768. The state of a range is a bitmap of the ids seen, compressed, so a full
range takes 4 KB and one with few ids takes some tens of bytes. Spark keeps the bitmaps in its state store, commits them
with the micro-batch and restores them after a restart. No watermark is needed, since nothing is ever forgotten.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.session import ship_package

RANGE_BITS = 15  # ids of one bitmap: 2^15
STATE_SCHEMA = "seen binary"


def _first_seen(_range: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of one id range whose id is new, the first of each id; a row's place in the range is in `_bit`."""
    size = 1 << RANGE_BITS
    seen = np.zeros(size, bool)
    if state.exists:
        seen = np.unpackbits(np.frombuffer(zlib.decompress(state.get[0]), np.uint8)).astype(bool)
    for rows in batches:
        bits, first = np.unique(rows["_bit"].to_numpy(), return_index=True)
        new = ~seen[bits]
        seen[bits] = True
        yield rows.iloc[np.sort(first[new])].drop(columns=["_bit"])
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))


def first_deliveries(stream: DataFrame, id_col: str = "request_id") -> DataFrame:
    """One row per id of a stream, whenever its copies arrive; rows with a null id count as copies of one request.

    The columns stay as they are. Works for any 64-bit ids; the state is smallest when they are dense, as counters are.
    """
    ship_package(stream.sparkSession)
    placed = stream.withColumns({"_range": F.shiftright(id_col, RANGE_BITS),
                                 "_bit": F.coalesce(F.col(id_col).bitwiseAND((1 << RANGE_BITS) - 1), F.lit(0)).cast("int")})
    rows = placed.groupBy("_range").applyInPandasWithState(
        _first_seen, T.StructType([*stream.schema.fields, T.StructField("_range", T.LongType())]), STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    return rows.drop("_range")
