"""Name ids: the 32-bit Java `String.hashCode` of a name.

The file formats and the factor model identify listeners and artists by this hash
(h = 31*h + c over UTF-16 code units, wrapping at 32 bits). Computing it in the JVM
with `reflect` keeps the exact semantics, surrogate pairs included, without a Python
round trip. Distinct names can share an id; callers that need to tell them apart keep
the names next to the ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_hash(col: Column | str) -> Column:
    """The Java `String.hashCode` of a string column as an int; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), c).cast("int")
    return F.when(c.isNotNull(), h)


def with_ids(df, user_col: str = "user_name", artist_col: str = "artist_name"):
    """Add `user_id` and `artist_id` hash columns for the given name columns."""
    return df.withColumns({"user_id": java_hash(user_col), "artist_id": java_hash(artist_col)})
