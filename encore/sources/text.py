"""Writing records as positional text lines, one line per row, no header and no quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import RATING_SEP, TAB


def play_line(user: str = "user_name", artist_id: str = "artist_id", artist: str = "artist_name",
              plays: str = "plays"):
    """A prepared play line: user, artist id, artist and plays joined by tabs."""
    return F.concat_ws(TAB, F.col(user), F.col(artist_id).cast("string"), F.col(artist),
                       F.col(plays).cast("string"))


def rating_line(rating_text):
    """A five-field rating line; `rating_text` is the rating written as a column."""
    return F.concat_ws(RATING_SEP, F.col("user_name"), F.col("user_id").cast("string"),
                       F.col("artist_name"), F.col("artist_id").cast("string"), rating_text)


def write_lines(df: DataFrame, path: str, line_col: str = "line", partition_by: list[str] | None = None) -> None:
    """Write one text line per row to a new folder (optionally one sub-folder per value)."""
    writer = df.select(F.col(line_col).alias("value"), *(partition_by or [])).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
