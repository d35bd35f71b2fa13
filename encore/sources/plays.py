"""Play counts: tab-separated play lines and the typed play-count export.

Raw lines are `user<TAB>mbid<TAB>artist<TAB>plays`; prepared lines carry the artist id in
field 1 instead of the MusicBrainz id. Both read the same way, since field 1 is ignored.
A line is valid when at least four fields remain after trailing empty fields are dropped
and field 3, trimmed, is a 32-bit integer. Zero and negative counts are kept, as are
repeated lines and repeated (user, artist) pairs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import TAB, field, int32, jtrim, split_fields

ON_ERROR = ("drop", "fail")


def parse_play_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `valid`, `user_name`, `artist_name` and `plays` to a frame of play lines."""
    f = split_fields(line_col, TAB)
    plays = int32(jtrim(field(f, 3)))
    return lines.withColumns({
        "valid": F.coalesce((F.size(f) >= 4) & plays.isNotNull(), F.lit(False)),
        "user_name": jtrim(field(f, 0)),
        "artist_name": jtrim(field(f, 2)),
        "plays": plays.cast("bigint"),
    })


def ingest_plays(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed plays `line_id, user_name, artist_name, plays` from valid play lines.

    `on_error="drop"` leaves invalid lines out (see `play_line_rejects` for them);
    `on_error="fail"` stops the job at the first invalid line.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    parsed = parse_play_lines(lines)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "valid",
            F.when(parsed.valid, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid play line "), F.col("line_id").cast("string"),
                                       F.lit(": "), F.col("line")))),
        )
    return parsed.where("valid").select("line_id", "user_name", "artist_name", "plays")


def load_play_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Plays and rejected lines from a text file of tab-separated lines, or from a folder of them.

    Plays have `file, user_name, artist_name, plays`, rejects `file, line`. A line ends at a line feed alone. `file` is the
    path below `path`, or the value of a `file=...` folder on the way, as a partitioned write leaves it. Raw and
    prepared files load alike, at any depth.
    """
    def decoded(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    below = F.element_at(F.split(decoded(F.col("_metadata.file_path")), re.escape(path.rstrip("/")) + "/?"), -1)
    folder = F.regexp_extract(below, "(?:^|/)file=([^/]+)/", 1)
    name = F.when(folder != "", decoded(folder)).otherwise(below)
    parsed = parse_play_lines(text.select(name.alias("file"), F.col("value").alias("line")))
    return (parsed.where("valid").select("file", "user_name", "artist_name", "plays"),
            parsed.where(~F.col("valid")).select("file", "line"))


def play_line_rejects(lines: DataFrame) -> DataFrame:
    """The play lines that fail to parse: `line_id, file, line`."""
    return parse_play_lines(lines).where(~F.col("valid")).select("line_id", "file", "line")


def clean_play_counts(play_counts: DataFrame) -> DataFrame:
    """Validated plays `user_name, artist_name, plays` from the typed play-count export.

    Names are trimmed; rows with a null artist or count are set aside; zero and negative
    counts, exact repeats and repeated pairs stay; case and Unicode form are not folded.
    """
    return (play_counts
            .where(F.col("artist_name").isNotNull() & F.col("plays").isNotNull())
            .select(jtrim("user_name").alias("user_name"), jtrim("artist_name").alias("artist_name"),
                    F.col("plays").cast("bigint").alias("plays")))


def play_count_rejects(play_counts: DataFrame) -> DataFrame:
    """Rows of the play-count export without an artist or a count."""
    return play_counts.where(F.col("artist_name").isNull() | F.col("plays").isNull())
