"""Small tables built by the tests, written in the folder layout the jobs read (one Parquet file per table)."""

import glob
import os
import shutil
import tempfile
from datetime import datetime, timedelta

PLAY_COUNTS = "user_name string, artist_mbid string, artist_name string, plays bigint"
PLAY_LINES = "line_id bigint, file string, line string"
RATING_LINES = "line_id bigint, line string"
FACTORS = "id int, features array<float>"
REQUEST_EVENTS = "request_id bigint, received_at timestamp, sent_at timestamp, line string"
REQUEST_LOG = "log_id bigint, epoch int, batch_id bigint, line string"
REC_CELLS = ("cell_id bigint, user_name string, artist_name string, score double, epoch int, batch_id bigint, "
             "written_at timestamp")

# The play rows of the small cases, made up for the tests (the artist names are only labels): a per-user
# maximum, trimming, a leading zero, non-ASCII text, an empty ignored field, a duplicate pair and a user
# whose only count is zero.
PLAYS = [
    ("u1", "m1", "radiohead", 200),
    ("u1", "m2", " björk ", 50),
    ("u1", "", "muse", 20),
    ("u2", "m1", "radiohead", 8),
    ("u2", "m4", "portishead", 4),
    ("u2", "m4", "portishead", 2),
    ("u3", "m3", "muse", 0),
]

# Rank-2 factors of the small cases, made up for the tests.
USER_FACTORS = {"u1": [1.0, 0.5], "u2": [0.5, 1.0]}
ARTIST_FACTORS = {"radiohead": [8.0, 4.0], "portishead": [2.0, 4.0], "björk": [2.0, 1.0], "muse": [1.0, 2.0]}


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def write_folder(spark, tables: dict) -> str:
    """Write `{name: (rows, schema)}` as `<folder>/<name>.parquet` files and return the folder."""
    folder = tempfile.mkdtemp(prefix="encore-data-")
    for name, (rows, schema) in tables.items():
        staging = tempfile.mkdtemp(prefix="encore-stage-")
        out = os.path.join(staging, "t")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        (part,) = glob.glob(os.path.join(out, "part-*.parquet"))
        shutil.copy(part, os.path.join(folder, f"{name}.parquet"))
    return folder


def factor_rows(factors: dict) -> list:
    return [(java_hash(name), vec) for name, vec in factors.items()]


def request_rows(lines: list[str], start: int = 0) -> list:
    t0 = datetime(2026, 6, 1)
    return [(start + i, t0 + timedelta(seconds=start + i), t0, line) for i, line in enumerate(lines)]


def write_tables(spark, folder, tables):
    """Write small test tables as `<folder>/<name>.parquet`, the layout the jobs read."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
