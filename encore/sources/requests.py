"""Listen requests: `user::device::client_millis::artist`; fields 1 and 2 are not used.

A request is valid when at least four fields remain after trailing empty fields are
dropped and the trimmed fields 0 and 3 are non-empty. Case is kept, so an upper-cased
name is another listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import REQUEST_SEP, field, jtrim, split_fields

REQUEST_EVENT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def parse_requests(events: DataFrame) -> DataFrame:
    """Add `valid`, `user_name` and `artist_name` (null when invalid) to request rows."""
    f = split_fields("line", REQUEST_SEP)
    user, artist = jtrim(field(f, 0)), jtrim(field(f, 3))
    valid = F.coalesce((F.size(f) >= 4) & (user != "") & (artist != ""), F.lit(False))
    return events.withColumns({
        "valid": valid,
        "user_name": F.when(valid, user),
        "artist_name": F.when(valid, artist),
    })


def distinct_requests(events: DataFrame) -> DataFrame:
    """One row per request id; rows sharing a request id are copies of one request."""
    return events.dropDuplicates(["request_id"])


def requesters(events: DataFrame) -> DataFrame:
    """Distinct listener names of the valid requests."""
    return parse_requests(events).where("valid").select("user_name").distinct()
