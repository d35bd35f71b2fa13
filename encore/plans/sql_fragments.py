"""DuckDB SQL fragments used by the check SQL that tests compare the jobs with.

They state the same rules as the Spark expressions in `encore.functions`: trimming of
characters up to U+0020, strict integer fields, the Java string hash over UTF-16 code
units, and the left-to-right double dot product.
"""

from __future__ import annotations


def jtrim(x: str) -> str:
    """Trim characters U+0000 to U+0020 from both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def int32(x: str) -> str:
    """A strict 32-bit integer literal, else NULL."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def jhash(x: str) -> str:
    """Java String.hashCode: code points above U+FFFF count as two UTF-16 units."""
    ch = f"unicode(substring({x}, i, 1))"
    units = (f"flatten(list_transform(range(1, length({x}) + 1), lambda i: CASE WHEN {ch} > 65535 "
             f"THEN [55296 + (({ch} - 65536) >> 10), 56320 + (({ch} - 65536) & 1023)] ELSE [{ch}] END))")
    folded = f"list_reduce(list_prepend(0::BIGINT, {units}), lambda h, c: (h * 31 + c) % 4294967296)"
    return f"CASE WHEN {x} IS NOT NULL THEN CAST(({folded} + 2147483648) % 4294967296 - 2147483648 AS INTEGER) END"


def dot(a: str, b: str) -> str:
    """Left-to-right dot product of two arrays in double precision."""
    return (f"list_reduce(list_transform(range(1, len({a}) + 1), "
            f"lambda j: {a}[j]::DOUBLE * {b}[j]::DOUBLE), lambda t, v: t + v)")


def clean_plays(table: str = "play_counts") -> str:
    """Validated, trimmed play rows of the play-count export."""
    return (f"SELECT {jtrim('user_name')} AS user_name, {jtrim('artist_name')} AS artist_name, plays "
            f"FROM {table} WHERE artist_name IS NOT NULL AND plays IS NOT NULL")


def parsed_play_lines(table: str = "play_lines") -> str:
    """Play lines with validity and parsed fields (fields split on tab, kept empties)."""
    f = "string_split(line, chr(9))"
    return (f"SELECT line_id, file, line, {jtrim(f + '[1]')} AS user_name, {jtrim(f + '[3]')} AS artist_name, "
            f"CAST({int32(jtrim(f + '[4]'))} AS BIGINT) AS plays, "
            f"coalesce(len({f}) >= 4 AND {int32(jtrim(f + '[4]'))} IS NOT NULL, false) AS valid FROM {table}")


def logged_plays(table: str = "request_log", epoch_filter: str = "true") -> str:
    """Request-log lines with at least three fields left, one play each."""
    f = "string_split(line, ':##:')"
    enough = f"(len({f}) >= 3 AND array_to_string({f}[3:], '') <> '')"
    return (f"SELECT log_id, epoch, batch_id, {jtrim(f + '[1]')} AS user_name, {jtrim(f + '[3]')} AS artist_name, "
            f"1::BIGINT AS plays FROM {table} WHERE {enough} AND ({epoch_filter})")


def ratings(plays_sql: str) -> str:
    """Ratings over a play query: plays * 10 / the listener's largest count, NULL when 0."""
    return (f"SELECT p.user_name, {jhash('p.user_name')} AS user_id, p.artist_name, "
            f"{jhash('p.artist_name')} AS artist_id, p.plays, "
            f"CASE WHEN m.mx <> 0 THEN p.plays * 10.0::DOUBLE / m.mx END AS rating "
            f"FROM ({plays_sql}) p JOIN (SELECT user_name, max(plays) AS mx FROM ({plays_sql}) GROUP BY 1) m "
            f"USING (user_name)")


def requests(table: str = "request_events") -> str:
    """Distinct requests with validity and trimmed names."""
    f = "string_split(line, '::')"
    u, a = jtrim(f + "[1]"), jtrim(f + "[4]")
    valid = f"coalesce(len({f}) >= 4 AND {u} <> '' AND {a} <> '', false)"
    return (f"SELECT request_id, received_at, {valid} AS valid, CASE WHEN {valid} THEN {u} END AS user_name, "
            f"CASE WHEN {valid} THEN {a} END AS artist_name "
            f"FROM (SELECT DISTINCT ON (request_id) * FROM {table})")
