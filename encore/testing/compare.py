"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import glob
import math
import os

import pandas as pd


def duckdb_views(data_dir: str):
    """A DuckDB connection with one view per Parquet table of a data folder."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        source = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if math.isfinite(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in df.to_dict("records")]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v, digits) for v in r) for r in df.collect()]
    return cols, sorted(data, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    data = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    return cols, sorted(data, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def diff(spark_df, con, sql: str, digits: int = 9, show: int = 5) -> str | None:
    """None when the two results are equal as multisets of rows, else a short description."""
    sc, sr = spark_rows(spark_df, digits)
    dc, dr = duck_rows(con, sql, digits)
    if [c.lower() for c in sc] != [c.lower() for c in dc]:
        return f"columns differ: {sc} vs {dc}"
    if sr == dr:
        return None
    from collections import Counter

    a, b = Counter(sr), Counter(dr)
    only_s, only_d = list((a - b).elements()), list((b - a).elements())
    return (f"rows differ: spark {len(sr)} duckdb {len(dr)}; only spark {len(only_s)} e.g. {only_s[:show]}; "
            f"only duckdb {len(only_d)} e.g. {only_d[:show]}")
