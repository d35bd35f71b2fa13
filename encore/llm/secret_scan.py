"""Secrets in text, told apart by who else has them.

Patterns find candidate credentials in every whole text. Their values, as 64-bit hashes, are then counted over the
corpus: in how many repositories (documents) and with how many owners (sources) does a value stand? A value that
many owners share is an example from documentation; one that a single owner holds looks live. The same count decides
about long random-looking strings without any telling context: those of few owners are reported as `owned` spans.

Only hashes of values leave the scan, never the values.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from encore.llm.word_arrays import text_slices
from encore.session import ship_package
from encore.sources.tables import written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"[A-Za-z0-9+_=]{20,}")
BASE_KINDS = ("assign", "access", "hex")
MAX_OWNERS = 2  # a value of more owners is an example
MASK, EXAMPLE_MASK = "[SECRET]", "[EXAMPLE]"
_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))


def looks_random(value: str) -> bool:
    """Whether a string mixes digits and letters about as a random one of its length does."""
    digits = sum(c.isdigit() for c in value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return 3 <= digits < len(value) - 2 and entropy >= 3.2


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """The spans (kind, start, end, value) of a text, by start and kind, in code points.

    `assign`, `access` and `hex` are certain; `random` strings outside them depend on their owners.
    """
    found = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    at, free = 0, 0
    for m in RANDOM.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            free, at = max(free, taken[at][1]), at + 1
        if free <= m.start() and looks_random(m[0]):
            found.append(("random", m.start(), m.end(), m[0]))
    order = {kind: i for i, kind in enumerate(BASE_KINDS)}
    return sorted(found, key=lambda s: (s[1], order.get(s[0], 9)))


def _value_hash(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _scan(keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "_text"):
            spans = [[{"kind": k, "start": a, "end": b, "value": _value_hash(v)} for k, a, b, v in candidates(text or "")]
                     for text in part.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(part.column, keep), pa.array(spans, _ARROW_SPANS)], [*keep, "_spans"])

    return scan


def find_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of every row of `docs`, with `secrets`: an array of spans by start and kind.

    A span has kind, start and end (code points, end exclusive), n_repositories, n_owners and live (at most
    `MAX_OWNERS` owners). Spans of the certain kinds are always there; random-looking strings only if live, as kind
    `owned`. A null text has no spans; rows without a repository or an owner count as one repository or owner.
    """
    ship_package(docs.sparkSession)
    own = docs.select(*keep, F.col(text).alias("_text"),
                      F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("_repository"),
                      F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"))
    carried = [*keep, "_repository", "_owner"]
    schema = StructType([own.schema[c] for c in carried]).add("_spans", DataType.fromDDL(_SPANS))
    rows = written(own.mapInArrow(_scan(carried), schema).withColumn("_row", F.monotonically_increasing_id()), "secrets")
    each = rows.where(F.size("_spans") > 0).select("_row", "_repository", "_owner", F.inline("_spans"))
    counts = (each.select("value", "_repository", "_owner").distinct().groupBy("value")
              .agg(F.count_distinct("_repository").alias("n_repositories"), F.count_distinct("_owner").alias("n_owners")))
    live = F.col("n_owners") <= MAX_OWNERS
    judged = (each.join(counts, "value").where((F.col("kind") != "random") | live)
              .withColumn("kind", F.when(F.col("kind") == "random", "owned").otherwise(F.col("kind"))))
    rank = F.coalesce(F.nullif(F.array_position(F.lit(list(BASE_KINDS)), F.col("kind")), F.lit(0)), F.lit(9))
    span = F.struct("start", rank.alias("rank"), "kind", "end", "n_repositories", "n_owners", live.alias("live"))
    spans = judged.groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    none = F.array().cast(spans.schema["secrets"].dataType)
    return rows.join(spans, "_row", "left").select(*keep, F.coalesce("secrets", none).alias("secrets"))


def masked(text: str, spans: list[dict]) -> str:
    """The text with each run of overlapping spans replaced; spans are sorted by start.

    The mask is `MASK` where a span of the run looks live, and `EXAMPLE_MASK` where all are values that many owners have.
    """
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], EXAMPLE_MASK]
        if span["live"]:
            parts[-1] = MASK
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The documents with every secret span masked; all other columns and texts stay as they are.

    Live-looking values and examples get different masks. The input may have any further columns.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(repository).alias("repository"),
                       F.col(owner).alias("owner"))
    found = find_secrets(rows, "text", "repository", "owner", ("row",))
    columns, place = docs.columns, docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            pairs = zip(part.column("text").to_pylist(), part.column("secrets").to_pylist(), strict=True)
            values = part.column("row").flatten()
            values[place] = pa.array([masked(t, spans) for t, spans in pairs], values[place].type)
            yield pa.RecordBatch.from_arrays(values, columns)

    has = F.size("secrets") > 0
    hit = found.where(has).select("row", F.col("row")[text].alias("text"), "secrets")
    return found.where(~has).select("row.*").union(hit.mapInArrow(mask, docs.schema))
