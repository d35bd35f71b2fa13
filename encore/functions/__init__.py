"""Column expressions shared by the jobs: text fields, name hashes and vector math."""

from encore.functions.hashing import java_hash, with_ids
from encore.functions.text import (
    RATING_SEP,
    REQUEST_SEP,
    TAB,
    field,
    has_fields,
    int32,
    java_double,
    jtrim,
    split_fields,
)
from encore.functions.vectors import dot

__all__ = [
    "RATING_SEP",
    "REQUEST_SEP",
    "TAB",
    "dot",
    "field",
    "has_fields",
    "int32",
    "java_double",
    "java_hash",
    "jtrim",
    "split_fields",
    "with_ids",
]
