"""Column expressions for the positional text formats the jobs read and write.

The files carry no header and no quoting. A record is split on a separator, trailing
empty fields are dropped, and fields are picked by position. Names are trimmed the way
the JVM trims strings: every character up to U+0020 is removed from both ends, while
other white space such as U+00A0 stays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: the code points U+0000 to U+0020.
TRIMMED_CHARS = "".join(chr(c) for c in range(0x21))

# Separators of the text formats, as Java regular expressions.
TAB = "\t"
RATING_SEP = ":##:"
REQUEST_SEP = "::"

# An optional sign, then decimal digits (leading zeros allowed).
INT_LITERAL = r"^[+-]?[0-9]+\z"  # `$` would also match before a final line break

# A Java floating-point literal: NaN, Infinity, decimal with optional exponent and
# type suffix, or hexadecimal with a binary exponent. White space up to U+0020 may
# surround it.
_DEC = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
_HEX = r"0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
DOUBLE_LITERAL = r"^[+-]?(NaN|Infinity|" + _DEC + "|" + _HEX + r")\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def jtrim(col: Column | str) -> Column:
    """Trim characters up to U+0020 from both ends of a string."""
    return F.btrim(_c(col), F.lit(TRIMMED_CHARS))


def split_fields(col: Column | str, sep: str) -> Column:
    """Split a record on `sep`, keeping every field (empty ones included)."""
    return F.split(_c(col), sep, -1)


def field(fields: Column, i: int) -> Column:
    """Field `i` (0-based) of a split record, null when absent."""
    return F.get(fields, i)


def has_fields(fields: Column, n: int) -> Column:
    """True when at least `n` fields remain once trailing empty fields are dropped."""
    tail = F.slice(fields, n, F.greatest(F.size(fields) - n + 1, F.lit(0)))
    return (F.size(fields) >= n) & (F.array_join(tail, "") != "")


def int32(text: Column) -> Column:
    """Parse a strict 32-bit integer literal; null when the text is not one."""
    return F.when(text.rlike(INT_LITERAL), text.try_cast("int"))


def java_double(text: Column) -> Column:
    """Parse a Java double literal (surrounding characters up to U+0020 allowed).

    Returns null for text that is not such a literal; NaN and signed infinities are kept.
    """
    core = jtrim(text)
    unsigned = F.regexp_replace(core, r"^[+-]", "")
    negative = core.startswith("-")
    return (
        F.when(~core.rlike(DOUBLE_LITERAL), F.lit(None).cast("double"))
        .when(unsigned == "NaN", F.lit(float("nan")))
        .when((unsigned == "Infinity") & negative, F.lit(float("-inf")))
        .when(unsigned == "Infinity", F.lit(float("inf")))
        .otherwise(core.try_cast("double"))
    )
