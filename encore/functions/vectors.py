"""Vector expressions over factor arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column | str, b: Column | str, longest: int | None = None) -> Column:
    """Dot product of two float arrays in double precision, summed left to right.

    With `longest`, the largest number of dimensions in the data, the sum is written out instead of looping over arrays. The
    result is the same, and many products take a fraction of the time.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    if longest is not None:
        size, total = F.greatest(F.size(a), F.size(b)), F.when(a.isNotNull() & b.isNotNull(), F.lit(0.0))
        for i in range(longest):
            total += F.when(size > i, F.get(a, F.lit(i)).cast("double") * F.get(b, F.lit(i)).cast("double")).otherwise(F.lit(0.0))
        return total
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda t, v: t + v)
