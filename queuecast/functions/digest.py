"""Short stand-ins for whole rows, for comparing rows without moving them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(names: list[str]) -> Column:
    """128 bits of the named columns: the same for equal rows, with NULL equal to NULL and NaN to NaN.

    Two 64-bit hashes read the columns in opposite order.  Hashing passes over
    NULLs, so it is also told where they are.  Among a billion different rows,
    the odds that any two share a digest are below one in 10^20.
    """
    missing = [F.col(name).isNull() for name in names]
    columns = [F.col(name) for name in names]
    return F.struct(F.xxhash64(*columns, *missing).alias("a"), F.xxhash64(F.lit(1), *missing, *reversed(columns)).alias("b"))
