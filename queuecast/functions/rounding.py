"""Decimal rounding with halves to even on the scaled value.

Spark's ``round`` rounds halves up and ``bround`` rounds the exact decimal value,
so neither reproduces rounding of the binary double as displayed (2.5 -> 2,
1.015 -> 1.01, 0.545 -> 0.55).  ``rint`` of the scaled double does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int = 0) -> Column:
    scale = 10.0 ** decimals
    if decimals == 0:
        return F.rint(c)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
