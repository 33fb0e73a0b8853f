"""Byte counts rendered in base-1024 units, as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit names of successive powers of 1024.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB", "EB", "ZB", "YB"]


def readable_size(value: Column) -> Column:
    """``0B`` for zero; else |v| over the largest power of 1024 not above it, rounded
    half-even to two places, printed with at least one decimal, signed, plus the unit.

    1 -> '1.0 B', 1024 -> '1.0 KB', 1152 -> '1.12 KB', 1048575 -> '1024.0 KB'.
    """
    v = value.cast("double")
    a = F.abs(v)
    exponent = F.lit(0)
    for i in range(1, len(SIZE_UNITS)):
        exponent = F.when(a >= F.lit(float(1024**i)), F.lit(i)).otherwise(exponent)
    scaled = F.bround(a / F.pow(F.lit(1024.0), exponent), 2)
    unit = F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), exponent + 1)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v == 0, F.lit("0B"))
        .otherwise(F.concat(sign, scaled.cast("string"), F.lit(" "), unit))
    )
