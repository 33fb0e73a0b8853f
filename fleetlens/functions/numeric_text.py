"""Reading numbers out of free text, as telemetry exports write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_decimal_text(text: Column) -> Column:
    """True when the trimmed text is a finite decimal number; false otherwise, never null."""
    t = F.trim(text)
    as_double = t.try_cast("double")
    return F.coalesce(
        t.rlike(DECIMAL_TEXT) & as_double.isNotNull() & ~F.isnan(as_double)
        & (F.abs(as_double) != F.lit(float("inf"))),
        F.lit(False),
    )


def decimal_text_to_long(text: Column) -> Column:
    """The number in ``text`` truncated toward zero, or null when it is not a finite number.

    Without an exponent only the digits before the point are read, so nothing is rounded and
    quotas such as 9223372036854775807 stay exact. Text with an exponent goes through a double.
    """
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    number = F.when(t.rlike("[eE]"), t.try_cast("double").try_cast("bigint")).when(
        whole.rlike("[0-9]"), whole.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(is_decimal_text(text), number)
