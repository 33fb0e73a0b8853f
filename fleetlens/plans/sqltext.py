"""DuckDB SQL fragments used by the reference SQL that tests compare the jobs with.

The reference SQL states each job's result independently of Spark, over the same
tables registered as views under their names.
"""

from __future__ import annotations

from fleetlens.functions.sizes import SIZE_UNITS

AS_OF = "TIMESTAMPTZ '2026-12-31 00:00:00+00'"
MONTH_BEFORE = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"
DECIMAL_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def decimal_text_ok(expr: str) -> str:
    t = f"trim({expr})"
    return (f"coalesce(regexp_full_match({t}, {DECIMAL_RE}) AND isfinite(TRY_CAST({t} AS DOUBLE)), false)")


def decimal_text_to_long(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"CASE WHEN {decimal_text_ok(expr)} THEN coalesce("
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END, "
        f"TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,9))) AS BIGINT), "
        f"TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT)) END"
    )


def readable_size(expr: str) -> str:
    a = f"abs(CAST({expr} AS DOUBLE))"
    exponent = "0"
    for i in range(1, len(SIZE_UNITS)):
        exponent = f"CASE WHEN {a} >= {float(1024 ** i)!r} THEN {i} ELSE {exponent} END"
    units = "[" + ", ".join(f"'{u}'" for u in SIZE_UNITS) + "]"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = 0 THEN '0B' ELSE "
        f"(CASE WHEN {expr} < 0 THEN '-' ELSE '' END) || "
        f"CAST(round_even({a} / pow(1024.0, {exponent}), 2) AS VARCHAR) || ' ' || {units}[{exponent} + 1] END"
    )


def normal_cdf(z: str) -> str:
    """SQL for the standard normal CDF of ``z``, by the same polynomial as the Spark expression."""
    from fleetlens.functions.stats import AS_B, AS_P

    x = f"abs({z})"
    t = f"(1.0 / (1.0 + {AS_P!r} * {x}))"
    poly = "0.0"
    for b in reversed(AS_B):
        poly = f"(({poly} + {b!r}) * {t})"
    upper = f"(exp(-({x} * {x}) / 2.0) / sqrt(2.0 * pi()) * {poly})"
    return f"(CASE WHEN {z} >= 0 THEN 1.0 - {upper} ELSE {upper} END)"
