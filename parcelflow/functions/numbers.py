"""Exact rounding helpers.

Doubles are rounded half-up from their exact binary value, not from their shortest decimal
print: 1.005 is stored as 1.00499999999999989..., so it rounds to 1.00, while 0.125 is exact
and rounds to 0.13. The product ``x * 10^d`` is carried as an unevaluated sum of two doubles
(Dekker's exact product), which decides ties exactly with plain double arithmetic inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def _scaled_half_up(x: Column, digits: int) -> Column:
    """round-half-up(|x| * 10^digits) as a whole number (double), computed exactly."""
    scale = float(10 ** digits)
    a = F.abs(x)
    p = a * scale
    c = a * _SPLITTER
    hi = c - (c - a)
    lo = a - hi
    err = (hi * scale - p) + lo * scale  # a * scale == p + err exactly
    f = F.floor(p + 0.5).cast("double")
    return F.when((p + 0.5 == f) & (err < 0), f - 1.0).otherwise(f)


def fixed_text(x: Column, digits: int = 2) -> Column:
    """A double as text with exactly ``digits`` decimals, rounded half-up from its exact value.

    NULL stays NULL; NaN and infinities print as NaN, Infinity and -Infinity.
    """
    q = _scaled_half_up(x, digits).cast("decimal(38,0)")
    unit = F.lit(10 ** digits).cast("decimal(38,0)")
    whole = F.floor(q / unit).cast("string")
    frac = F.lpad((q % unit).cast("bigint").cast("string"), digits, "0")
    body = F.concat(whole, F.lit("."), frac) if digits else whole
    # From 2^53 on, doubles are whole numbers and scaling them would lose digits.
    large = F.abs(x).try_cast("decimal(38,0)").cast("string")
    body = F.when(F.abs(x) >= float(1 << 53), F.concat(large, F.lit("." + "0" * digits if digits else ""))).otherwise(body)
    # Negative zero keeps its sign, as the exact value's print does; its text is "-0.0".
    negative = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("NaN"))
            .when(x == float("inf"), F.lit("Infinity"))
            .when(x == float("-inf"), F.lit("-Infinity"))
            .when(negative, F.concat(F.lit("-"), body))
            .otherwise(body))


def half_up_decimal(x: Column, precision: int, scale: int) -> Column:
    """A double rounded half-up from its exact value to ``decimal(precision, scale)``.

    NULL when the value is NULL, not finite, or does not fit the type.
    """
    # Narrow types on both sides leave the quotient room for all ``scale`` decimals.
    q = _scaled_half_up(x, scale).try_cast(f"decimal({precision},0)")
    magnitude = q / F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")
    signed = F.when(x < 0, -magnitude).otherwise(magnitude)
    finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(finite, signed.try_cast(f"decimal({precision},{scale})"))


def round_decimal(x: Column, precision: int, scale: int) -> Column:
    """Round a decimal half-up to ``scale`` places and fit it to ``decimal(precision, scale)``;
    NULL when it does not fit."""
    return F.round(x, scale).try_cast(f"decimal({precision},{scale})")
