"""Exact rounding of ratios.

Means, indexes and scores are ratios of integer sums. Rounding a double quotient
goes wrong on values a double cannot hold, and Spark's decimal division narrows a
quotient to six places before a second rounding. Here a ratio ``p / q`` of
integer-valued columns is rounded once, half away from zero, using ``decimal(38,0)``
intermediates so that large sums cannot overflow ``bigint``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def unscaled(col: Column | str, scale: int) -> Column:
    """A decimal with at most ``scale`` places as an exact count of ``10^-scale`` units."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * F.lit(10**scale)).cast("long")


def floor_div(num: Column, den: Column) -> Column:
    """``floor(num / den)`` for whole ``num >= 0`` and ``den > 0``, exactly."""
    num = num.cast(WIDE)
    den = den.cast(WIDE)
    return ((num - F.pmod(num, den)) / den).cast(WIDE)


def unit(places: int) -> Decimal:
    """``10^-places`` as a decimal literal with exactly ``places`` digits."""
    return Decimal(1).scaleb(-places)


def round_ratio(p: Column, q: Column, places: int, result_type: str | None = None) -> Column:
    """``p / q`` rounded half away from zero to ``places`` decimals; null when ``q`` is 0.

    With ``a = |p|·10^places`` and ``b = |q|`` the rounded magnitude is
    ``floor((2a + b) / 2b)``; the sign is that of ``p·q``.
    """
    p = p.cast(WIDE)
    q = q.cast(WIDE)
    a = F.abs(p) * F.lit(10**places)
    b = F.abs(q)
    magnitude = floor_div(a * F.lit(2) + b, b * F.lit(2))
    negative = (p < 0) != (q < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude).cast(WIDE)
    value = signed * F.lit(unit(places)) if places else signed
    out = F.when(q != 0, value)
    return out.cast(result_type) if result_type else out


def ratio_above(p: Column, q: Column, threshold: Decimal) -> Column:
    """``p / q > threshold`` evaluated exactly, for ``q > 0``."""
    return p.cast(WIDE) > q.cast(WIDE) * F.lit(threshold)


def half_away(col: Column | str, result_type: str) -> Column:
    """Round a double to a decimal type, half away from zero; null when it does not fit.

    Spark converts a double to decimal through its shortest decimal text, so a
    value parsed from ``9.996`` or ``1.005`` rounds as that text reads (10.00,
    1.01). NaN and infinities give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(result_type)
