"""Exact rounded ratios on decimals and counts.

Spark's decimal division keeps a limited number of fraction digits and rounds,
so ``round(sum * 100.0 / budget, 2)`` can round twice (1.0049996 -> 1.005 ->
1.01).  These helpers compute ``round(factor * n / d, digits)`` with halves
rounded away from zero on unscaled whole numbers: ``floor(x)`` is taken as
``(a - a % b) / b``, which is exact in DECIMAL(38,0) for integers and for
decimals of scale <= 2, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _unscaled(x: Column) -> Column:
    # Values of scale <= 2 times 100 are whole numbers, so this cast is exact.
    return (x * F.lit(100)).cast(_WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole a >= 0 and b > 0, exactly."""
    return ((a - a % b) / b).cast(_WHOLE)


def round_ratio(n: Column, d: Column, factor: int = 1, digits: int = 2) -> Column:
    """``round(factor * n / d, digits)``, halves away from zero; NULL if d is 0 or NULL."""
    scale = 10**digits
    un = F.abs(_unscaled(n))
    ud = F.abs(_unscaled(d))
    numerator = un * F.lit(2 * factor * scale).cast(_WHOLE) + ud
    magnitude = _floor_div(numerator, ud * F.lit(2).cast(_WHOLE))
    sign = (F.signum(n) * F.signum(d)).cast(_WHOLE)
    value = (magnitude * sign) / F.lit(scale).cast(_WHOLE)
    return F.when(d != 0, value.cast(f"decimal(38,{digits})"))


def rounded_percent(n: Column, d: Column, digits: int = 2) -> Column:
    """``round(100 * n / d, digits)``, halves away from zero; NULL if d is 0 or NULL."""
    return round_ratio(n, d, factor=100, digits=digits)
